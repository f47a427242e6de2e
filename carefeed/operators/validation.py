"""Data-quality rules evaluated with one scan per table.

A rule names a column and a violation predicate.  All rules of one table are
evaluated in a single pass: each row emits one (rule, value, key, bad) entry
per rule, entries that pass are dropped before the shuffle, and the few
violating entries are grouped by rule.  Rules count distinct violating values,
NULL always passes, and each rule reports the greatest violating value and key
in binary order ('' when none).  A rule over an empty table reports NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Rule:
    name: str
    column: str
    violates: Callable[[Column], Column]
    entity: str = ""
    key: str | None = None
    limit: int | None = None
    description: str = ""
    value: Callable[[Column], Column] | None = None


def pattern_rule(column: str, regex: str, **kw) -> Rule:
    """Violates when the value contains anything outside the allowed character class."""
    return Rule(column, column, lambda c: ~c.rlike(regex), **kw)


def length_rule(column: str, limit: int, **kw) -> Rule:
    """Violates when the value, without trailing spaces, is longer than ``limit``."""
    return Rule(column, column, lambda c: F.length(F.rtrim(c)) > limit, limit=limit, **kw)


def code_rule(column: str, allowed: Sequence[str], **kw) -> Rule:
    """Violates unless the value, ignoring case and trailing spaces, is in ``allowed``."""
    codes = [a.upper() for a in allowed]
    return Rule(column, column, lambda c: ~F.upper(F.rtrim(c)).isin(*codes), **kw)


def format_rule(column: str, regex: str, **kw) -> Rule:
    return Rule(column, column, lambda c: ~c.rlike(regex), **kw)


def _entries(table: DataFrame, rules: Sequence[Rule], *by: str) -> DataFrame:
    """One (rule, bad value, bad key, real) entry per row and rule, after the columns ``by``; passing entries carry NULLs."""
    entries = []
    for r in rules:
        v = r.value(F.col(r.column)) if r.value else F.col(r.column)
        k = F.col(r.key).cast("string") if r.key else F.lit(None).cast("string")
        bad = v.isNotNull() & F.coalesce(r.violates(v), F.lit(False))
        entries.append(F.struct(F.lit(r.name).alias("rule"), F.when(bad, v).alias("v"), F.when(bad, k).alias("k")))
    return table.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*", F.lit(1).alias("real"))


def evaluate_many(spark: SparkSession, parts: Sequence[tuple[DataFrame, Sequence[Rule]]]) -> DataFrame:
    """``rule, entity, max_length, violations, example_value, example_key, _ord`` for rules over several tables.

    Every table is scanned once; all entries meet in one aggregation.  Passing
    entries carry NULL values, so the map-side partial aggregate collapses
    them and only distinct violating values cross the shuffle.  The rule list
    itself is unioned in as literal rows, so a rule over an empty table still
    reports (with NULL violations) and no join is needed.
    """
    entries = [_entries(table, rules) for table, rules in parts]
    return report(spark, [r for _, rules in parts for r in rules], entries)


def summarise(table: DataFrame, rules: Sequence[Rule], by: str) -> DataFrame:
    """What :func:`report` needs to know of each part of a table: ``by, rule, v, k, real``.

    A part (such as a file) has one row per rule and distinct violating value
    and one for all that pass, so summaries of parts can stand for their rows.
    """
    return _entries(table, rules, by).groupBy(by, "rule", "v").agg(F.max("k").alias("k"), F.sum("real").alias("real"))


def meaning(rules: Sequence[Rule]) -> str:
    """A text that changes when a rule judges otherwise; summaries by other rules are of no use."""
    return "\n".join(f"{r.name} {r.key} {(r.value or (lambda c: c))(F.col(r.column))} {r.violates(F.col(r.column))}" for r in rules)


def report(spark: SparkSession, rules: Sequence[Rule], entries: Sequence[DataFrame]) -> DataFrame:
    """One row per rule from the entries or summaries (``rule, v, k, real``) of all tables."""
    meta = {r.name: (i, r) for i, r in enumerate(rules)}
    schema = StructType([StructField("rule", StringType()), StructField("v", StringType()),
                         StructField("k", StringType()), StructField("real", IntegerType())])
    from carefeed.sources.tables import literal_rows
    out = literal_rows(spark, [(r.name, None, None, 0) for r in rules], schema)
    for found in entries:
        out = out.unionByName(found)
    agg = out.groupBy("rule").agg(F.count_distinct("v").alias("violations"), F.max("v").alias("ex_v"),
                                  F.max("k").alias("ex_k"), F.sum("real").alias("rows"))
    entity = F.create_map(*[x for n, (_, r) in meta.items() for x in (F.lit(n), F.lit(r.entity))])
    limit = F.create_map(*[x for n, (_, r) in meta.items() for x in (F.lit(n), F.lit(r.limit).cast("int"))])
    order = F.create_map(*[x for n, (i, _) in meta.items() for x in (F.lit(n), F.lit(i))])
    violations = F.when(F.col("rows") == 0, F.lit(None).cast("bigint")).otherwise(F.col("violations").cast("bigint"))
    return agg.select("rule", entity[F.col("rule")].alias("entity"), limit[F.col("rule")].alias("max_length"),
                      violations.alias("violations"), F.coalesce("ex_v", F.lit("")).alias("example_value"),
                      F.coalesce("ex_k", F.lit("")).alias("example_key"), order[F.col("rule")].alias("_ord"))


def evaluate(spark: SparkSession, table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rules over one table (see ``evaluate_many``)."""
    return evaluate_many(spark, [(table, rules)])
