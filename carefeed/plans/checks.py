"""Pre-flight data checks: identifier characters, widths, code lists and pupil numbers.

The checks are advisory: a nightly build reports them and carries on.  Each
rule runs over the distinct values of its column; each table is scanned once
for all of its rules.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carefeed.functions import docudf as U
from carefeed.operators.validation import (Rule, code_rule, evaluate, evaluate_many, format_rule, length_rule,
                                           meaning, pattern_rule, report, summarise)
from carefeed.plans.delivery import pending_frame
from carefeed.sources.schemas import OPTIONAL_TABLES
from carefeed.sources.state import VersionedTable
from carefeed.sources.tables import FILE, files_of, read_some_files, read_table

ID_CHARS = r"\A[A-Za-z0-9_-]*\z"
UPN_FORMAT = r"\A[A-Za-z0-9]{13}\z"

# Code lists checked before a build.
UNKNOWN_REASON_CODES = ["UN1", "UN2", "UN3", "UN4", "UN5", "UN6", "UN7", "UN8", "UN9", "UN10"]
ACTIVITY_CODES = ["F1", "P1", "F2", "P2", "F4", "P4", "F5", "P5", "G4", "G5", "G6"]
ACCOMMODATION_CODES = ["B", "C", "D", "E", "G", "H", "K", "R", "S", "T", "U", "V"]

# (table, key column, identifier columns) checked for their characters.
ID_PATTERN_RULES = [
    ("person", "pers_person_id", ["pers_person_id", "pers_legacy_id"]),
    ("cin_episodes", "cine_referral_id", ["cine_referral_id"]),
    ("cin_assessments", "cina_assessment_id", ["cina_assessment_id"]),
    ("cin_plans", "cinp_cin_plan_id", ["cinp_cin_plan_id"]),
    ("cla_placement", "clap_cla_placement_id", ["clap_cla_placement_id"]),
]
# (table, key column, [(column, maximum width)]).
LENGTH_RULES = [
    ("person", "pers_person_id", [("pers_person_id", 36)]),
    ("cin_episodes", "cine_referral_id", [("cine_referral_id", 36), ("cine_referral_source_code", 2)]),
    ("cin_assessments", "cina_assessment_id", [("cina_assessment_id", 36)]),
    ("cin_plans", "cinp_cin_plan_id", [("cinp_cin_plan_id", 36)]),
    ("cla_episodes", "clae_cla_id", [("clae_cla_episode_start_reason", 1), ("clae_cla_episode_ceased_reason", 3)]),
    ("cla_placement", "clap_cla_placement_id", [("clap_cla_placement_id", 36), ("clap_cla_placement_type", 2),
                                                ("clap_cla_placement_postcode", 8),
                                                ("clap_cla_placement_change_reason", 6)]),
]
CODE_RULES = [
    ("person", "pers_person_id", [("pers_upn_unknown", UNKNOWN_REASON_CODES)]),
    ("care_leavers", "clea_person_id", [("clea_care_leaver_activity", ACTIVITY_CODES),
                                        ("clea_care_leaver_accommodation", ACCOMMODATION_CODES)]),
]
# (table, key column, identifier column, maximum width) of safeguarding work.
SAFEGUARDING_IDS = [
    ("professionals", "prof_professional_id", "prof_staff_id", 12),
    ("s47_enquiry", "s47e_s47_enquiry_id", "s47e_s47_enquiry_id", 36),
    ("cp_plans", "cppl_cp_plan_id", "cppl_cp_plan_id", 36),
]
LEGACY_ID_WIDTH = 36


def _run(spark, base_dir, specs, make) -> DataFrame:
    parts = [(read_table(spark, base_dir, table), [make(c, table, key) for c in cols]) for table, key, cols in specs]
    return evaluate_many(spark, parts)


def id_pattern_frame(spark, base_dir) -> DataFrame:
    return _run(spark, base_dir, ID_PATTERN_RULES, lambda c, t, k: pattern_rule(c, ID_CHARS, entity=t, key=k))


def length_frame(spark, base_dir) -> DataFrame:
    return _run(spark, base_dir, LENGTH_RULES, lambda c, t, k: length_rule(c[0], c[1], entity=t, key=k))


def code_list_frame(spark, base_dir) -> DataFrame:
    return _run(spark, base_dir, CODE_RULES, lambda c, t, k: code_rule(c[0], c[1], entity=t, key=k))


def safeguarding_rules() -> dict[str, list[Rule]]:
    """Characters and widths of worker, enquiry and protection-plan ids, and the width of the other system's child id."""
    rules = {"person": [length_rule("pers_legacy_id", LEGACY_ID_WIDTH, entity="person", key="pers_person_id")]}
    for table, key, column, width in SAFEGUARDING_IDS:
        rules[table] = [pattern_rule(column, ID_CHARS, entity=table, key=key),
                        length_rule(column, width, entity=table, key=key)]
    return {table: [replace(r, name=f"{r.column}:{'length' if r.limit else 'pattern'}") for r in found]
            for table, found in rules.items()}


def _evaluate_tables(spark: SparkSession, base_dir: str, rules: dict[str, list[Rule]]) -> DataFrame:
    return evaluate_many(spark, [(read_table(spark, base_dir, table, optional=table in OPTIONAL_TABLES, distinct=False), found)
                                 for table, found in rules.items()])


def safeguarding_id_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker, enquiry and protection-plan ids that the receiving service would refuse, one row per column and rule."""
    found = _evaluate_tables(spark, base_dir, safeguarding_rules())
    name = F.split("rule", ":")
    return found.select(F.get(name, F.lit(0)).alias("column_name"), F.get(name, F.lit(1)).alias("rule"), "violations",
                        F.when(F.col("violations").isNotNull(), F.col("example_value")).alias("example_value"))


def _upn_rule():
    return format_rule("pers_upn", UPN_FORMAT, entity="person", key="pers_person_id", value=F.rtrim)


def upn_frame(spark, base_dir) -> DataFrame:
    return evaluate(spark, read_table(spark, base_dir, "person"), [_upn_rule()])


def id_pattern_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers that use characters other than letters, digits, underscore and hyphen."""
    return id_pattern_frame(spark, base_dir).select("rule", "violations", "example_value")


def length_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers and codes longer than their maximum widths."""
    return length_frame(spark, base_dir).select("rule", "max_length", "violations", "example_value")


def code_list_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown-reason, activity and accommodation codes outside their lists."""
    return code_list_frame(spark, base_dir).select("rule", "violations", "example_value")


def upn_format_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pupil numbers that are not exactly 13 letters or digits."""
    return upn_frame(spark, base_dir).select(F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                                             "example_value")


def document_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready documents with the values in them that the receiving service would refuse.

    One such record fails its whole batch, so these are worth finding first.
    """
    ready = pending_frame(read_table(spark, base_dir, "api_data_staging"), "full").filter("ready")
    codes = {"unique_pupil_number_unknown_reason": UNKNOWN_REASON_CODES, "activity": ACTIVITY_CODES,
             "accommodation": ACCOMMODATION_CODES}
    found = ready.select("id", U.field_violations("payload", codes).alias("violations"))
    return found.select("id", (F.size("violations") == 0).alias("valid"), "violations")


def all_rules() -> dict[str, list]:
    """Every pre-flight rule, grouped by the table it reads."""
    by_table: dict[str, list] = {}

    def add(table, rule, check):
        by_table.setdefault(table, []).append(replace(rule, name=f"{check}:{rule.name}"))

    for t, k, cols in ID_PATTERN_RULES:
        for c in cols:
            add(t, pattern_rule(c, ID_CHARS, entity=t, key=k), "id_pattern")
    for t, k, cols in LENGTH_RULES:
        for c, n in cols:
            add(t, length_rule(c, n, entity=t, key=k), "max_length")
    for t, k, cols in CODE_RULES:
        for c, codes in cols:
            add(t, code_rule(c, codes, entity=t, key=k), "code_list")
    add("person", _upn_rule(), "upn_format")
    for t, rules in safeguarding_rules().items():
        for rule in rules:
            add(t, replace(rule, name=rule.column), "max_length" if rule.limit else "id_pattern")
    return by_table


def preflight_validation_report(spark: SparkSession, base_dir: str, failing_only: bool = False) -> DataFrame:
    """Every pre-flight rule: check id, entity, column, violations, example value and key, most violations first.

    Each table is scanned once for all of its rules.
    """
    out = _as_report(_evaluate_tables(spark, base_dir, all_rules()))
    return out.filter(F.col("violations") > 0) if failing_only else out


def _as_report(found: DataFrame) -> DataFrame:
    out = found.select(F.col("rule").alias("check_id"), "entity", F.element_at(F.split("rule", ":"), 2).alias("rule"),
                       "violations", "example_value", "example_key")
    # The report has one row per rule; sort it in one partition.
    return out.coalesce(1).orderBy(F.col("violations").desc_nulls_last(), F.col("check_id"))


SUMMARY_SCHEMA = StructType([StructField("file", FILE), StructField("real", LongType()),
                             *[StructField(c, StringType()) for c in ("source", "meaning", "rule", "v", "k")]])


def summary_store(spark: SparkSession, root: str) -> VersionedTable:
    """Where the findings in each file are kept; a run adds a version with those of new files."""
    return VersionedTable(spark, f"{root.rstrip('/')}/validation", SUMMARY_SCHEMA)


def changed_files_report(spark: SparkSession, base_dir: str, store: VersionedTable) -> DataFrame:
    """The same as :func:`preflight_validation_report`, reading only files that are new or changed since an earlier run.

    ``base_dir`` is a folder.  Findings in other files come from ``store``; those
    in files that are gone, or by rules that have changed since, do not count.
    Names of new files reach the driver, their rows do not.
    """
    known, rules = store.read_all(), all_rules()
    added, current = [], []
    for table, found in rules.items():
        text = hashlib.sha256(meaning(found).encode()).hexdigest()
        files = files_of(spark, base_dir, table)
        seen = known.where((F.col("source") == table) & (F.col("meaning") == text))
        new = files.join(seen.select("file").distinct(), "file", "left_anti")
        paths = [r["path"] for r in new.select("path").collect()]
        current.append(files.select(F.lit(table).alias("source"), F.lit(text).alias("meaning"), "file"))
        if paths:
            findings = summarise(read_some_files(spark, base_dir, table, paths), found, "file")
            # A file without rows is noted too, so that it is not read again.
            noted = new.select("file", *[F.lit(None).cast(SUMMARY_SCHEMA[c].dataType).alias(c) for c in ("rule", "v", "k", "real")])
            added.append(findings.unionByName(noted).withColumns({"source": F.lit(table), "meaning": F.lit(text)}))
    if added:
        store.write(reduce(DataFrame.unionByName, added))
    findings = store.read_all().where(F.col("rule").isNotNull()) \
        .join(reduce(DataFrame.unionByName, current), ["source", "meaning", "file"], "left_semi")
    return _as_report(report(spark, [r for found in rules.values() for r in found], [findings.select("rule", "v", "k", "real")]))


# ------------------------------------------------------ reference SQL (DuckDB)
def _distinct_rule_sql(table, col, bad, value=None):
    v = value or col
    return (f"SELECT '{col}' AS rule, (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE "
            f"(SELECT count(DISTINCT {v}) FROM {table} WHERE {col} IS NOT NULL AND {bad}) END FROM {table}) "
            f"AS violations, coalesce((SELECT max({v}) FROM {table} WHERE {col} IS NOT NULL AND {bad}), '') "
            f"AS example_value")


ID_PATTERN_VIOLATIONS_SQL = " UNION ALL ".join(
    _distinct_rule_sql(t, c, f"NOT regexp_full_match({c}, '[A-Za-z0-9_-]*')")
    for t, _, cols in ID_PATTERN_RULES for c in cols)

CODE_LIST_VIOLATIONS_SQL = " UNION ALL ".join(
    _distinct_rule_sql(t, c, f"upper(rtrim({c}, ' ')) NOT IN ({', '.join(repr(x) for x in codes)})")
    for t, _, cols in CODE_RULES for c, codes in cols)

LENGTH_VIOLATIONS_SQL = "SELECT rule, max_length, violations, example_value FROM (" + " UNION ALL ".join(
    f"SELECT *, {n} AS max_length FROM ({_distinct_rule_sql(t, c, f'length(rtrim({c}, chr(32))) > {n}')})"
    for t, _, cols in LENGTH_RULES for c, n in cols) + ")"

UPN_FORMAT_VIOLATIONS_SQL = """
SELECT count(DISTINCT v) AS violations, coalesce(max(v), '') AS example_value
FROM (SELECT rtrim(pers_upn, ' ') AS v FROM person WHERE pers_upn IS NOT NULL)
WHERE NOT regexp_full_match(v, '[A-Za-z0-9]{13}')
"""


def preflight_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the pre-flight rules that fail, most violations first."""
    return preflight_validation_report(spark, base_dir, failing_only=True)


def _safeguarding_sql() -> str:
    columns = [("involvements", "prof_staff_id", 12), ("s47_enquiry", "s47e_s47_enquiry_id", 36),
               ("cp_plans", "cppl_cp_plan_id", 36)]
    rules = [(t, c, "pattern", f"NOT regexp_full_match({c}, '[A-Za-z0-9_-]*')") for t, c, _ in columns]
    rules += [(t, c, "length", f"length(rtrim({c}, ' ')) > {n}") for t, c, n in [*columns, ("person", "pers_legacy_id", 36)]]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{rule}' AS rule, count(DISTINCT {c}) FILTER (WHERE {bad}) AS violations, "
        f"coalesce(max({c}) FILTER (WHERE {bad}), '') AS example_value FROM {t}" for t, c, rule, bad in rules)


#: The same over extracts that hold workers' details on their involvements.
SAFEGUARDING_ID_VIOLATIONS_SQL = _safeguarding_sql()
