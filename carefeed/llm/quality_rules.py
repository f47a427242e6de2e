"""Quality rules: a decision list learned by sequential covering.

A rule is a conjunction of thresholds on a document's statistics that marks it
as poor.  Rules are learned one after another from labelled documents: a rule
grows by the threshold that raises its information gain most, is pruned on
labelled documents it did not see, and then takes the documents it covers out
of the search for the next rule.  The finished list becomes one Spark
conditional expression, so that documents are judged where they are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.llm.text import WORD, fold, let, read, text_of
from carefeed.session import checkpoint_dir

#: Shares of a document that rules may test, as SQL over its counted statistics.
FEATURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice among ``words``.

    Windows are compared by 64-bit hash.  Sorting (hash, position) pairs puts
    equal windows side by side; the positions of repeated windows, sorted
    again, give the covered words without counting overlaps twice.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def repeated(hashes: Column) -> Column:
        def starts(pairs: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                return F.coalesce(x["h"] == F.get(pairs, i - 1)["h"], F.lit(False)) | \
                    F.coalesce(x["h"] == F.get(pairs, i + 1)["h"], F.lit(False))
            return F.array_sort(F.transform(F.filter(pairs, twin), lambda x: x["at"]))

        def covered(at: Column) -> Column:
            gaps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(let(pairs, starts), covered))

    return F.when(F.size(words) < 4, 0).otherwise(let(windows(words), repeated))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text: ``doc_id`` and counts (long).

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words in three-word windows found
    twice or more; ``n_lines`` with a word.  Null and empty texts count 0
    everywhere.
    """
    def counts(words: Column, lines: Column, text: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"), F.size(lines).alias("n_lines"))

    text = text_of(docs)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    found = let(words, lambda w: let(lines, lambda n: counts(w, n, text)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    return docs.select("doc_id", found.alias("s")).select("doc_id", *[F.col(f"s.{n}").cast("long").alias(n) for n in names])


@dataclass(frozen=True)
class Condition:
    """One threshold: ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Condition, ...]


def _sql(rule: Rule) -> str:
    return " AND ".join(c.sql() for c in rule) or "true"


def _gain(poor: float, good: float, poor0: float, good0: float) -> float:
    """Information gained on the poor documents that a narrower rule keeps."""
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(poor0 / (poor0 + good0)))


def learn_rules(stats: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 32,
                min_covered: int = 5, min_precision: float = 0.9) -> list[Rule]:
    """Learn a decision list from labelled statistics.

    ``stats`` has the columns of :func:`document_statistics` and ``poor``
    (boolean).  Two thirds of the rows grow rules, the others prune them and
    decide when to stop: a rule joins the list if at least ``min_precision`` of
    the pruning rows that it covers are poor.  Documents that fail the fixed
    limits need no rule and are left out.  Thresholds are the ``bins``
    quantiles of each feature.  Every step is one aggregation whose result has
    at most a row per feature and quantile; no document reaches the driver.
    Without poor or without good rows the list is empty.
    """
    names = list(FEATURES)
    values = stats.where(~base_failed()).select("poor", (fold(F.col("doc_id"), 3) == 0).alias("prune"), *document_columns(stats))
    cuts = values.selectExpr(*[f"percentile_approx({FEATURES[n]}, array({', '.join(str(i / bins) for i in range(1, bins))}), 1000)"
                               f" AS {n}" for n in names]).first()
    if cuts is None or cuts[0] is None:
        return []
    cuts = {n: sorted({float(v) for v in cuts[n]}) for n in names}
    rank = {n: " + ".join(f"int(({FEATURES[n]}) > {v!r}D)" for v in cuts[n]) for n in names}
    left, rules = values, []
    while len(rules) < max_rules:
        rule = _grow(left.where("NOT prune"), cuts, rank, max_conditions, min_covered)
        rule = _prune(left.where("prune"), rule, min_precision) if rule else ()
        if not rule:
            break
        rules.append(rule)
        left = left.where(f"NOT coalesce({_sql(rule)}, false)")
    return rules


def document_columns(stats: DataFrame) -> list[str]:
    """The statistics among the columns of ``stats``."""
    return [c for c in stats.columns if c.startswith("n_") or c == "word_chars"]


def _grow(rows: DataFrame, cuts: dict, rank: dict, max_conditions: int, min_covered: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        unpivot = ", ".join(f"'{n}', {rank[n]}" for n in cuts)
        counted = (rows.where(_sql(rule)).selectExpr("poor", f"stack({len(cuts)}, {unpivot}) AS (feature, bin)")
                   .groupBy("feature", "bin").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"))
                   .collect())
        poor0 = sum(r["poor"] for r in counted) / len(cuts)
        good0 = sum(r["good"] for r in counted) / len(cuts)
        if poor0 < min_covered or not good0:
            break
        best, chosen = 0.0, None
        for name, values in cuts.items():
            by_bin = {r["bin"]: (r["poor"], r["good"]) for r in counted if r["feature"] == name}
            poor = good = 0
            for i, value in enumerate(values):
                poor, good = poor + by_bin.get(i, (0, 0))[0], good + by_bin.get(i, (0, 0))[1]
                for above, p, g in ((False, poor, good), (True, poor0 - poor, good0 - good)):
                    gain = _gain(p, g, poor0, good0) if p >= min_covered else 0.0
                    if gain > best * (1 + 1e-9):
                        best, chosen = gain, Condition(name, above, value)
        if chosen is None:
            break
        rule += (chosen,)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The beginning of ``rule`` that separates unseen documents best; empty if none is precise enough."""
    heads = [rule[:n] for n in range(1, len(rule) + 1)]
    found = rows.agg(*[F.count_if(F.expr(f"{_sql(h)} AND {'' if p else 'NOT '}poor")).alias(f"n{i}_{p}")
                       for i, h in enumerate(heads) for p in (0, 1)]).first()
    worth = [(found[f"n{i}_1"] - found[f"n{i}_0"], -i) for i in range(len(heads))
             if found[f"n{i}_1"] and found[f"n{i}_1"] >= min_precision * (found[f"n{i}_1"] + found[f"n{i}_0"])]
    return heads[-max(worth)[1]] if worth else ()


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a document's statistics meet; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(_sql(rule)), number).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Fixed limits: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_rules(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge documents: adds ``base_failed``, ``rule`` and ``kept``.

    Documents within the fixed limits of :func:`base_failed` are kept unless a
    learned rule rejects them; ``rule`` is that rule's number.
    """
    return (stats.withColumn("base_failed", base_failed()).withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a quality label; an id with several labels counts as poor if one of them is 0."""
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id") \
        .agg((F.min("quality") == 0).alias("poor"))
    return docs.join(marks, "doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their statistics and the verdict of the rules learned from the labelled ones."""
    checkpoint_dir(spark)
    stats = document_statistics(read(spark, folder, "documents")).checkpoint()
    rules = learn_rules(labelled(stats, read(spark, folder, "labels")).checkpoint())
    judged = apply_rules(stats, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rule")
