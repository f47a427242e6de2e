"""Small made-up tables for the corpus jobs."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Rows that break careless code, and extra columns whose names clash with what the jobs add."""
    rows = [(1, "one two three", "a"), (1, "one two three", "a"), (2, None, None), (3, "", "b"), (4, " \t\n ", "b"),
            (None, "no id here", None), (None, None, "c"), (5, words(1, 4000), "a"), (6, words(1, 4000), "b"),
            (7, "\U0001f600 é 日本 x" * 3, "c"), (7, "same id, other text", "c"), (8, "a" * 5000, "a")]
    docs = documents(spark, rows)
    clash = ("size", "finish", "key", "row", "spans", "blob", "score", "node", "root", "length", "slice", "x")
    return docs.selectExpr("*", *[f"'kept' AS {c}" for c in clash])


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
