"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics of a text.  Its
covariance is shrunk towards the pooled one and towards a multiple of the
identity, which keeps it well conditioned when a class is rare or a statistic
hardly varies.  A document's score is the difference of its two log densities,
from Mahalanobis distances by Cholesky factors computed once per model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from carefeed.llm.text import fold, map_texts, read
from carefeed.session import checkpoint_dir

FEATURES = ("words", "word_length", "symbols", "capitals", "exclamations", "digits", "separators", "repeated_lines",
            "distinct_words", "common_word", "line_length")

_SYMBOLS = np.frombuffer(b"#*$%&<>~^=_\\{}[]", np.uint8)
_KIND = np.zeros(256, np.int64)
for _code, _bytes in enumerate((_SYMBOLS, np.arange(65, 91), np.frombuffer(b"!?", np.uint8), np.arange(48, 58),
                                np.frombuffer(b"|\t", np.uint8)), 1):
    _KIND[_bytes] = _code


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text, in the order of ``FEATURES``.

    Shares are smoothed by a few imagined ordinary characters or words, so that
    a short text is not extreme for one odd character, and then spread by the
    arcsine of the square root; counts are taken as logarithms.
    """
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=6)
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    n, size = len(words), len(raw)

    def share(part: float, whole: float, ordinary: float, weight: float) -> float:
        return float(np.arcsin(np.sqrt(min(1.0, (part + ordinary * weight) / (whole + weight)))))

    return [
        float(np.log1p(n)), float(np.log((size + 60) / (n + 10))), share(kinds[1], size, 0, 40), share(kinds[2], size, 0.02, 40),
        share(kinds[3], size, 0, 40), share(kinds[4], size, 0, 40), share(kinds[5], size, 0, 40),
        share(len(lines) - len(set(lines)), len(lines), 0, 2),
        float(np.log((len(counts) + 10) / (n + 10))), share(max(counts.values(), default=0), n, 0.05, 20),
        float(np.log((n + 20) / (len(lines) + 2))),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the array of transformed statistics; null text counts as empty."""
    return map_texts(docs, [StructField("x", ArrayType(DoubleType()))], lambda texts: [[statistics(t) for t in texts]])


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: class means, inverse Cholesky factors and log determinants, and calibration."""

    means: np.ndarray  # class, feature
    factors: np.ndarray  # class, feature, feature
    offset: float
    slope: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for rows of ``x``."""
        far = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
        return self.slope * (self.offset + 0.5 * (far[0].sum(axis=1) - far[1].sum(axis=1)))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -50, 50)))


def fit(labelled: DataFrame, label: str, pooled: float = 0.1, ridge: float = 0.02, slope: float = 0.25) -> Discriminant | None:
    """Fit the discriminant to all rows of ``labelled`` (``x`` and a 0/1 ``label``).

    Spark adds up each class's count, sums and products, so that two short rows
    reach the driver whatever the table's size.  ``pooled`` and ``ridge`` are
    the shares of the pooled covariance and of the identity in each class's
    covariance.  ``slope`` tempers the log odds, since statistics that agree
    with each other are counted as if they were separate evidence.  Returns
    None unless both classes occur.
    """
    p = len(FEATURES)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = [F.sum(F.col("x")[i]) for i in range(p)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    rows = {r[0]: np.array(r[1:], float) for r in
            labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)), *sums).collect()}
    if len(rows) < 2:
        return None
    counts = np.array([rows[c][0] for c in (0, 1)])
    means = np.array([rows[c][1:p + 1] / rows[c][0] for c in (0, 1)])
    spread = np.zeros((2, p, p))
    for c in (0, 1):
        for (i, j), value in zip(pairs, rows[c][p + 1:]):
            spread[c, i, j] = spread[c, j, i] = value / counts[c] - means[c, i] * means[c, j]
    common = np.tensordot(counts / counts.sum(), spread, 1)
    factors, logs = [], []
    for c in (0, 1):
        shrunk = (1 - pooled) * spread[c] + pooled * common
        shrunk = (1 - ridge) * shrunk + ridge * (np.trace(common) / p + 1e-6) * np.eye(p)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        logs.append(np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), float(np.log(counts[1] / counts[0]) + logs[0] - logs[1]), slope)


def score_documents(stats: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of measured documents; 0.5 without a model."""
    schema = StructType([stats.schema["doc_id"], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
            value = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(value)], names=schema.names)

    return stats.mapInArrow(score, schema)


def train_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """One label per id outside the held-out fold; an id with several labels takes the lowest."""
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
    return rows.groupBy("doc_id").agg(F.min(label).alias(label))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """Score every document by a model learned from labelled ones.

    Returns one row per input row: ``doc_id``, ``held_out`` (the id's fold is 0,
    so its label was not learned from; false for a null id), ``score`` and
    ``predicted`` (1 from ``threshold``).  Only the text enters a score.  Empty
    and null texts are scored like any other; repeated rows get equal scores.
    """
    checkpoint_dir(docs.sparkSession)
    stats = document_statistics(docs).checkpoint()
    model = fit(stats.join(train_labels(labels, "quality", folds, 0), "doc_id"), "quality")
    return score_documents(stats, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that the classifier does not reject, with the columns of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    stats = document_statistics(docs).checkpoint()
    model = fit(stats.join(train_labels(labels, "quality", 1, 1), "doc_id"), "quality")
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t or "") for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(x) >= threshold)) if model else batch

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones outside the held-out fold."""
    return classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
