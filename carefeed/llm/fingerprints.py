"""Document fingerprints by order MinHash.

Plain MinHash compares which k-mers two texts hold; order MinHash also compares
how they are arranged, so that likeness follows edit distance.  For each of
several hash functions it takes the few k-mer occurrences with the least hash
values, puts them back in text order and hashes them as a tuple.  Occurrences
of a k-mer are numbered, so that repeats count as often as they are written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from carefeed.llm.text import map_texts, read, text_of


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass(frozen=True)
class OrderMinHash:
    """``functions`` tuples of ``chosen`` k-mers of ``k`` characters each."""

    k: int = 6
    functions: int = 32
    chosen: int = 2
    seed: int = 11

    def signature(self, text: str) -> np.ndarray:
        """One 32-bit number per hash function; a text shorter than ``k`` is a single k-mer."""
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        if len(code) < self.k:
            code = np.concatenate([code, np.zeros(self.k - len(code), np.uint64)])
        n = len(code) - self.k + 1
        rolled = np.zeros(n, np.uint64)
        for i in range(self.k):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + code[i:i + n]
        # Sorted by k-mer, then place: runs of equal k-mers number their occurrences.
        keyed = np.sort((_mixed(rolled) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64))
        at, kmer = keyed & np.uint64(0xFFFFFFFF), keyed >> np.uint64(32)
        index = np.arange(n)
        fresh = np.ones(n, bool)
        fresh[1:] = kmer[1:] != kmer[:-1]
        number = (index - np.maximum.accumulate(np.where(fresh, index, 0))).astype(np.uint64)
        numbered = _mixed(kmer + (number << np.uint64(32))).astype(np.uint32)
        rng = np.random.default_rng(self.seed)
        factors = rng.integers(0, 2 ** 31, self.functions, np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 2 ** 32, self.functions, np.uint32)
        least = np.empty((self.functions, min(self.chosen, n)), np.int64)
        for j in range(self.functions):
            values = numbered * factors[j] + shifts[j]
            for c in range(least.shape[1]):
                least[j, c] = values.argmin()
                values[least[j, c]] = 0xFFFFFFFF
        least = np.take_along_axis(least, np.argsort(at[least], axis=1), axis=1)
        out = np.arange(self.functions, dtype=np.uint64)
        for c in range(least.shape[1]):
            out = _mixed(out * np.uint64(31) + kmer[least[:, c]])
        return out.astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of hash functions on which two signatures agree."""
    return float((a == b).mean())


def written(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame, method: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Fingerprint every whole text: ``doc_id, fingerprint``, eight hex digits per hash function.

    Equal texts have equal fingerprints; null counts as the empty text.
    """
    return map_texts(docs, [StructField("fingerprint", StringType())],
                     lambda texts: [[written(method.signature(t)) for t in texts]])


def with_next(docs: DataFrame, per_slice: int = 2000) -> DataFrame:
    """Rows in slices of descending id, each slice followed by the next one's first row.

    Returns ``slice, guest, doc_id, tie, text``, partitioned by slice and sorted
    so that the row after each non-guest is its successor by descending id (the
    first row follows the last; null ids come last; equal ids go by content).
    Texts are shuffled once.  What is broadcast is one short row per slice.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", text_of(docs).alias("text"), F.col("doc_id").cast("double").alias("place"))
    slices = max(1, rows.count() // per_slice)
    splits = rows.approxQuantile("place", [i / slices for i in range(1, slices)], 0.25 / slices) if slices > 1 else []
    splits = [-float("inf"), *sorted(set(splits)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep").transform(rows)
    else:
        rows = rows.withColumn("bucket", F.lit(0.0))
    # Null ids form slice 0, below all others.
    rows = rows.select(F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("bucket") + 1).cast("long").alias("slice"),
                       "doc_id", F.xxhash64("text").alias("tie"), "text")
    order = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), "tie")
    down = Window.orderBy(F.desc("slice"))
    heads = rows.groupBy("slice").agg(F.max(order).alias("head"))
    heads = heads.select("slice", "head", F.coalesce(
        F.lag("slice").over(down), F.min("slice").over(Window.partitionBy())).alias("before"))
    marked = rows.withColumn("head", order).join(F.broadcast(heads), ["slice", "head"], "left")
    places = F.array(F.struct(F.col("slice"), F.lit(False).alias("guest")))
    guest = F.array(F.struct(F.col("before").alias("slice"), F.lit(True).alias("guest")))
    placed = marked.select(F.explode(F.when(F.col("before").isNull(), places).otherwise(F.concat(places, guest))).alias("to"),
                           "doc_id", "tie", "text").select("to.slice", "to.guest", "doc_id", "tie", "text")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), slices // 16)
    return placed.repartition(parts, "slice").sortWithinPartitions("slice", "guest", F.desc_nulls_last("doc_id"), F.desc("tie"))


def compare_edits(docs: DataFrame, method: OrderMinHash = OrderMinHash()) -> DataFrame:
    """Fingerprint every text and its edited version, and compare both with each other and with the next text.

    The edited text has its last third (rounded down) replaced by the beginning
    of the next document's text, by descending id.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``;
    one row per input row.  Texts of under three characters are not edited.
    """
    schema = StructType([docs.schema["doc_id"], StructField("n_chars", LongType()), StructField("edited_sha256", StringType()),
                         StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
                         StructField("near_edited", DoubleType()), StructField("near_next", DoubleType())])

    def compared(doc: tuple, following: str, after: np.ndarray) -> tuple:
        _, doc_id, text, own = doc
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        changed = method.signature(edited) if edited != text else own
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(changed),
                likeness(own, changed), likeness(own, after))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for part, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("slice", "guest", "doc_id", "text"))):
                own = method.signature(text)
                if last is not None and last[0] == part:
                    out.append(compared(last, text, own))
                last = None if guest else (part, doc_id, text, own)
            columns = list(zip(*out)) or [()] * len(schema)
            types = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return with_next(docs).select("slice", "guest", "doc_id", "text").mapInArrow(walk, schema)


def fingerprinted_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return compare_edits(read(spark, folder, "documents"))
