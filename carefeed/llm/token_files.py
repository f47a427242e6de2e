"""Token ids of a corpus as Parquet files, made for selective reads.

Documents lie in order of their id, one row each, with their ids as a list
column.  The list is dictionary encoded, which takes about two bytes an id; the
numbers beside it are delta encoded.  Row groups and pages are kept small enough,
and indexed, that a reader fetches the pages of the documents it asks for, or
the lengths of all documents without touching a single id.

Every file states positions from the beginning of its part, so that parts are
written independently; readers add what lies before the part.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from carefeed.llm.encoding import encoder
from carefeed.llm.text import read, text_of
from carefeed.session import checkpoint_dir

#: How the files are laid out: row groups of up to 64 MB in pages of 64 KB; both kinds of index are always written.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("part", "start", "doc_id", "n_tokens")},
}

#: The starts of up to this many parts are sent to every executor; more are joined.
BROADCAST_PARTS = 500_000


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, part_bytes: int = 128 << 20) -> None:
    """Encode every whole text and write the ids to ``folder``, which must not exist.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A document's ids end with id 0, so a null or empty text is that one id.
    Documents are in ascending order of ``doc_id``, those without an id first;
    documents with equal ids are ordered by their texts' hash and all kept.
    A part holds about ``part_bytes`` of text.  An empty table makes a readable
    folder without rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // part_bytes)
    # Many rows may share an id, or be copies of one row: the hash and the place they come from deal them to several parts.
    placed = texts.withColumn("tie", F.xxhash64("text")).withColumn("origin", F.spark_partition_id()) \
        .repartitionByRange(parts, "doc_id", "tie", "origin").sortWithinPartitions("doc_id", "tie") \
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    schema = StructType([StructField("part", IntegerType()), StructField("start", LongType()), docs.schema["doc_id"],
                         StructField("n_tokens", IntegerType()), StructField("tokens", ArrayType(IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(tokenizer).document, 0
        for batch in batches:
            ids = [encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *ids]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array(before + ends[:-1]), batch.column("doc_id"),
                 pa.array(np.diff(ends), pa.int32()), tokens], names=schema.names)
            before += int(ends[-1])

    placed.mapInArrow(encoded, schema).write.options(**LAYOUT).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of all documents; ``start`` counts the ids of all documents before.

    Columns that are not used are not read, and conditions on ``doc_id`` skip
    the pages that cannot hold it.
    """
    rows = spark.read.parquet(folder)
    return _with_base(rows, _bases(rows)).select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "tokens")


def read_span(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """Ids ``first`` to ``last`` (exclusive) of the whole corpus, counted from 0.

    Returns ``start, tokens``, a row for each document in the span, whose ids
    outside it are cut off.  Only parts and pages that overlap it are read.
    """
    rows = spark.read.parquet(folder)
    bases = _bases(rows).where((F.col("base") < last) & (F.col("base") + F.col("size") > first))
    place = F.struct("part", "base")
    head, tail = bases.agg(F.min(place), F.max(place)).first()
    if head is None:
        return rows.select("start", "tokens").limit(0)
    part, start, end = F.col("part"), F.col("start"), F.col("start") + F.col("n_tokens")
    inside = part.between(head["part"], tail["part"]) & ((part > head["part"]) | (end > first - head["base"])) \
        & ((part < tail["part"]) | (start < last - tail["base"]))
    start = F.col("base") + start
    skipped = F.greatest(F.lit(first) - start, F.lit(0))
    kept = F.least(F.lit(last) - start, F.col("n_tokens")) - skipped
    return _with_base(rows.where(inside), bases).select(
        (start + skipped).alias("start"), F.slice("tokens", (skipped + 1).cast("int"), kept.cast("int")).alias("tokens"))


def _bases(rows: DataFrame) -> DataFrame:
    """``part, size, base`` of every part: its ids and the ids before it.  One row per part is all the window sees."""
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))


def _with_base(rows: DataFrame, bases: DataFrame) -> DataFrame:
    bases = bases.select("part", "base").persist()
    return rows.join(F.broadcast(bases) if bases.count() <= BROADCAST_PARTS else bases, "part")


def checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the last is the crc32 of a row's ids as little-endian unsigned 32-bit numbers."""
    schema = StructType([documents.schema["doc_id"], StructField("start", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_crc32", LongType())])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ends = tokens.offsets.to_numpy()
            ids = tokens.values.to_numpy().astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
                                              pa.array(crc, pa.int64())], names=schema.names)

    return documents.select("doc_id", "start", "tokens").mapInArrow(summed, schema)


def token_file_contents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to files in the shared checkpoint folder, and sum up what the files hold.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    docs = read(spark, folder, "documents")
    files = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return checksums(read_token_files(spark, files))
