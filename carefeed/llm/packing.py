"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, what attention within documents costs).  Pieces are placed
longest first; each goes to the open sequence whose weighted residual vector
would be smallest, among those with room in every dimension, and to a new
sequence if there is none.  Pieces are dealt at random into blocks of bounded
size that are packed independently, so the unfilled rest stays a small share of
any corpus and no task sees more than one block at a time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from carefeed.llm.encoding import encoder
from carefeed.llm.text import read, text_of
from carefeed.session import checkpoint_dir


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones at its end, a shorter one may begin it."""
    first = length % most
    return [(0, first)] * bool(first) + [(at, most) for at in range(first, length, most)]


def tokenised_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, with_ids: bool = False) -> DataFrame:
    """Pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType()),
                         *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).document
        for batch in batches:
            rows, held = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text)
                if with_ids:
                    held.append(ids)
                rows += [(i, piece, start, length, zlib.crc32(ids[start:start + length]))
                         for piece, (start, length) in enumerate(cut(len(ids), max_tokens))]
            at, piece, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)]
            if with_ids:  # pieces follow each other as the texts' ids do
                ends = np.cumsum([0, *numbers[1]]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([[], *held]).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(pieces, schema)


def best_fit(tokens: np.ndarray, capacity: tuple[int, int, int],
             weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of the given lengths; returns each one's sequence (from 0) and offset.

    ``capacity`` limits tokens, pieces and attention cost per sequence.  Among
    sequences with room in all three, the one left with the smallest weighted
    norm of relative residuals takes the piece.  A piece that exceeds a limit
    by itself gets a sequence of its own.
    """
    tokens = np.asarray(tokens, np.int64)
    limits = np.asarray(capacity, np.int64)
    scale = np.sqrt(np.asarray(weights)) / limits
    bins, offsets = np.empty(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    order = np.argsort(-tokens, kind="stable")
    least = int(tokens.min(initial=limits[0]))
    room = np.empty((3, len(tokens)), np.int64)  # of sequences that can still take the shortest piece
    name = np.empty(len(tokens), np.int64)
    n_open = n_bins = 0
    for i in order:
        need = np.array([tokens[i], 1, tokens[i] ** 2])
        left = room[:, :n_open] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            j = fits[np.argmin(((left[:, fits] * scale[:, None]) ** 2).sum(axis=0))]
            bins[i], offsets[i] = name[j], limits[0] - room[0, j]
            room[:, j] -= need
        else:
            j, n_open = n_open, n_open + 1
            bins[i], name[j], n_bins = n_bins, n_bins, n_bins + 1
            room[:, j] = limits - need
        if room[0, j] < least or room[1, j] < 1 or room[2, j] < least ** 2:  # full: its place goes to the last one
            n_open -= 1
            room[:, j], name[j] = room[:, n_open], name[n_open]
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, max_pieces: int | None = None,
                   max_cost: int | None = None, block: int = 8192, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences; one row per piece.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    and ``ids`` before the last two if ``with_ids``: a sequence is then the ids
    of its rows by ascending offset.
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document's ids end with id 0; only documents of more than
    ``max_tokens`` ids are cut.  ``max_pieces`` and ``max_cost`` limit a
    sequence's documents and attention cost; unset, only tokens bind.

    A null or empty text is one piece that holds the closing id.  Repeated rows
    and ids are packed as often as they occur.  An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    capacity = (max_tokens, max_pieces or max_tokens, max_cost or max_tokens ** 2)
    # Written once: tokenising is the costly part, and row numbers must not change if a task is repeated.
    pieces = tokenised_pieces(docs, tokenizer, max_tokens, with_ids).checkpoint()
    blocks = max(1, -(-pieces.count() // block))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        names = bins * blocks + rows["block"][0].as_py()
        return rows.drop_columns("block").append_column("sequence_id", pa.array(names)) \
            .append_column("offset", pa.array(offsets))

    return dealt.groupBy("block").applyInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), path)
