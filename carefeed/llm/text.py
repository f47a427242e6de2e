"""What the corpus jobs share: reading tables, words, and deterministic row keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carefeed.session import prepare

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
#: A word is a maximal run of anything else.
WORD = rf"[^{SPACE}]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One corpus table of ``folder``, stored as ``<table>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column as a string that is never null."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words (long); null text counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """A reproducible fold of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def thinned(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """All rows if there are few, else about twice ``most``, chosen by hash and so equally on every run."""
    share = min(1.0, (2 * most + 100) / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.lit(5), *keys), F.lit(2 ** 30)) <= int(share * 2 ** 30))


def some_rows(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, chosen by hash.  Thinning first keeps short what the partitions hand in."""
    return thinned(df, most, *keys).orderBy(F.xxhash64(F.lit(5), *keys), *keys).limit(most)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside ``use`` the value is a lambda variable, so nested lambdas that refer
    to it many times do not compute it again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def map_texts(docs: DataFrame, fields: Sequence[StructField], measure: Callable[[list[str]], list]) -> DataFrame:
    """``doc_id`` and the columns that ``measure`` makes of each batch of texts.

    ``measure`` gets whole texts, never null, and returns one sequence per field.
    Ids pass through untouched, whatever their type.
    """
    schema = StructType([docs.schema["doc_id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = measure(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=schema.names)

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, schema)
