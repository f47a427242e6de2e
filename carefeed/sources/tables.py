"""Readers for the extract tables.

Tables are read with their declared schema so that a drifted file fails loudly
instead of changing the plan, and so column pruning and filter pushdown reach
the Parquet scan.  A table may live as ``<base>/<name>.parquet`` or as a
catalog table; optional tables that are missing become empty typed frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from carefeed.session import prepare
from carefeed.sources.files import path_exists
from carefeed.sources.folded import FOLDED
from carefeed.sources.schemas import CORE_TABLES, OPTIONAL_TABLES, SCHEMAS


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with the given schema.

    Built as an always-false filter over one generated row, so the optimizer
    sees an empty relation and prunes the joins and aggregates fed by it.
    """
    from pyspark.sql import functions as F
    return spark.range(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .filter(F.lit(False))


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small literal table (a few dozen rows) evaluated in the JVM."""
    from pyspark.sql import functions as F
    if not rows:
        return empty_table(spark, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _catalog_name(base: str, name: str) -> str:
    _, db, *rest = base.split(":")
    table = f"{rest[0] if rest else ''}{name}"
    return f"{db}.{table}" if db else table


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    """Whether ``base`` holds the table, looked up where Spark would read it."""
    if base.startswith("catalog:"):
        return spark.catalog.tableExists(_catalog_name(base, name))
    return path_exists(spark, _path(base, name))


def read_table(spark: SparkSession, base: str, name: str, optional: bool = False, distinct: bool = True) -> DataFrame:
    """Read one extract table with its declared schema.

    An ``optional`` table that is missing is read from the table that it is
    folded into, if there is one, and is empty otherwise.  Without ``distinct``
    its rows may repeat there, which saves a shuffle where repeats do no harm.

    ``base`` is a folder holding ``<name>.parquet`` files, or ``catalog:<db>`` to
    read catalog tables named ``<db>.<name>``; ``catalog:<db>:<prefix>`` reads
    ``<db>.<prefix><name>`` (an empty ``<db>`` uses the current database).
    """
    prepare(spark)
    schema = SCHEMAS[name]
    if not optional or table_exists(spark, base, name):
        return _read(spark, base, name, schema)
    folded = FOLDED.get(name)
    if folded and table_exists(spark, base, folded.holder):
        rows = folded.unfold(_read(spark, base, folded.holder, StructType.fromDDL(folded.columns)))
        return rows.distinct() if folded.repeats and distinct else rows
    return empty_table(spark, schema)


def files_of(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``path, file``: the files in the folder ``base`` that hold a table's rows, also where it is folded into another.

    ``file`` has the name, size and time of change that rows of the file carry
    as metadata.  File contents are not read.
    """
    folded = FOLDED.get(name)
    holder = name if table_exists(spark, base, name) or not folded else folded.holder
    if not table_exists(spark, base, holder):
        return spark.createDataFrame([], StructType([StructField("path", StringType()), StructField("file", FILE)]))
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(_path(base, holder)) \
        .select("path", file_identity())


#: What tells one state of a file from another.
FILE = StructType([StructField("file_path", StringType()), StructField("file_size", LongType()),
                   StructField("file_modification_time", TimestampType())])


def file_identity() -> Column:
    """The file that a row was read from; only for rows that come straight from files."""
    return F.struct(*[F.col(f"_metadata.{f}").alias(f) for f in ("file_path", "file_size", "file_modification_time")]) \
        .cast(FILE).alias("file")


def read_some_files(spark: SparkSession, base: str, name: str, paths: list[str]) -> DataFrame:
    """A table's rows in some of its files, maybe repeated, with the column ``file``."""
    folded = None if table_exists(spark, base, name) else FOLDED.get(name)
    schema = StructType.fromDDL(folded.columns) if folded else SCHEMAS[name]
    rows = spark.read.schema(schema).parquet(*paths)
    return (folded.unfold(rows) if folded else rows).select("*", file_identity())


def _read(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    if base.startswith("catalog:"):
        df = spark.table(_catalog_name(base, name))
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(_path(base, name))


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict, prefix: str = "",
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 64) -> DataFrame:
    """Read one extract table from a relational database with its declared schema.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries; otherwise one task reads the table.
    """
    prepare(spark)
    schema = SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"{prefix}{name}")
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_sources(spark: SparkSession, base: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily load named tables; optional sections' tables default to empty."""
    wanted = list(names) if names is not None else list(CORE_TABLES) + list(OPTIONAL_TABLES)
    return {n: read_table(spark, base, n, optional=n in OPTIONAL_TABLES) for n in wanted}
