"""A versioned state table on any Hadoop-compatible file system.

Rows are written to a folder of their own, which becomes the next
``version=NNNNNN`` once it is complete; readers take the newest version.  No
version is ever overwritten, so a failed or killed write leaves the previous
state readable, and a re-run simply writes the next version.

Several runs may write at once.  The one that publishes a number first has it;
the others apply their changes again, to the rows that the winner left (see
:meth:`VersionedTable.update`).  This rests on renames that refuse an existing
target, as HDFS has; stores without them need a single writer.

A backup can be a version that is pinned, which costs no copy.  Old versions that
nothing needs are listed by :meth:`VersionedTable.expendable`; removing them is
left to whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.sources.files import file_system
from carefeed.sources.schemas import STATE_SCHEMA
from carefeed.sources.tables import empty_table

PREFIX = "version="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema=STATE_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        fs, p = file_system(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(PREFIX):
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(PREFIX):]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{PREFIX}{version:06d}"

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given or newest complete version; an empty typed table if none exists."""
        v = self.latest() if version is None else version
        if v is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path_of(v))

    def read_all(self) -> DataFrame:
        """The rows of all complete versions together."""
        paths = [self.path_of(v) for v in self.versions()]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, *partition_by: str) -> int:
        """Write ``df`` as the next version and return its number."""
        folder = self._write_aside(df, *partition_by)
        while True:
            number = (self.latest() or 0) + 1
            if self._publish(folder, number):
                return number

    def update(self, change: Callable[[DataFrame], DataFrame]) -> int:
        """Write ``change(newest version)`` as the next version and return its number.

        If another run publishes a version in the meantime, ``change`` is applied
        anew to that one, so neither run undoes the other.  It must derive
        everything from the rows it is given.
        """
        while True:
            start = self.latest()
            folder = self._write_aside(change(self.read(start)))
            if self._publish(folder, (start or 0) + 1):
                return (start or 0) + 1
            self._discard(folder)

    def _discard(self, folder: str) -> None:
        """Remove a folder that this run wrote and could not publish."""
        fs, path = file_system(self.spark, folder)
        fs.delete(path, True)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select([df[f.name].cast(f.dataType) for f in self.schema.fields])

    def _write_aside(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"{self.root}/_writing-{uuid.uuid4().hex}"
        self._typed(df).write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        return folder

    def _publish(self, folder: str, number: int) -> bool:
        """Give a complete folder its number; false if another run has taken it."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(folder), hadoop.Path(self.path_of(number))
        files = hadoop.FileContext.getFileContext(
            source.getFileSystem(self.spark._jsc.hadoopConfiguration()).getUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            files.rename(source, target, options)
            return True
        except Py4JJavaError as e:
            if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise

    def pin(self, name: str, version: int | None = None) -> int | None:
        """Keep a version (by default the newest) under ``name``, however old it gets.  Returns its number.

        No data moves.  Pinning a table without versions pins nothing.
        """
        number = self.latest() if version is None else version
        if number is not None:
            fs, path = file_system(self.spark, f"{self.root}/_pins/{name}/{number}")
            fs.create(path, True).close()
        return number

    def pins(self) -> dict[str, int]:
        """Pinned versions by name; a name that was pinned again stands for its last version."""
        fs, path = file_system(self.spark, f"{self.root}/_pins")
        names = fs.listStatus(path) if fs.exists(path) else []
        return {n.getPath().getName(): max(int(v.getPath().getName()) for v in fs.listStatus(n.getPath())) for n in names}

    def expendable(self, keep: int = 7) -> list[str]:
        """Folders of versions that are neither pinned nor among the newest ``keep``, oldest first."""
        pinned = set(self.pins().values())
        return [self.path_of(v) for v in self.versions()[:-keep or None] if v not in pinned]


class BucketedTable(VersionedTable):
    """A versioned table cut into buckets by a key, of which a version may hold only some.

    A bucket's rows stand in the newest version that has it, so a run writes the
    buckets that it changes and leaves all other files alone.  A version that
    holds all rows is marked; nothing older is looked up.  The number of buckets
    cannot change later, so it is part of the folder's name.
    """

    WHOLE = "_whole"

    def __init__(self, spark: SparkSession, root: str, schema=STATE_SCHEMA, key: str = "person_id", buckets: int = 256):
        super().__init__(spark, f"{root.rstrip('/')}-by-{buckets}", schema)
        self.key, self.buckets = key, buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its key; rows without a key share one."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Where each bucket's rows stand in the given or newest version."""
        found: dict[int, str] = {}
        for v in reversed([v for v in self.versions() if version is None or v <= version]):
            fs, path = file_system(self.spark, self.path_of(v))
            names = [s.getPath().getName() for s in fs.listStatus(path)]
            for name in names:
                if name.startswith("bucket="):
                    found.setdefault(int(name[len("bucket="):]), f"{self.path_of(v)}/{name}")
            if self.WHOLE in names:
                break
        return found

    def read(self, version: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The given or newest version, or only some buckets of it."""
        paths = [p for b, p in sorted(self.folders(version).items()) if buckets is None or b in buckets]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_all(self) -> DataFrame:
        raise NotImplementedError("versions of a bucketed table hold only what changed")

    def update_some(self, affected: Callable[[DataFrame], DataFrame],
                    change: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]) -> int | None:
        """Write the buckets that a change affects as the next version and return the newest version's number.

        ``affected`` gets all rows and returns those keys (with the key column)
        whose rows change or are new; it should read few columns.  ``change``
        gets the rows of their buckets, and a function that keeps the rows of
        the same buckets in any other table with the key column.  Where nothing
        changes, nothing is written.  As in :meth:`update`, both are called anew
        if another run publishes first.
        """
        while True:
            start = self.latest()
            chosen = [r[0] for r in affected(self.read(start)).select(self.bucket()).distinct().collect()]
            if not chosen:
                return start
            rows = self.read(start, chosen)
            folder = self._write_buckets(change(rows, lambda df: df.where(self.bucket().isin(chosen))))
            if self._publish(folder, (start or 0) + 1):
                return (start or 0) + 1
            self._discard(folder)

    def _write_buckets(self, df: DataFrame) -> str:
        folder = f"{self.root}/_writing-{uuid.uuid4().hex}"
        # Rebalancing gives a bucket few files, and splits one that is too large for a task.
        self._typed(df).withColumn("bucket", self.bucket()).hint("rebalance", F.col("bucket")) \
            .write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        return folder

    def _write_aside(self, df: DataFrame, *partition_by: str) -> str:
        if partition_by:
            raise ValueError("a bucketed table is partitioned by its buckets only")
        folder = self._write_buckets(df)
        fs, path = file_system(self.spark, f"{folder}/{self.WHOLE}")
        fs.create(path, True).close()
        return folder

    def expendable(self, keep: int = 7) -> list[str]:
        """Folders of buckets that neither a pinned version nor one of the newest ``keep`` reads."""
        versions = self.versions()
        kept = {*versions[-max(keep, 1):], *self.pins().values()}
        needed = {p for v in kept for p in self.folders(v).values()}
        return sorted({p for v in versions for p in self.folders(v).values()} - needed)


def state_table(spark: SparkSession, root: str, buckets: int | None = None) -> VersionedTable:
    """The live state under ``root``; with ``buckets``, the one that is stored in that many buckets."""
    folder = f"{root.rstrip('/')}/state"
    return BucketedTable(spark, folder, buckets=buckets) if buckets else VersionedTable(spark, folder)


def backup_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/backups")


def backup_state(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """Copy the live state to a new backup version; an absent state backs up as an empty typed table."""
    live = state_table(spark, root).read()
    bk = backup_table(spark, root)
    v = bk.write(live)
    return v, bk.read(v)


def clone_structure(spark: SparkSession, src_root: str, dst_root: str) -> int:
    """Create an empty state table with the live table's structure (a new version at ``dst_root``)."""
    live = state_table(spark, src_root).read()
    return state_table(spark, dst_root).write(live.limit(0))


def restore(spark: SparkSession, root: str, backup_version: int) -> int:
    """Write a backup version back as the newest live state version."""
    return state_table(spark, root).write(backup_table(spark, root).read(backup_version))


def append_to_log(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append version rows to the append-only log at ``<root>/versions``.

    Append mode adds new files and never rewrites earlier ones, so readers of
    earlier versions are unaffected.
    """
    rows.write.mode("append").parquet(f"{root.rstrip('/')}/versions")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/versions")
