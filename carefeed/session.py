"""Session settings the feed relies on, and access to the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import weakref
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every feed job expects.  They only fill gaps: a value the cluster
# already set wins, except the session time zone, which must be UTC because
# the extracts carry zone-less wall-clock times.
FEED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Documents travel to Python helpers in Arrow batches; at the stock 10,000
    # rows a batch of large documents can reach gigabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

# Contexts that already carry this package; a stopped context drops out by itself.
_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# Set on each session that has been prepared; a new session starts without it.
_MARK = "spark.carefeed.prepared"


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process (``local-cluster`` is not)."""
    return re.match(r"local(\[|$)", spark.sparkContext.master) is not None


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage only into this folder, which a cluster must put on shared
    storage.  Only a local session (a single machine) without the setting gets
    a fresh folder of its own; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carefeed-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")


def _ship_package(spark: SparkSession) -> None:
    """On a local session, make this package importable by Python workers.

    A cluster installs the package on its executors; a local session started
    from another folder would otherwise leave workers unable to import it.
    """
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="carefeed-pkg-"), "carefeed.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the feed's settings once per session."""
    if spark.conf.get(_MARK, None):
        return spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for k, v in FEED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    checkpoint_dir(spark)
    if _is_local(spark) and spark.sparkContext not in _SHIPPED:
        _ship_package(spark)
        _SHIPPED.add(spark.sparkContext)
    spark.conf.set(_MARK, "true")
    return spark


def scale_conf(input_bytes: int, executor_cores: int, executors: int,
               partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of extracts.

    Scan splits and shuffle partitions target ``partition_bytes`` each (small
    enough to sort and aggregate in one task's share of executor memory), with
    at least two waves of tasks over the cluster's cores.  AQE then coalesces
    small shuffle partitions and splits skewed ones at run time.  Apply the
    result when building the session; nothing here overrides a running one.
    """
    slots = max(1, executor_cores * executors)
    parts = max(2 * slots, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
