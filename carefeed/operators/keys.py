"""Positions and fresh surrogate keys without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = (1 << 33) - 1

#: Offsets of up to this many partitions and groups (about 30 MB) are sent to every executor.
BROADCAST_ROWS = 500_000


def positions(df: DataFrame, group: str | None = None, order: list[str] | None = None,
              name: str = "_pos", fixed: bool = False) -> DataFrame:
    """Add a 0-based position within ``group`` (or the whole frame) without one big task.

    Rows are sorted inside their partitions by group (and ``order``), the
    result is checkpointed into the shared checkpoint folder so partitions stay
    fixed, and rows are counted per (partition, group).  Each row's position
    is its group's offset in that partition plus its place in the partition's
    contiguous run for the group.  The offsets table has one row per partition
    and group in it; it is broadcast while it is short and joined otherwise.
    """
    g = F.col(group) if group else F.lit(0)
    if fixed and not group and not order:
        # Already materialised input (a checkpoint or written table): its
        # partitions are fixed, so it is numbered in place.
        fixed_df = df.withColumn("_grp", g)
    else:
        fixed_df = df.withColumn("_grp", g).sortWithinPartitions("_grp", *(order or [])).checkpoint(eager=True)
    fixed = fixed_df
    counts = fixed.groupBy(F.spark_partition_id().cast("long").alias("_p"), F.col("_grp").alias("_g")).count().checkpoint()
    # Offsets come from two small windows over the counts (one row per
    # partition and group): rows of the same group in earlier partitions, and
    # rows of earlier groups in the same partition.  Nothing is collected.
    earlier_parts = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    earlier_groups = Window.partitionBy("_p").orderBy(F.col("_g").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", "_g",
                            F.coalesce(F.sum("count").over(earlier_groups), F.lit(0)).alias("_start"),
                            F.coalesce(F.sum("count").over(earlier_parts), F.lit(0)).alias("_before"))
    idx = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))
    with_idx = fixed.withColumn("_p", F.spark_partition_id().cast("long")).withColumn("_idx", idx)
    if counts.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    j = with_idx.join(offsets,
                      (with_idx["_p"] == offsets["_p"]) & with_idx["_grp"].eqNullSafe(offsets["_g"]), "inner")
    return j.withColumn(name, (F.col("_before") + F.col("_idx") - F.col("_start")).cast("bigint")) \
        .drop("_p", "_g", "_start", "_before", "_idx", "_grp")
