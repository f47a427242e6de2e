"""Join patterns: lateral top-1, existence flags, either-path links, allow-lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Top-1 row per key under ``order``; callers end ``order`` with a tie-break.

    Planned as a partitioned ``row_number`` filter, which Catalyst turns into a
    window group limit: each task keeps one row per key while sorting.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def attach_latest(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                  order: Sequence[Column], fields: Sequence[Column]) -> DataFrame:
    """Left-join each parent to its latest child row; parents with none are kept."""
    top = latest_per_key(child.filter(F.col(child_key).isNotNull()), child_key, order)
    top = top.select(F.col(child_key).alias("_ck"), *fields)
    return parent.join(top, parent[parent_key] == top["_ck"], "left").drop("_ck")


def flag_if_exists(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                   flag: str, predicate: Column | None = None) -> DataFrame:
    """Mark join: ``flag`` is true when a matching child row exists, else false."""
    c = child if predicate is None else child.filter(predicate)
    keys = c.select(F.col(child_key).alias("_fk")).filter(F.col("_fk").isNotNull()).distinct()
    joined = parent.join(keys, parent[parent_key] == keys["_fk"], "left")
    return joined.withColumn(flag, F.col("_fk").isNotNull()).drop("_fk")


def link_by_either(facts: DataFrame, direct_key: str, bridge_key: str, bridge: DataFrame,
                   bridge_from: str, bridge_to: str, out_key: str = "person_id") -> DataFrame:
    """Attach facts to an owner directly or through a bridge table.

    The OR-join is split into two equi-joins and a distinct union, which keeps
    both paths shuffle joins instead of a nested-loop theta join.
    """
    direct = facts.filter(F.col(direct_key).isNotNull()).withColumn(out_key, F.col(direct_key))
    b = bridge.select(F.col(bridge_from).alias("_bfrom"), F.col(bridge_to).alias("_bto")) \
        .filter(F.col("_bfrom").isNotNull() & F.col("_bto").isNotNull()).distinct()
    via = facts.join(b, facts[bridge_key] == b["_bfrom"], "inner") \
        .withColumn(out_key, F.col("_bto")).drop("_bfrom", "_bto")
    return direct.unionByName(via).distinct()
