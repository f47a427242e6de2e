"""Repeatable sampling and top-k selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.functions.clean import col

_UNIT = float(2 ** 63)


def unit_hash(c, seed: int) -> Column:
    """A number in [0, 1) that depends only on the value and the seed.

    ``xxhash64`` is computed natively and identically on every executor, so
    a re-run or a different partitioning makes the same decisions.
    """
    h = F.xxhash64(F.lit(int(seed)), col(c).cast("string"))
    return (F.abs(h.cast("double")) / F.lit(_UNIT))


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep whole keys with probability ``fraction``: every row of a kept key stays."""
    return df.filter(unit_hash(key, seed) < F.lit(float(fraction)))


def sample_per_group(df: DataFrame, group: Column, order_key: str, n: int, seed: int,
                     group_name: str = "group") -> DataFrame:
    """Up to ``n`` rows per group, chosen by a seeded hash of ``order_key``.

    A partitioned ``row_number`` whose limit Catalyst pushes below the shuffle
    (window group limit), so each task keeps at most ``n`` rows per group even
    when one group holds most rows.
    """
    g = df.withColumn(group_name, group)
    w = Window.partitionBy(group_name).orderBy(
        F.xxhash64(F.lit(int(seed)), F.col(order_key).cast("string")), F.col(order_key))
    return g.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over at most k rows.
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))
