"""Set operations over key sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(groups: dict[str, DataFrame], key: str = "person_id") -> DataFrame:
    """Union key sets with one boolean column per group, then collapse per key.

    One shuffle on the key replaces a chain of joins, one per group.
    """
    names = list(groups)
    out = None
    for name, f in groups.items():
        part = f.select(F.col(key).alias(key), *[F.lit(n == name).alias(n) for n in names])
        out = part if out is None else out.unionByName(part)
    return out.groupBy(key).agg(*[F.bool_or(F.col(n)).alias(n) for n in names])


def reconcile(a: DataFrame, b: DataFrame, key: str = "person_id") -> DataFrame:
    """Sizes of two key sets, their overlap and each one-sided difference.

    One full outer join of the two distinct key sets, then one aggregate.
    """
    ka = a.select(F.col(key).alias("_a")).filter(F.col("_a").isNotNull()).distinct()
    kb = b.select(F.col(key).alias("_b")).filter(F.col("_b").isNotNull()).distinct()
    j = ka.join(kb, ka["_a"] == kb["_b"], "full_outer")
    has_a, has_b = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    return j.agg(
        F.count_if(has_a).cast("bigint").alias("size_a"),
        F.count_if(has_b).cast("bigint").alias("size_b"),
        F.count_if(has_a & has_b).cast("bigint").alias("in_both"),
        F.count_if(has_a & ~has_b).cast("bigint").alias("only_a"),
        F.count_if(~has_a & has_b).cast("bigint").alias("only_b"),
    )


def symmetric_difference(a: DataFrame, b: DataFrame, key: str = "person_id",
                         only_a: str = "left", only_b: str = "joined") -> DataFrame:
    """Keys in exactly one of two sets, labelled by the side they are on."""
    ka = a.select(F.col(key).alias("_a")).distinct()
    kb = b.select(F.col(key).alias("_b")).distinct()
    j = ka.join(kb, ka["_a"] == kb["_b"], "full_outer")
    return (j.filter(F.col("_a").isNull() | F.col("_b").isNull())
            .select(F.coalesce("_a", "_b").alias(key),
                    F.when(F.col("_b").isNull(), F.lit(only_a)).otherwise(F.lit(only_b)).alias("change")))
