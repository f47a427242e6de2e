"""Aggregations: ordered nesting of child rows, code sets, spans, counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.functions.clean import col


# Sort keys for ``nest``.  Each helper returns the struct fields that make
# ``sort_array`` order items as asked; NULL placement is explicit.
def asc(c, nulls_last: bool = True) -> list[Column]:
    c = col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc_time(c, nulls_last: bool = True) -> list[Column]:
    """Descending order of a timestamp, as an ascending key on negated microseconds."""
    c = col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), -F.unix_micros(c.cast("timestamp"))]


def desc_num(c, nulls_last: bool = True) -> list[Column]:
    c = col(c)
    return [c.isNull() if nulls_last else c.isNotNull(), -c.cast("long")]


def wrapped(item: Column, order: Sequence[Column]) -> Column:
    """An item with its sort keys in front, ready for ``collect_list`` and ``sort_array``."""
    return F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order)], item.alias("_item"))


def unwrap_sorted(c, empty_as_null: bool = False) -> Column:
    """Sort collected wrapped items and strip their keys (optionally NULL when empty)."""
    c = col(c)
    out = F.transform(F.sort_array(c), lambda x: x["_item"])
    return F.when(F.size(c) > 0, out) if empty_as_null else out


def nest(df: DataFrame, key: str | Sequence[str], item: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Child rows to one ordered array of objects per parent key.

    Items are collected with their sort keys and sorted inside the aggregate
    buffer (``sort_array`` of structs, natively compared), then the keys are
    stripped.  The whole item takes part in the comparison, so ties are broken
    by content and the order is total.  Parents with no rows get no output row,
    so a later left join yields NULL rather than ``[]``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys)
            .agg(F.collect_list(wrapped(item, order)).alias("_items"))
            .select(*keys, unwrap_sorted("_items").alias(name)))


def code_set(df: DataFrame, key: str, code: Column, cap: int = 12, name: str = "codes") -> DataFrame:
    """Cleaned codes per key: NULLs dropped, de-duplicated, sorted, first ``cap`` kept.

    ``collect_set`` de-duplicates in the map-side buffer, so a key with many
    repeated rows ships only its distinct codes.
    """
    return (df.select(F.col(key).alias(key), code.alias("_code"))
            .filter(F.col("_code").isNotNull())
            .groupBy(key)
            .agg(F.slice(F.array_sort(F.collect_set("_code")), 1, cap).alias(name)))


def with_default_codes(c, default: str = "NONE") -> Column:
    """NULL or empty code arrays become ``[default]``."""
    c = col(c)
    return F.when(c.isNull() | (F.size(c) == 0), F.array(F.lit(default))).otherwise(c)


def collapse_min(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key set, each other column its independent minimum."""
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in cols])


def activity_span(df: DataFrame, key: str, ts: str) -> DataFrame:
    """First and last time and the number of rows per key."""
    return df.groupBy(key).agg(
        F.min(ts).alias("first_activity"),
        F.max(ts).alias("last_activity"),
        F.count(F.lit(1)).alias("activities"),
    )


def count_flags(df: DataFrame, flags: Sequence[str], total: str = "total") -> DataFrame:
    """One row: the row count and the number of rows where each flag is true."""
    aggs = [F.count(F.lit(1)).alias(total)]
    aggs += [F.coalesce(F.count_if(F.col(f)), F.lit(0)).alias(f) for f in flags]
    return df.agg(*aggs)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  payload: dict[str, Column], pick: str = "min") -> DataFrame:
    """Top-1 row per key as a plain aggregate: ``min`` (or ``max``) of a struct.

    The struct holds the ordering keys first and the wanted values after them,
    so the aggregate keeps exactly the first row under that order (remaining
    fields break ties).  Unlike a window, this combines map-side: a key that
    holds a third of all rows still ships one row per task to the reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    names = list(payload)
    wrapped = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order)],
                       *[payload[n].alias(n) for n in names])
    agg = F.min(wrapped) if pick == "min" else F.max(wrapped)
    return df.groupBy(*keys).agg(agg.alias("_top")).select(*keys, *[F.col("_top")[n].alias(n) for n in names])
