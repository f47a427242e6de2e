"""Interval and date predicates, and the filters built from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.functions.clean import col
from carefeed.functions.window import ReportingWindow, ts_lit


def overlaps(start, end, w: ReportingWindow, closed: bool = True) -> Column:
    """``start <= we AND (end IS NULL OR end >= ws)``; a NULL start never qualifies.

    ``closed=False`` makes the window end exclusive (``start < we``).
    """
    s, e = col(start), col(end)
    head = (s <= w.we) if closed else (s < w.we)
    return s.isNotNull() & head & (e.isNull() | (e >= w.ws))


def overlapping(df: DataFrame, start, end, w: ReportingWindow, closed: bool = True) -> DataFrame:
    return df.filter(overlaps(start, end, w, closed))


def in_window(c, w: ReportingWindow, closed: bool = True) -> Column:
    """``ws <= c <= we`` (or ``< we`` when ``closed=False``); NULL never matches."""
    c = col(c)
    return (c >= w.ws) & ((c <= w.we) if closed else (c < w.we))


def any_date_in(df: DataFrame, cols: Sequence, w: ReportingWindow) -> DataFrame:
    """Rows with at least one of ``cols`` inside the window."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(in_window(c, w), F.lit(False))
    return df.filter(cond)


def active_members(df: DataFrame, key: str, start: str, end: str, w: ReportingWindow,
                   open_at: dt.date | None = None, distinct: bool = True) -> DataFrame:
    """Distinct non-NULL keys having an interval that overlaps the window.

    With ``open_at`` the interval must also be open at that date.
    """
    cond = overlaps(start, end, w)
    if open_at is not None:
        cond = cond & (F.col(end).isNull() | (F.col(end) >= ts_lit(open_at)))
    out = df.filter(cond & F.col(key).isNotNull()).select(F.col(key).alias("person_id"))
    return out.distinct() if distinct else out


def ever_coded(df: DataFrame, key: str, code: str) -> DataFrame:
    """Distinct keys with any code that is not blank after trimming spaces."""
    return (df.filter(F.col(key).isNotNull() & (F.trim(F.col(code)) != ""))
            .select(F.col(key).alias("person_id")).distinct())


def recent_activity(df: DataFrame, key: str, dates: Sequence[str], cutoff: Column,
                    open_end: str | None = None) -> DataFrame:
    """Distinct keys with any listed date on or after ``cutoff``, or an open end."""
    cond = F.lit(False)
    for d in dates:
        cond = cond | F.coalesce(F.col(d) >= cutoff, F.lit(False))
    if open_end is not None:
        cond = cond | F.col(open_end).isNull()
    return df.filter(F.col(key).isNotNull() & cond).select(F.col(key).alias("person_id")).distinct()


def drop_sentinels(df: DataFrame, keys: dict[str, Sequence[str]] | None = None,
                   dates: Sequence[str] = (), floor: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Remove placeholder keys (NULL or a listed value) and placeholder dates.

    A date that is NULL or at or before ``floor`` midnight is a placeholder.
    """
    cond = F.lit(True)
    for k, bad in (keys or {}).items():
        cond = cond & F.col(k).isNotNull() & ~F.col(k).isin(*bad)
    for d in dates:
        cond = cond & F.col(d).isNotNull() & (F.col(d) > ts_lit(floor))
    return df.filter(cond)


def active_on(start, end, days: Sequence[dt.date]) -> Column:
    """True when the interval contains midnight of any listed day, ends inclusive.

    The day list is tiny and known on the Spark driver, so this is a plain
    predicate: no join and no shuffle.
    """
    s, e = col(start), col(end)
    cond = F.lit(False)
    for d in days:
        t = ts_lit(d)
        cond = cond | ((s <= t) & (e.isNull() | (e >= t)))
    return F.coalesce(cond, F.lit(False))
