"""The reporting window derived from a run date.

The window starts on the first day of the fiscal year (April) that contains the
run date less 24 months, and ends the day after the run date.  Census dates
(31 March) are taken from the window's first and last calendar years and kept
when they fall inside the window.  All values are computed once on the Spark
driver from the run date and enter plans as literals, so Catalyst folds them
and pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

DEFAULT_RUN_DATE = dt.date(2026, 9, 30)
# The moment a run stamps rows it writes, when the caller gives none.
DEFAULT_NOW = dt.datetime(2026, 9, 30, 0, 0, 0)


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: dt.date | dt.datetime | str | None) -> dt.datetime:
    if value is None:
        return DEFAULT_NOW
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def ts_lit(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (dates become midnight)."""
    moment = as_datetime(value)
    return F.lit(moment.isoformat(sep=" ")).cast(TimestampNTZType())


@dataclass(frozen=True)
class ReportingWindow:
    run_date: dt.date
    start: dt.date
    end: dt.date
    census_dates: tuple[dt.date, ...]

    @property
    def ws(self) -> Column:
        return ts_lit(self.start)

    @property
    def we(self) -> Column:
        return ts_lit(self.end)

    @property
    def census_date(self) -> dt.date | None:
        return self.census_dates[-1] if self.census_dates else None


def reporting_window(run_date=DEFAULT_RUN_DATE, months_back: int = 24, fy_month: int = 4,
                     census_years: str = "endpoints") -> ReportingWindow:
    """Window bounds for a run date.

    ``census_years="endpoints"`` looks for 31 March only in the window's first and
    last years (the feed's rule); ``"all"`` takes every 31 March inside the window.
    """
    run = as_date(run_date)
    anchor = add_months(run, -months_back)
    fy_year = anchor.year - (1 if anchor.month < fy_month else 0)
    start = dt.date(fy_year, fy_month, 1)
    end = run + dt.timedelta(days=1)
    years = range(start.year, end.year + 1) if census_years == "all" else sorted({start.year, end.year})
    census = tuple(d for d in (dt.date(y, 3, 31) for y in years) if start <= d <= end)
    return ReportingWindow(run, start, end, census)
