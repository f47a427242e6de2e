"""Reporting window bounds and the cleaning rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carefeed.functions import clean as X
from carefeed.functions.window import reporting_window
from carefeed.operators.filters import overlaps


@pytest.mark.parametrize("run,ws,we,census", [
    ("2026-03-29", "2023-04-01", "2026-03-30", []),
    ("2026-03-30", "2023-04-01", "2026-03-31", ["2026-03-31"]),
    ("2026-04-01", "2024-04-01", "2026-04-02", ["2026-03-31"]),
    ("2001-06-15", "1999-04-01", "2001-06-16", ["2001-03-31"]),
    ("2026-09-30", "2024-04-01", "2026-10-01", ["2026-03-31"]),
])
def test_window_bounds(run, ws, we, census):
    w = reporting_window(run)
    assert w.start.isoformat() == ws and w.end.isoformat() == we
    assert [d.isoformat() for d in w.census_dates] == census


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_compact_code_cuts_before_removing_spaces(spark):
    assert _one(spark, ["E3 x", " E17", "   E", None], lambda c: X.compact_code(c, 3)) == ["E3", "E1", None, None]


def test_referral_source_prefixes(spark):
    got = _one(spark, ["10 x", " 2B x", "6x", "5E", "1", "2b", None, "", "POLICE"], X.referral_source)
    assert got == ["10", "2B", "6", None, None, "2b", None, None, None]


def test_tri_bool(spark):
    got = _one(spark, ["y", "FALSE", "2", "yes", " t ", "0", "-1", "00", "", None], X.tri_bool)
    assert got == [True, False, True, None, True, False, True, False, None, None]


def test_unknown_reason_and_upn(spark):
    df = spark.createDataFrame([(" un4 ", "x"), (None, "un3 "), ("", "UN10"), (None, "A12345678901 "),
                                ("N/A", None)], "r string, u string")
    got = [r[0] for r in df.select(X.unknown_reason("r", "u")).collect()]
    assert got == ["un4", "UN3", "UN10", None, "N/A"]
    upn = [r[0] for r in spark.createDataFrame([("A123456789012  ",), ("A12345678901",), (None,)], "u string")
           .select(X.if_length("u", 13)).collect()]
    assert upn == ["A123456789012  ", None, None]


def test_sex_and_codes(spark):
    assert _one(spark, ["M", "f ", "Male", None, "U"], X.sex_code) == ["M", "f ", "U", "U", "U"]
    assert _one(spark, ["  WBRIX ", "", None], lambda c: X.clean_code(c, 4)) == ["WBRI", None, None]


def test_whole_number_and_json_codes(spark):
    assert _one(spark, [" 12 ", "12.5", "forty", "", "-3", None], X.whole_number) == [12, None, None, None, -3, None]
    got = _one(spark, ['["1A","2B"]', "", "null", None, "not json"], X.json_codes)
    assert got == [["1A", "2B"], [], [], [], []]


def test_overlap_ends_inclusive(spark):
    w = reporting_window("2026-09-30")
    rows = [(dt.datetime(2026, 10, 1), None), (dt.datetime(2026, 10, 1, 0, 0, 1), None),
            (dt.datetime(2020, 1, 1), dt.datetime(2024, 4, 1)), (None, None),
            (dt.datetime(2020, 1, 1), dt.datetime(2024, 3, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(F.coalesce(overlaps("s", "e", w), F.lit(False))).collect()]
    assert got == [True, False, True, False, False]


def test_a_final_line_end_is_not_overlooked(spark):
    from carefeed.functions import clean as X
    from carefeed.plans.checks import ID_CHARS, UPN_FORMAT
    row = spark.createDataFrame([("12\n", "A" * 13 + "\n")], "n string, upn string").select(
        X.tri_bool("n"), X.whole_number("n"), F.col("n").rlike(ID_CHARS), F.col("upn").rlike(UPN_FORMAT)).first()
    assert tuple(row) == (None, None, False, False)
