"""Cohort membership over many run dates, and records that no document carries."""

from __future__ import annotations

import datetime as dt

from carefeed.plans import membership
from tests.oracle import duck
from carefeed.plans.cohort import cohort_sql


def test_spans_are_cut_where_the_window_start_moves():
    day = dt.date
    assert membership.spans_of_equal_start(day(2025, 3, 30), day(2026, 4, 1)) == [
        (day(2025, 3, 30), day(2025, 3, 31), day(2022, 4, 1)), (day(2025, 4, 1), day(2026, 3, 31), day(2023, 4, 1)),
        (day(2026, 4, 1), day(2026, 4, 1), day(2024, 4, 1))]


def test_spells_over_years_match_each_days_cohort(spark, sf_dir):
    rows = membership.cohort_membership_spells(spark, sf_dir, "2018-02-01", "2026-10-30").collect()
    con = duck(sf_dir)
    for run in ["2018-02-01", "2019-03-31", "2019-04-01", "2022-11-17", "2024-02-29", "2026-03-31", "2026-04-01", "2026-10-30"]:
        day = dt.date.fromisoformat(run)
        expected = {r[0] for r in con.execute(cohort_sql(run)["spec_cohort"]).fetchall()}
        assert {r["person_id"] for r in rows if r["from_date"] <= day <= r["to_date"]} == expected
    last = {}
    for r in sorted(rows):
        assert r["from_date"] <= r["to_date"]
        assert r["person_id"] not in last or (r["from_date"] - last[r["person_id"]]).days > 1
        last[r["person_id"]] = r["to_date"]


def test_a_single_run_date(spark, sf_dir):
    rows = membership.cohort_membership_spells(spark, sf_dir, "2026-09-30", "2026-09-30").collect()
    assert rows and {(r["from_date"], r["to_date"]) for r in rows} == {(dt.date(2026, 9, 30),) * 2}
