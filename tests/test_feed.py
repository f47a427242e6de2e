"""The nightly build end to end: report, backup, new state version, version log."""

from __future__ import annotations

import datetime as dt
import os

from carefeed.plans.feed import nightly_build
from carefeed.plans.state import append_versions
from carefeed.sources.state import append_to_log, read_log, state_table
from tests.conftest import data_root

NOW = dt.datetime(2026, 9, 30, 1, 0)


def test_two_nights(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    r1 = nightly_build(spark, src, scratch_dir, now=NOW)
    assert r1["state_version"] == 1 and r1["backup_version"] is None and r1["validation"]
    live = state_table(spark, scratch_dir)
    first = {r["person_id"]: r for r in live.read().collect()}
    assert first and all(r["row_state"] == "new" for r in first.values())
    r2 = nightly_build(spark, src, scratch_dir, now=NOW + dt.timedelta(days=1), validate=False)
    assert r2["state_version"] == 2 and r2["backup_version"] == 1
    assert list(live.pins().values()) == [1] and live.expendable(keep=1) == []
    second = {r["person_id"]: r for r in live.read().collect()}
    # Same sources, same documents: nothing changes on the second night.
    assert {p: (r["id"], r["row_state"], r["current_hash"]) for p, r in second.items()} == \
        {p: (r["id"], r["row_state"], r["current_hash"]) for p, r in first.items()}
    assert live.read(1).count() == len(first)


def test_version_log_appends(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001")
    rows = append_versions(spark, src, now=NOW)
    n = rows.count()
    append_to_log(spark, scratch_dir, rows)
    append_to_log(spark, scratch_dir, rows.limit(3))
    assert read_log(spark, scratch_dir).count() == n + 3


def _accepting_service():
    """A made-up receiving service that acknowledges every record."""
    import json

    def post(body):
        items = json.loads(body)
        return 200, json.dumps([f"2026-09-30_02:00:00.0_{x['la_child_id']}" for x in items])
    return post


def test_build_submit_then_delta(spark, scratch_dir):
    from pyspark.sql import functions as F

    from carefeed.plans.feed import submit
    src = os.path.join(data_root(), "sf0.001")
    nightly_build(spark, src, scratch_dir, now=NOW, validate=False)
    out = submit(spark, scratch_dir, os.path.join(scratch_dir, "run1"), _accepting_service(), mode="full", now=NOW,
                 clock=lambda: NOW)
    live = state_table(spark, scratch_dir)
    st = live.read()
    assert out["state_version"] == 2
    assert st.filter(F.col("submission_status") != "sent").count() == 0
    assert st.filter(F.col("previous_hash") != F.col("current_hash")).count() == 0
    # Next night, nothing changed: a delta run has nothing to send.
    nightly_build(spark, src, scratch_dir, now=NOW + dt.timedelta(days=1), validate=False)
    out2 = submit(spark, scratch_dir, os.path.join(scratch_dir, "run2"), _accepting_service(), mode="delta",
                  now=NOW, clock=lambda: NOW)
    assert out2["attempts"] == 0
