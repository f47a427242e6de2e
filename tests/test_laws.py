"""Queries whose results are stated as laws: batching, sampling, cohort changes."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

from carefeed.plans import cohort, delivery, state
from tests.conftest import data_root


def _base(folder="sf0.01"):
    return os.path.join(data_root(), folder)


def test_pending_batches_laws(spark):
    ready = {r["id"]: r["payload"] for r in delivery.pending_ready_and_rejected(spark, _base()).collect() if r["ready"]}
    batches = delivery.pending_batches(spark, _base()).collect()
    ids = [i for b in batches for i in b["record_ids"]]
    assert sorted(ids) == sorted(ready)
    sizes = sorted(len(b["record_ids"]) for b in batches)
    assert max(sizes) <= 100 and sizes.count(100) >= len(sizes) - 1
    for b in batches:
        body = json.loads(b["body"])
        assert body == [json.loads(ready[i]) for i in b["record_ids"]]


def test_sample_keys_share_and_repeatability(spark):
    people = {r["pers_person_id"] for r in pq.read_table(os.path.join(_base(), "person.parquet")).to_pylist()}
    a = {r["person_id"] for r in state.sample_keys(spark, _base(), 0.1, 11).collect()}
    b = {r["person_id"] for r in state.sample_keys(spark, _base(), 0.1, 11).collect()}
    c = {r["person_id"] for r in state.sample_keys(spark, _base(), 0.1, 12).collect()}
    n = len(people)
    assert a == b and a != c and a <= people
    assert abs(len(a) - 0.1 * n) <= max(1, 5 * math.sqrt(n * 0.1 * 0.9))


def test_sample_per_state_laws(spark):
    rows = pq.read_table(os.path.join(_base(), "api_data_staging.parquet")).to_pylist()
    groups = {}
    for r in rows:
        g = r["row_state"].strip().lower() if r["row_state"] is not None else None
        groups.setdefault(g, set()).add(r["id"])
    got = state.sample_per_state(spark, _base(), 2, 5).collect()
    again = state.sample_per_state(spark, _base(), 2, 5).collect()
    assert sorted(got) == sorted(again)
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    by_group = {}
    for r in got:
        assert r["id"] in groups[r["row_state_group"]]
        by_group[r["row_state_group"]] = by_group.get(r["row_state_group"], 0) + 1
    assert by_group == {g: min(2, len(v)) for g, v in groups.items()}


def test_cohort_changes_empty_for_equal_dates(spark):
    assert cohort.cohort_changes_between_runs(spark, _base(), "2026-09-30", "2026-09-30").count() == 0
    far = cohort.cohort_changes_between_runs(spark, _base(), "2025-06-01", "2026-09-30").collect()
    assert {r["change"] for r in far} <= {"joined", "left"}


def test_richest_documents(spark):
    rows = state.top_documents(spark, _base(), 5, by="episodes").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    counts = [r["episodes"] for r in rows]
    assert counts == sorted(counts, reverse=True) and counts[0] > 0
