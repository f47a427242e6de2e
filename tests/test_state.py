"""State transitions: merge laws, multi-day builds and the versioned store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carefeed.operators.statemachine import merge_snapshot, reflag
from carefeed.sources.schemas import STATE_SCHEMA
from carefeed.sources.state import backup_state, state_table

NOW1, NOW2, NOW3 = dt.datetime(2026, 9, 28), dt.datetime(2026, 9, 29), dt.datetime(2026, 9, 30)


def _snap(spark, rows):
    return spark.createDataFrame(rows, "person_id string, legacy_id string, json_payload string, current_hash string")


def _state(df):
    return {r["person_id"]: r.asDict() for r in df.collect()}


def test_three_daily_snapshots(spark, scratch_dir):
    store = state_table(spark, scratch_dir)
    assert store.read().count() == 0
    day1 = _snap(spark, [("a", "L1", '{"v":1}', "H1"), ("b", None, '{"v":2}', "H2")])
    store.write(merge_snapshot(store.read(), day1, NOW1))
    s1 = _state(store.read())
    assert {p: (r["row_state"], r["submission_status"]) for p, r in s1.items()} == {
        "a": ("new", "pending"), "b": ("new", "pending")}
    assert len({r["id"] for r in s1.values()}) == 2
    # Day 2: a changes (hash case differs only for b, which is not a change), c arrives.
    day2 = _snap(spark, [("a", "L1", '{"v":9}', "H9"), ("b", None, '{"v":2}', "h2"), ("c", "L3", '{"v":3}', "H3")])
    store.write(merge_snapshot(store.read(), day2, NOW2))
    s2 = _state(store.read())
    assert s2["a"]["row_state"] == "updated" and s2["a"]["previous_hash"] == "H1" and s2["a"]["current_hash"] == "H9"
    assert s2["b"]["row_state"] == "new" and s2["b"]["last_updated"] == NOW1
    assert s2["c"]["row_state"] == "new" and s2["c"]["id"] not in {s1["a"]["id"], s1["b"]["id"]}
    # Day 3: b disappears.
    day3 = _snap(spark, [("a", "L1", '{"v":9}', "H9"), ("c", "L3", '{"v":3}', "H3")])
    store.write(merge_snapshot(store.read(), day3, NOW3))
    s3 = _state(store.read())
    assert s3["b"]["row_state"] == "deleted" and s3["b"]["last_updated"] == NOW3
    assert s3["a"]["row_state"] == "updated"
    # Earlier versions stay readable.
    assert store.versions() == [1, 2, 3] and store.read(1).count() == 2


def test_merge_twice_at_same_now_changes_nothing(spark, scratch_dir):
    base = spark.createDataFrame([], STATE_SCHEMA)
    snap = _snap(spark, [("a", "L", "{}", "H"), ("b", None, "{}", "K")])
    once = merge_snapshot(base, snap, NOW1)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice = sorted(tuple(r) for r in merge_snapshot(once, snap, NOW1).collect())
    assert once_rows == twice


def test_null_stored_hash_counts_as_changed(spark):
    st = spark.createDataFrame([(1, "a", None, None, "{}", None, None, None, "sent", None, None, "unchanged", None)],
                               STATE_SCHEMA)
    out = merge_snapshot(st, _snap(spark, [("a", None, "{}", "H")]), NOW1).first()
    assert out["row_state"] == "updated" and out["submission_status"] == "pending"


def test_reflag_null_safe(spark):
    rows = [(1, "a", None, None, "{}", None, "AB", "ab", "sent", None, "r", "unchanged", None),
            (2, "b", None, None, "{}", None, None, None, "sent", None, "r", "unchanged", None),
            (3, "c", None, None, "{}", None, "AB", None, "sent", None, "r", "unchanged", None)]
    out = {r["id"]: r["row_state"] for r in reflag(spark.createDataFrame(rows, STATE_SCHEMA), NOW1).collect()}
    assert out == {1: "unchanged", 2: "unchanged", 3: "updated"}


def test_backup_of_absent_state_is_empty_and_typed(spark, scratch_dir):
    v, df = backup_state(spark, scratch_dir)
    assert v == 1 and df.count() == 0 and df.schema == STATE_SCHEMA


def test_new_ids_are_unique_across_partitions(spark):
    base = spark.createDataFrame([(10, "x", None, None, "{}", None, "H", None, "sent", None, None, "new", None)],
                                 STATE_SCHEMA)
    snap = spark.range(0, 1000).select(F.col("id").cast("string").alias("person_id"),
                                        F.lit(None).cast("string").alias("legacy_id"),
                                        F.lit("{}").alias("json_payload"), F.lit("H").alias("current_hash")) \
        .repartition(7)
    out = merge_snapshot(base, snap, NOW1)
    ids = [r["id"] for r in out.collect()]
    assert len(ids) == 1001 and len(set(ids)) == 1001 and min(i for i in ids if i != 10) == 11


def test_merge_options(spark):
    rows = [(1, "a", None, '{"v":0}', '{"v":1}', None, "H1", "H0", "pending", None, None, "updated", NOW1),
            (2, "b", None, None, "{}", None, "HB", None, "sent", None, None, "deleted", NOW1)]
    st = spark.createDataFrame(rows, STATE_SCHEMA)
    snap = _snap(spark, [("a", None, '{"v":2}', "H2")])
    out = {r["person_id"]: r for r in merge_snapshot(st, snap, NOW2, stamp_once=True, requeue_deletes=True,
                                                         baseline="acknowledged").collect()}
    assert out["a"]["previous_hash"] == "H0" and out["a"]["current_hash"] == "H2"
    assert out["b"]["last_updated"] == NOW1 and out["b"]["submission_status"] == "pending"
    plain = {r["person_id"]: r for r in merge_snapshot(st, snap, NOW2).collect()}
    assert plain["a"]["previous_hash"] == "H1" and plain["b"]["last_updated"] == NOW2


def test_age_years_leap_day(spark):
    from carefeed.functions.clean import age_years
    df = spark.createDataFrame([(dt.date(2012, 2, 29), dt.date(2026, 2, 28)), (dt.date(2012, 3, 1), dt.date(2026, 2, 28))],
                               "d date, a date")
    assert [r[0] for r in df.select(age_years("d", "a")).collect()] == [14, 13]


def test_updates_of_two_writers_are_both_kept(spark, scratch_dir):
    store = state_table(spark, scratch_dir)
    rows = [(i, f"p{i}", None, None, "{}", None, "h", None, "pending", None, None, "new", None) for i in (1, 2)]
    store.write(spark.createDataFrame(rows, STATE_SCHEMA))
    starts = []

    def slow(state):
        """Marks row 1; the first time round, another run marks row 2 before this one can publish."""
        starts.append(store.latest())
        if len(starts) == 1:
            store.update(lambda s: s.withColumn("row_state", F.expr("if(id = 2, 'deleted', row_state)")))
        return state.withColumn("submission_status", F.expr("if(id = 1, 'sent', submission_status)"))

    assert store.update(slow) == 3 and starts == [1, 2]
    assert [tuple(r) for r in store.read().select("submission_status", "row_state").orderBy("id").collect()] == \
        [("sent", "new"), ("pending", "deleted")]
    assert [f for f in os.listdir(store.root) if f.startswith("_writing")] == []


def test_pinned_versions_are_kept(spark, scratch_dir):
    store = state_table(spark, scratch_dir)
    assert store.pin("before") is None and store.pins() == {} and store.expendable() == []
    for _ in range(4):
        store.write(spark.createDataFrame([], STATE_SCHEMA))
    store.pin("monthly", 2)
    assert store.pins() == {"monthly": 2}
    assert store.expendable(keep=1) == [store.path_of(1), store.path_of(3)]
