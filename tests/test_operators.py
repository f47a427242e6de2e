"""Generic operators on small hand-made frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carefeed.functions.window import reporting_window, ts_lit
from carefeed.operators import aggregates as A
from carefeed.operators import filters as FL
from carefeed.operators import joins as J
from carefeed.operators import sets as S

T = dt.datetime
W = reporting_window("2026-09-30")


def test_top1_window_and_aggregate_agree(spark):
    df = spark.createDataFrame([("a", T(2025, 1, 1), "x"), ("a", None, "y"), ("a", T(2025, 1, 1), "z"),
                                ("b", None, "q")], "k string, t timestamp_ntz, v string")
    order = [F.col("t").desc_nulls_last(), F.col("v").desc()]
    w = {r["k"]: r["v"] for r in J.latest_per_key(df, "k", order).collect()}
    a = {r["k"]: r["v"] for r in A.first_per_key(df, "k", [F.col("t").isNotNull(), F.col("t"), F.col("v")],
                                                 {"v": F.col("v")}, pick="max").collect()}
    assert w == a == {"a": "z", "b": "q"}


def test_attach_latest_keeps_parents_without_children(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "pid string")
    child = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new")], "cid string, n int, v string")
    got = {r["pid"]: r["v"] for r in J.attach_latest(parent, child, "pid", "cid", [F.col("n").desc()],
                                                     [F.col("v")]).collect()}
    assert got == {"a": "new", "b": None}


def test_link_by_either_unions_both_paths(spark):
    facts = spark.createDataFrame([("p1", None, 1), (None, "c2", 2), ("p3", "c2", 3)],
                                  "person string, cla string, n int")
    bridge = spark.createDataFrame([("c2", "p2")], "cla_id string, person_id string")
    got = sorted((r["person_id"], r["n"]) for r in
                 J.link_by_either(facts, "person", "cla", bridge, "cla_id", "person_id").collect())
    assert got == [("p1", 1), ("p2", 2), ("p2", 3), ("p3", 3)]


def test_collapse_min_and_code_set(spark):
    df = spark.createDataFrame([("k", "B", "2"), ("k", "A", "3"), ("k", None, "1")], "k string, a string, b string")
    r = A.collapse_min(df, ["k"], ["a", "b"]).first()
    assert (r["a"], r["b"]) == ("A", "1")
    codes = spark.createDataFrame([("k", f"C{i:02d}") for i in range(20)] + [("k", "C00")], "k string, c string")
    got = A.code_set(codes, "k", F.col("c"), cap=12, name="codes").first()["codes"]
    assert got == [f"C{i:02d}" for i in range(12)]


def test_tagged_union_and_reconcile(spark):
    a = spark.createDataFrame([("1",), ("2",), ("2",)], "person_id string")
    b = spark.createDataFrame([("2",), ("3",)], "person_id string")
    flags = {r["person_id"]: (r["a"], r["b"]) for r in S.tagged_union({"a": a, "b": b}).collect()}
    assert flags == {"1": (True, False), "2": (True, True), "3": (False, True)}
    r = S.reconcile(a, b).first()
    assert (r["size_a"], r["size_b"], r["in_both"], r["only_a"], r["only_b"]) == (2, 2, 1, 1, 1)
    ch = {r["person_id"]: r["change"] for r in S.symmetric_difference(a, b).collect()}
    assert ch == {"1": "left", "3": "joined"}


def test_filters(spark):
    df = spark.createDataFrame([
        ("p", "-1", T(2025, 1, 1), None), ("q", "x", T(1900, 1, 1), None), ("r", "x", T(2019, 1, 1), T(2021, 1, 1)),
        ("s", "x", None, T(2025, 1, 1)),
    ], "id string, k string, a timestamp_ntz, b timestamp_ntz")
    assert [r["id"] for r in FL.drop_sentinels(df, {"k": ["-1"]}, ["a"]).collect()] == ["r"]
    assert sorted(r["id"] for r in FL.any_date_in(df, ["a", "b"], W).collect()) == ["p", "s"]
    recent = FL.recent_activity(df, "id", ["a"], ts_lit(dt.date(2020, 9, 30)), open_end="b")
    assert sorted(r["person_id"] for r in recent.collect()) == ["p", "q"]
    census = df.filter(FL.active_on("a", "b", [dt.date(2020, 3, 31)]))
    assert sorted(r["id"] for r in census.collect()) == ["q", "r"]
