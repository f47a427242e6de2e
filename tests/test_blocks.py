"""Document sections on small hand-made tables (rows invented for the test)."""

from __future__ import annotations

import datetime as dt
import json

from carefeed.functions.window import reporting_window
from carefeed.plans import blocks as B
from carefeed.sources.schemas import SCHEMAS

W = reporting_window("2026-09-30")
T = dt.datetime


def test_placements_deduplicated_newest_first_and_bad_end_dropped(spark):
    pl = spark.createDataFrame([
        ("pl1", "c1", "AB1", " U4 foster", None, T(2025, 1, 1), T(2024, 12, 1)),
        ("pl1", "c1", "AB1", " U4 foster", None, T(2025, 1, 1), T(2024, 12, 1)),
        ("pl2", "c1", None, "K1", "CHILD", T(2025, 6, 1), None),
        ("pl3", "c1", None, "K1", None, None, None),
    ], SCHEMAS["cla_placement"])
    cla = spark.createDataFrame([("c1", "p1", "r1", " S", "E4A - returned home")], SCHEMAS["cla_episodes"])
    got = B.placement_items(pl, cla, W).first()
    items = got["child_looked_after_placements"]
    assert [i["child_looked_after_placement_id"] for i in items] == ["pl2", "pl1"]
    assert items[1]["end_date"] is None and items[1]["placement_type"] == "U4 " and items[1]["end_reason"] == "E4A"
    assert items[0]["start_reason"] == items[1]["start_reason"] == "S"


def test_sdq_items_newest_first_with_date_only_items(spark):
    sc = spark.createDataFrame([("p", " 12 ", T(2025, 1, 1)), ("p", "forty", T(2025, 2, 1)), ("p", None, T(2025, 3, 1)),
                                ("p", "3", T(2020, 1, 1)), ("p", "5", T(2025, 2, 1))], SCHEMAS["sdq_scores"])
    items = B.sdq_items(sc, W).first()["sdq_assessments"]
    assert [(i["date"], i["score"]) for i in items] == [("2025-02-01", 5), ("2025-02-01", None), ("2025-01-01", 12)]


def test_care_leaver_latest_contact_with_ties(spark):
    cl = spark.createDataFrame([("p", "P2", "C", T(2025, 1, 1)), ("p", " F1 ", " D", T(2025, 1, 1)),
                                ("p", "G4", "B", None)], SCHEMAS["care_leavers"])
    r = B.care_leaver_items(cl).first()
    assert (r["contact_date"], r["activity"], r["accommodation"]) == ("2025-01-01", "F1", "D")


def test_disability_codes_default_and_cleaning(spark):
    person = spark.createDataFrame([("a",) + (None,) * 9, ("b",) + (None,) * 9], SCHEMAS["person"])
    dis = spark.createDataFrame([("a", " vis"), ("a", "VIS"), ("a", "hearing"), ("a", "")], SCHEMAS["disability"])
    got = {r["person_id"]: r["disabilities"] for r in B.disability_codes_frame(person, dis).collect()}
    assert got == {"a": ["HEAR", "VIS"], "b": ["NONE"]}


def test_documents_on_odd_tables_are_objects_with_hashes(spark, odd_dir):
    from carefeed.plans.documents import person_documents
    rows = person_documents(spark, odd_dir).collect()
    assert rows
    import hashlib
    for r in rows[:50]:
        doc = json.loads(r["json_payload"])
        assert doc["la_child_id"] == r["person_id"][:20] and doc["purge"] is False
        assert r["current_hash"] == hashlib.sha256(r["json_payload"].encode("utf-8")).hexdigest()
        for e in doc.get("social_care_episodes", []):
            assert all(v != [] for v in e.values())


def test_semantic_hash_ignores_renumbered_ids(spark):
    """Renumbering referral and plan ids leaves the id-free projection unchanged."""
    from pyspark.sql import functions as F

    from carefeed.plans.documents import semantic_projection
    from carefeed.sources.tables import empty_table
    person = spark.createDataFrame([("p1", "L1", None, None, "Ann", "Bee", "F", "WBRI", T(2012, 5, 1), None)],
                                   SCHEMAS["person"])
    eps = spark.createDataFrame([("r1", "p1", "1A", None, "N", T(2025, 1, 1), None),
                                 ("r2", "p1", "2B", None, "N", T(2025, 2, 1), None)], SCHEMAS["cin_episodes"])
    plans = spark.createDataFrame([("c1", "p1", "r1", T(2025, 1, 5), None)], SCHEMAS["cin_plans"])
    tables = {n: empty_table(spark, SCHEMAS[n]) for n in B.DOCUMENT_TABLES}
    tables.update(person=person, cin_episodes=eps, cin_plans=plans)
    people = person.select(F.col("pers_person_id").alias("person_id"))
    a = semantic_projection(tables, people, W).first()["semantic_payload"]
    renamed = dict(tables)
    renamed["cin_episodes"] = eps.withColumn("cine_referral_id", F.concat(F.lit("X"), "cine_referral_id"))
    renamed["cin_plans"] = plans.withColumn("cinp_referral_id", F.concat(F.lit("X"), "cinp_referral_id")) \
        .withColumn("cinp_cin_plan_id", F.lit("other"))
    b = semantic_projection(renamed, people, W).first()["semantic_payload"]
    assert a == b and "2025-01-05" in a


def test_sdq_block_can_leave_out_placeholders(spark):
    import os

    from tests.conftest import data_root
    base = os.path.join(data_root(), "sf0.001")
    with_ph = {r["person_id"] for r in B.sdq_block(spark, base).collect()}
    without = {r["person_id"] for r in B.sdq_block(spark, base, placeholders=("-1",)).collect()}
    assert "-1" in with_ph and without == with_ph - {"-1"}


def test_placement_reasons_as_minima(spark):
    pl = spark.createDataFrame([("pl1", "c1", None, "K1", None, T(2025, 1, 1), None),
                                ("pl1", "c2", None, "K1", None, T(2025, 1, 1), None)], SCHEMAS["cla_placement"])
    cla = spark.createDataFrame([("c1", "p", "r1", "T", "E4"), ("c2", "p", "r1", "S", "E11")], SCHEMAS["cla_episodes"])
    distinct = B.placement_items(pl, cla, W).first()["child_looked_after_placements"]
    assert len(distinct) == 2
    rows = B.placement_rows(pl, cla, W, reasons="min")
    items = B._finish(rows, "referral_id", "pla", "x").first()["x"]
    assert len(items) == 1 and (items[0]["start_reason"], items[0]["end_reason"]) == ("S", "E11")
