"""State and documents in buckets: same results as whole builds, and files of unchanged people stay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carefeed.functions.window import reporting_window
from carefeed.operators.statemachine import merge_snapshot
from carefeed.plans.blocks import DOCUMENT_TABLES
from carefeed.plans.checks import preflight_validation_report
from carefeed.plans.documents import cohort_documents
from carefeed.plans.feed import merge_changed, nightly_build, submit
from carefeed.plans.incremental import changed_documents, document_store, people_to_rebuild, source_digests
from carefeed.sources.state import state_table
from carefeed.sources.tables import load_sources
from tests.conftest import data_root
from tests.test_feed import _accepting_service

DAY = dt.timedelta(days=1)
NOW = dt.datetime(2026, 9, 28)


def _snapshot(spark, hashes):
    rows = [(p, None, f'{{"v":"{h}"}}', h) for p, h in hashes.items()]
    return spark.createDataFrame(rows, "person_id string, legacy_id string, json_payload string, current_hash string")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merge_by_bucket_equals_whole_merge(spark, scratch_dir):
    nights = [{f"p{i}": "a" for i in range(60)}]
    nights.append({**nights[0], "p7": "b", "new": "a"})
    nights.append({p: h for p, h in nights[1].items() if p != "p9"})
    nights.append(nights[2])
    live = state_table(spark, scratch_dir, 16)
    whole = live.read()
    written = []
    for i, night in enumerate(nights):
        snapshot = _snapshot(spark, night)
        merge_changed(live, snapshot, NOW + i * DAY)
        whole = merge_snapshot(whole, snapshot, NOW + i * DAY, stamp_once=True).checkpoint()
        assert _rows(live.read()) == _rows(whole)
        written.append({b for b, path in live.folders().items() if path.startswith(live.path_of(i + 1))})
    # Two people changed on the second night, one on the third, nobody on the last.
    assert len(written[0]) > 10 and 1 <= len(written[1]) <= 2 and len(written[2]) == 1 and not written[3]
    assert live.versions() == [1, 2, 3] and live.read(1).count() == 60


def test_whole_version_replaces_buckets_it_lacks(spark, scratch_dir):
    live = state_table(spark, scratch_dir, 4)
    merge_changed(live, _snapshot(spark, {f"p{i}": "a" for i in range(20)}), NOW)
    live.pin("first")
    live.write(live.read().where("person_id = 'p3'"))
    assert [r["person_id"] for r in live.read().collect()] == ["p3"]
    assert live.expendable(keep=1) == []  # the first version is pinned
    live.pin("first", 2)
    assert len(live.expendable(keep=1)) == 4


def test_only_changed_people_are_built(spark, scratch_dir):
    tables = load_sources(spark, os.path.join(data_root(), "sf0.001"), DOCUMENT_TABLES)
    window = reporting_window("2026-09-30")
    store = document_store(spark, scratch_dir, 512)
    before = cohort_documents(tables, window).checkpoint()
    assert _rows(changed_documents(tables, window, store)) == _rows(before)
    changed_documents(tables, window, store)
    assert store.versions() == [1]
    # One person's plan and another's name change; the documents follow, and other buckets stay.
    owner = tables["cin_episodes"].join(before, F.col("cine_person_id") == F.col("person_id"))
    plan = tables["cin_plans"].join(owner, F.col("cinp_referral_id") == F.col("cine_referral_id")) \
        .where(F.col("json_payload").contains(F.col("cinp_cin_plan_id"))).orderBy("cinp_cin_plan_id").first()
    name = before.where(F.col("person_id") != plan["person_id"]).orderBy("person_id").first()["person_id"]
    edited = {**tables,
              "cin_plans": tables["cin_plans"].where(F.col("cinp_cin_plan_id") != plan["cinp_cin_plan_id"]),
              "person": tables["person"].withColumn("pers_forename", F.when(F.col("pers_person_id") == name, "Ada")
                                                    .otherwise(F.col("pers_forename")))}
    after = cohort_documents(edited, window).checkpoint()
    assert after.join(before, ["person_id", "current_hash"], "left_anti").count() == 2
    assert _rows(changed_documents(edited, window, store)) == _rows(after)
    assert sum(path.startswith(store.path_of(2)) for path in store.folders().values()) <= 2


def test_documents_follow_the_window(spark, scratch_dir):
    tables = load_sources(spark, os.path.join(data_root(), "odd"), DOCUMENT_TABLES)
    store = document_store(spark, scratch_dir, 8)
    for day in ("2026-03-31", "2026-04-01", "2025-06-01"):
        window = reporting_window(day)
        assert _rows(changed_documents(tables, window, store)) == _rows(cohort_documents(tables, window)), day


def test_people_to_rebuild_cover_every_changed_document(spark):
    folder = os.path.join(data_root(), "sf0.001")
    tables = load_sources(spark, folder, DOCUMENT_TABLES)
    due = {r["person_id"]: r["reason"] for r in people_to_rebuild(spark, folder, "2026-09-30", "2026-06-30").collect()}
    old, new = [{r["person_id"]: r["current_hash"] for r in cohort_documents(tables, reporting_window(day)).collect()}
                for day in ("2026-06-30", "2026-09-30")]
    assert {p for p, h in new.items() if p in old and old[p] != h} <= {p for p, r in due.items() if r == "changed"}
    assert new.keys() - old.keys() == {p for p, r in due.items() if r == "joined"}
    assert len(due) < len(new)


def test_digest_ignores_order_and_sees_repeats(spark):
    tables = load_sources(spark, os.path.join(data_root(), "sf0.001"), DOCUMENT_TABLES)
    window, people = reporting_window(), tables["person"].select(F.col("pers_person_id").alias("person_id"))
    first = source_digests(tables, people, window).checkpoint()
    turned = {n: t.orderBy(F.desc(t.columns[-1])) for n, t in tables.items()}
    assert source_digests(turned, people, window).exceptAll(first).count() == 0
    extra = tables["disability"].join(people, F.col("disa_person_id") == F.col("person_id"), "left_semi") \
        .orderBy("disa_person_id").limit(1)
    doubled = {**tables, "disability": tables["disability"].unionByName(extra)}
    assert source_digests(doubled, people, window).exceptAll(first).count() == 1


def test_build_and_submit_in_buckets(spark, scratch_dir):
    source = os.path.join(data_root(), "sf0.001")
    built = nightly_build(spark, source, scratch_dir, now=NOW, buckets=8)
    assert built["state_version"] == 1 and built["validation"] == preflight_validation_report(spark, source).collect()
    sent = submit(spark, scratch_dir, os.path.join(scratch_dir, "run"), _accepting_service(), now=NOW,
                  clock=lambda: NOW, buckets=8)
    live = state_table(spark, scratch_dir, 8)
    assert sent["state_version"] == 2 and live.read().where("submission_status != 'sent'").count() == 0
    again = nightly_build(spark, source, scratch_dir, now=NOW + DAY, validate=False, buckets=8)
    assert again["state_version"] == 2 and again["backup_version"] == 2
