"""Sections from tables that extracts may leave out or fold into others, checked in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from carefeed.plans import blocks
from carefeed.plans.documents import person_documents
from carefeed.plans.state import state_snapshot_backup
from carefeed.sources.tables import read_table
from tests.conftest import data_root

WS, WE = dt.datetime(2024, 4, 1), dt.datetime(2026, 10, 1)
CENSUS = dt.datetime(2026, 3, 31)


def _rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _overlaps(start, end, ws=WS, we=WE):
    return start is not None and start <= we and (end is None or end >= ws)


def _day(t):
    return t.date().isoformat() if t else None


def test_protection_plans(spark, sf_dir):
    want = {(p["cppl_referral_id"], p["cppl_cp_plan_id"][:36]) for p in _rows(sf_dir, "cp_plans")
            if p["cppl_referral_id"] and _overlaps(p["cppl_cp_plan_start_date"], p["cppl_cp_plan_end_date"])}
    got = {(r["referral_id"], i["child_protection_plan_id"]) for r in blocks.cp_plan_block(spark, sf_dir).collect()
           for i in r["child_protection_plans"]}
    assert got == want and want


def test_enquiries_with_their_latest_conference(spark, sf_dir):
    want = set()
    for e in _rows(sf_dir, "s47_enquiry"):
        last = max((t for t in e["s47e_icpc_dates"] or [] if t), default=None)
        if e["s47e_referral_id"] and (_overlaps(e["s47e_s47_start_date"], e["s47e_s47_end_date"]) or last and WS <= last <= WE):
            want.add((e["s47e_referral_id"], e["s47e_s47_enquiry_id"][:36], _day(last)))
    got = {(r["referral_id"], i["section_47_assessment_id"], i["icpc_date"])
           for r in blocks.enquiry_block(spark, sf_dir).collect() for i in r["section_47_assessments"]}
    assert got == want and want


def test_registered_workers_on_the_census_date(spark, sf_dir):
    planned = {p["cinp_referral_id"] for p in _rows(sf_dir, "cin_plans")
               if _overlaps(p["cinp_cin_plan_start_date"], p["cinp_cin_plan_end_date"])}
    rows = _rows(sf_dir, "involvements")
    number = {i["invo_professional_id"]: i["prof_social_worker_registration_no"] for i in rows
              if i["prof_social_worker_registration_no"] is not None}
    want = {(i["invo_referral_id"], number[i["invo_professional_id"]][:12]) for i in rows
            if i["invo_referral_id"] in planned and i["invo_professional_id"] in number
            and (i["invo_professional_role_id"] or "").strip(" ").upper() == "CW"
            and _overlaps(i["invo_involvement_start_date"], i["invo_involvement_end_date"], CENSUS, CENSUS)}
    got = {(r["referral_id"], i["worker_id"]) for r in blocks.worker_block(spark, sf_dir).collect()
           for i in r["care_worker_details"]}
    assert got == want and want


def test_adoption_by_person_or_care_episode(spark, sf_dir):
    owner = {c["clae_cla_id"]: c["clae_person_id"] for c in _rows(sf_dir, "cla_episodes")}
    dates = ("perm_adm_decision_date", "perm_matched_date", "perm_placed_for_adoption_date")
    want = set()
    for r in _rows(sf_dir, "legal_status"):
        if any(r[d] and WS <= r[d] <= WE for d in dates):
            want |= {r["lega_person_id"], owner.get(r["lega_cla_id"])} - {None}
    rows = {r["person_id"]: json.loads(r["adoption"]) for r in blocks.adoption_block(spark, sf_dir).collect()}
    assert set(rows) == want and want


SMALL = os.path.join(data_root(), "sf0.001")
OPTIONAL = ("cp_plans", "s47_enquiry", "involvements", "legal_status")


@pytest.fixture(scope="module")
def without_optional(tmp_path_factory):
    folder = tmp_path_factory.mktemp("core")
    for name in os.listdir(SMALL):
        if name.removesuffix(".parquet") not in OPTIONAL:
            shutil.copy(os.path.join(SMALL, name), folder)
    return str(folder)


def test_documents_do_not_depend_on_how_the_path_is_written(spark, without_optional):
    def documents(base):
        return {r["person_id"]: r["current_hash"] for r in person_documents(spark, base).collect()}

    full, core = documents(SMALL), documents(without_optional)
    assert documents(f"file://{SMALL}") == full
    assert documents(f"file://{without_optional}") == core
    assert full.keys() == core.keys() and full != core
    for name in os.listdir(SMALL):
        table = name.removesuffix(".parquet")
        spark.read.parquet(os.path.join(SMALL, name)).createOrReplaceTempView(f"small_{table}")
    assert documents("catalog::small_") == full


def test_missing_core_table_and_unknown_file_system_fail(spark, without_optional):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, without_optional, "cp_plans").count()
    with pytest.raises(Exception, match="nosuch"):
        read_table(spark, "nosuch://store/extracts", "cp_plans", optional=True)


def test_backup_is_whole_or_an_empty_typed_table(spark, tmp_path):
    stored = len(_rows(SMALL, "api_data_staging"))
    assert state_snapshot_backup(spark, f"file://{SMALL}").count() == state_snapshot_backup(spark, SMALL).count() == stored
    empty = state_snapshot_backup(spark, str(tmp_path))
    assert empty.count() == 0 and empty.columns == state_snapshot_backup(spark, SMALL).columns
