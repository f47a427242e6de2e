"""Every built document follows the specified shape: keys in order, no empty sections, ordered arrays."""

from __future__ import annotations

import json
import os

import pytest

from carefeed.plans.documents import person_documents
from tests.conftest import data_root

ROOT = ["la_child_id", "mis_child_id", "purge", "child_details", "health_and_wellbeing", "social_care_episodes"]
DETAILS = ["unique_pupil_number", "former_unique_pupil_number", "unique_pupil_number_unknown_reason", "first_name",
           "surname", "date_of_birth", "expected_date_of_birth", "sex", "ethnicity", "disabilities", "postcode",
           "uasc_flag", "uasc_end_date", "purge"]
EPISODE = ["social_care_episode_id", "referral_date", "referral_source", "closure_date", "closure_reason",
           "referral_no_further_action_flag", "child_and_family_assessments", "child_in_need_plans",
           "section_47_assessments", "child_protection_plans", "child_looked_after_placements", "adoption",
           "care_leavers", "care_worker_details", "purge"]
ITEMS = {
    "child_and_family_assessments": ["child_and_family_assessment_id", "start_date", "authorisation_date", "factors",
                                     "purge"],
    "child_in_need_plans": ["child_in_need_plan_id", "start_date", "end_date", "purge"],
    "child_looked_after_placements": ["child_looked_after_placement_id", "start_date", "start_reason", "postcode",
                                      "placement_type", "end_date", "end_reason", "change_reason", "purge"],
}


def _ordered_subset(keys, allowed):
    pos = [allowed.index(k) for k in keys]
    return pos == sorted(pos)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_shape(spark, folder):
    docs = [json.loads(r["json_payload"]) for r in person_documents(spark, os.path.join(data_root(), folder)).collect()]
    assert docs
    for d in docs:
        assert _ordered_subset(list(d), ROOT) and d["purge"] is False
        cd = d["child_details"]
        assert _ordered_subset(list(cd), DETAILS) and cd["disabilities"] and cd["sex"] is not None
        assert len(cd["disabilities"]) <= 12 and cd["disabilities"] == sorted(cd["disabilities"])
        if "health_and_wellbeing" in d:
            dates = [x["date"] for x in d["health_and_wellbeing"]["sdq_assessments"]]
            assert dates and dates == sorted(dates, reverse=True)
        eps = d.get("social_care_episodes", [])
        assert eps == [] or [e["referral_date"] for e in eps] == sorted(e["referral_date"] for e in eps)
        for e in eps:
            assert _ordered_subset(list(e), EPISODE) and e["purge"] is False
            assert len(e["social_care_episode_id"]) <= 36
            for name, fields in ITEMS.items():
                if name in e:
                    assert e[name], name
                    for item in e[name]:
                        assert _ordered_subset(list(item), fields)
            if "child_looked_after_placements" in e:
                starts = [p["start_date"] for p in e["child_looked_after_placements"]]
                assert starts == sorted(starts, reverse=True)


def test_hashes_ignore_row_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    from carefeed.functions.window import reporting_window
    from carefeed.plans.blocks import DOCUMENT_TABLES
    from carefeed.plans.documents import cohort_documents
    from carefeed.sources.tables import load_sources
    base = os.path.join(data_root(), "odd")
    w = reporting_window("2026-09-30")
    t = load_sources(spark, base, DOCUMENT_TABLES)
    a = {r["person_id"]: r["current_hash"] for r in cohort_documents(t, w).collect()}
    shuffled = {n: df.repartition(7, F.rand(3)).orderBy(F.rand(5)) for n, df in t.items()}
    b = {r["person_id"]: r["current_hash"] for r in cohort_documents(shuffled, w).collect()}
    assert a == b and a
