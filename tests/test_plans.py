"""Plan checks: no Cartesian products, Python only where documents are parsed or posted,
filters and pruning reaching the scans."""

from __future__ import annotations

import os

import pytest

from carefeed.plans import blocks, checks, cohort, deltas, delivery, documents, pseudonymise, state
from carefeed.sources.tables import read_table
from tests.conftest import data_root

NATIVE = [
    (cohort, "spec_cohort"), (cohort, "cohort_reconciliation"), (cohort, "activity_span"),
    (blocks, "placement_block"), (blocks, "sdq_block"), (blocks, "latest_postcode"), (blocks, "care_leaver_block"),
    (documents, "minimal_documents"), (documents, "document_fingerprint"),
    (state, "age_distribution"), (state, "delivery_status_summary"), (state, "sample_per_state"),
    (checks, "preflight_validation_report"), (delivery, "error_attribution"), (delivery, "batch_attempt_profile"),
    (deltas, "seed_partials"),
]
PYTHON_OK = [
    (deltas, "prepare_deltas"), (deltas, "object_diff"), (pseudonymise, "rekey_documents"),
    (delivery, "pending_ready_and_rejected"), (delivery, "receipt_matching"),
]
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# A made-up secret for the pseudonymising job.
EXTRA = {"rekey_documents": {"secret": "made-up-test-secret"}}


@pytest.mark.parametrize("module,name", NATIVE + PYTHON_OK, ids=[n for _, n in NATIVE + PYTHON_OK])
def test_no_cartesian(spark, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root(), "sf0.01"), **EXTRA.get(name, {})))
    assert not any(b in plan for b in BAD_JOINS)


@pytest.mark.parametrize("module,name", NATIVE, ids=[n for _, n in NATIVE])
def test_native_queries_stay_in_the_jvm(spark, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root(), "sf0.01")))
    assert not any(p in plan for p in PYTHON)


@pytest.mark.parametrize("name", ["isolated run", "object_diff", "keyed_array_diff", "delta mode"])
def test_documents_pass_each_python_helper_once(spark, name):
    """A helper that runs again for a filter on its result takes a second set of Python workers."""
    folder = os.path.join(data_root(), "sf0.01")
    staged = read_table(spark, folder, "api_data_staging")
    frames = {"isolated run": lambda: delivery.pending_frame(staged).filter("ready"),
              "delta mode": lambda: deltas.prepare_deltas_frame(staged).filter("partial IS NOT NULL")}
    frame = frames[name]() if name in frames else getattr(deltas, name)(spark, folder)
    assert _plan(frame).count("ArrowEvalPython") == 1


def test_window_filters_reach_the_scan(spark):
    df = cohort.referrals_in_window(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cine_referral_date), LessThanOrEqual(cine_referral_date" in plan
    assert "ReadSchema: struct<cine_referral_id:string,cine_person_id:string,cine_referral_date" in plan
