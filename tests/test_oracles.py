"""Each query with a reference statement matches DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from carefeed.plans import blocks, checks, cohort, deltas, delivery, documents, membership, state, unreported
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (cohort, "referrals_in_window"), (cohort, "assessments_in_window"), (cohort, "age_eligible_people"),
    (cohort, "active_referral_people"), (cohort, "cin_plan_people"), (cohort, "awaiting_assessment_people"),
    (cohort, "looked_after_people"), (cohort, "care_leaver_people"), (cohort, "referral_with_cin_plan_people"),
    (cohort, "spec_cohort"), (cohort, "cohort_summary"), (cohort, "any_evidence_people"),
    (cohort, "cohort_reconciliation"), (cohort, "disabled_people"), (cohort, "recently_active_people"),
    (cohort, "sdq_without_sentinels"), (cohort, "activity_span"), (cohort, "cohort_changes_between_runs"),
    (state, "reflag_changed"), (state, "requeue_failed"), (state, "state_baseline"), (state, "allowlisted_state"),
    (state, "state_snapshot_backup"), (state, "delivery_status_summary"), (state, "age_distribution"),
    (state, "top_documents"), (documents, "document_fingerprint"), (documents, "minimal_documents"),
    (checks, "id_pattern_violations"), (checks, "length_violations"), (checks, "code_list_violations"),
    (checks, "upn_format_violations"), (checks, "safeguarding_id_violations"), (cohort, "optional_group_cohort"),
    (blocks, "latest_postcode"), (blocks, "disability_codes"), (blocks, "has_sdq_flag"), (blocks, "sdq_block"),
    (blocks, "cin_plan_block"), (blocks, "placement_block"), (blocks, "placements_on_census_date"),
    (blocks, "care_leaver_block"), (blocks, "assessment_block"), (blocks, "clean_person_fields"), (blocks, "clean_referral_fields"),
    (delivery, "batch_attempt_profile"), (delivery, "error_attribution"), (deltas, "seed_partials"),
    (deltas, "tombstones"), (deltas, "delta_stats"), (deltas, "section_profile"), (delivery, "pending_ready_and_rejected"), (delivery, "rejected_summary"),
    (delivery, "receipt_matching"), (delivery, "apply_delivery_outcomes"), (state, "append_versions"), (state, "merge_state"),
    (deltas, "unsent_deletions"), (membership, "cohort_membership_spells"), (unreported, "unreported_records"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, module, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, base)
    assert_same(df, base, getattr(module, name.upper() + "_SQL"))
