"""Declared schemas of every table the feed reads or writes.

Source tables are the normalised social-care extracts; optional tables feed
document sections that a deployment may not hold (their absence leaves the
section out of every document).  Times are ``timestamp_ntz``: the extracts
carry wall-clock times with no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
TS = TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


def _strings(*names: str) -> list[tuple[str, object]]:
    return [(n, S) for n in names]


SCHEMAS: dict[str, StructType] = {
    # Core extracts.
    "person": _schema(
        *_strings("pers_person_id", "pers_legacy_id", "pers_upn", "pers_upn_unknown",
                  "pers_forename", "pers_surname", "pers_sex", "pers_ethnicity"),
        ("pers_dob", TS), ("pers_expected_dob", TS),
    ),
    "address": _schema(*_strings("addr_person_id", "addr_address_postcode"), ("addr_address_start_date", TS)),
    "disability": _schema(*_strings("disa_person_id", "disa_disability_code")),
    "sdq_scores": _schema(*_strings("csdq_person_id", "csdq_sdq_score"), ("csdq_sdq_completed_date", TS)),
    "cin_episodes": _schema(
        *_strings("cine_referral_id", "cine_person_id", "cine_referral_source_code",
                  "cine_close_reason", "cine_referral_nfa"),
        ("cine_referral_date", TS), ("cine_close_date", TS),
    ),
    "cin_assessments": _schema(
        *_strings("cina_assessment_id", "cina_referral_id"),
        ("cina_assessment_start_date", TS), ("cina_assessment_auth_date", TS),
    ),
    "cin_plans": _schema(
        *_strings("cinp_cin_plan_id", "cinp_person_id", "cinp_referral_id"),
        ("cinp_cin_plan_start_date", TS), ("cinp_cin_plan_end_date", TS),
    ),
    "cla_episodes": _schema(
        *_strings("clae_cla_id", "clae_person_id", "clae_referral_id",
                  "clae_cla_episode_start_reason", "clae_cla_episode_ceased_reason"),
    ),
    "cla_placement": _schema(
        *_strings("clap_cla_placement_id", "clap_cla_id", "clap_cla_placement_postcode",
                  "clap_cla_placement_type", "clap_cla_placement_change_reason"),
        ("clap_cla_placement_start_date", TS), ("clap_cla_placement_end_date", TS),
    ),
    "care_leavers": _schema(
        *_strings("clea_person_id", "clea_care_leaver_activity", "clea_care_leaver_accommodation"),
        ("clea_care_leaver_latest_contact", TS),
    ),
    # Optional extracts: sections built from them are omitted when they are absent.
    "immigration_status": _schema(
        *_strings("immi_person_id", "immi_immigration_status"),
        ("immi_immigration_status_start_date", TS), ("immi_immigration_status_end_date", TS),
    ),
    "linked_identifiers": _schema(
        *_strings("link_person_id", "link_identifier_type", "link_identifier_value"), ("link_valid_from_date", TS),
    ),
    "assessment_factors": _schema(*_strings("cinf_assessment_id", "cinf_assessment_factors_json")),
    "cp_plans": _schema(
        *_strings("cppl_cp_plan_id", "cppl_person_id", "cppl_referral_id"),
        ("cppl_cp_plan_start_date", TS), ("cppl_cp_plan_end_date", TS),
    ),
    "s47_enquiry": _schema(
        *_strings("s47e_s47_enquiry_id", "s47e_referral_id", "s47e_s47_outcome_json"),
        ("s47e_s47_start_date", TS), ("s47e_s47_end_date", TS),
    ),
    "initial_cp_conference": _schema(*_strings("icpc_s47_enquiry_id"), ("icpc_icpc_date", TS)),
    "permanence": _schema(
        *_strings("perm_person_id", "perm_cla_id"),
        ("perm_adm_decision_date", TS), ("perm_matched_date", TS), ("perm_placed_for_adoption_date", TS),
    ),
    "involvements": _schema(
        *_strings("invo_referral_id", "invo_professional_id", "invo_professional_role_id"),
        ("invo_involvement_start_date", TS), ("invo_involvement_end_date", TS),
    ),
    "professionals": _schema(*_strings("prof_professional_id", "prof_social_worker_registration_no", "prof_staff_id")),
}

# The feed's state table: one row per staged person, current and previous document.
STATE_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("person_id", S, True),
    StructField("legacy_id", S, True),
    StructField("previous_json_payload", S, True),
    StructField("json_payload", S, True),
    StructField("partial_json_payload", S, True),
    StructField("current_hash", S, True),
    StructField("previous_hash", S, True),
    StructField("submission_status", S, True),
    StructField("submission_timestamp", TS, True),
    StructField("api_response", S, True),
    StructField("row_state", S, True),
    StructField("last_updated", TS, True),
])
SCHEMAS["api_data_staging"] = STATE_SCHEMA

# One row per delivery attempt of a batch.
RESPONSE_LOG_SCHEMA = StructType([
    StructField("batch_id", LongType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("person_ids", ArrayType(S, True), True),
    StructField("http_status", IntegerType(), True),
    StructField("response_body", S, True),
    StructField("sent_at", TS, True),
])
SCHEMAS["api_response_log"] = RESPONSE_LOG_SCHEMA
# A run's own log also says which places of the batch were posted; NULL: all of them.
RUN_LOG_SCHEMA = StructType([*RESPONSE_LOG_SCHEMA.fields, StructField("positions", ArrayType(IntegerType(), True), True)])

CORE_TABLES = (
    "person", "address", "disability", "sdq_scores", "cin_episodes", "cin_assessments",
    "cin_plans", "cla_episodes", "cla_placement", "care_leavers",
)
OPTIONAL_TABLES = (
    "immigration_status", "linked_identifiers", "assessment_factors", "cp_plans", "s47_enquiry",
    "initial_cp_conference", "permanence", "involvements", "professionals",
)

# Batch bookkeeping written by the delivery steps.
BATCH_SCHEMA = StructType([
    StructField("batch_id", LongType(), True),
    StructField("record_ids", ArrayType(LongType(), True), True),
    StructField("person_ids", ArrayType(S, True), True),
    StructField("hashes", ArrayType(S, True), True),
    StructField("body", S, True),
])

