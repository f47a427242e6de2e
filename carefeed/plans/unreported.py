"""Case records that fall into the reporting window but reach no document.

A record is carried by the referral it belongs to.  It is lost if the way from
record to referral to cohort person breaks anywhere; each lost record is listed
with the first break, so that staff know what to mend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions.window import DEFAULT_RUN_DATE, ReportingWindow, reporting_window
from carefeed.operators.filters import in_window, overlaps
from carefeed.plans.cohort import (COHORT_TABLES, REFERRALS_IN_WINDOW_SQL, SPEC_COHORT_SQL, assessments_in_window_rows,
                                   spec_cohort_frame)
from carefeed.sources.tables import load_sources

_TABLES = (*COHORT_TABLES, "cp_plans", "s47_enquiry", "initial_cp_conference")


def records_in_window(t: dict[str, DataFrame], w: ReportingWindow) -> DataFrame:
    """``record_type, record_id, referral_id, in_care``: what the window asks for, repeated rows once.

    ``in_care`` is false for placements whose care episode is missing.
    """
    def records(kind: str, rows: DataFrame, key: str, referral: str, in_care=F.lit(True)) -> DataFrame:
        return rows.select(F.lit(kind).alias("record_type"), F.col(key).alias("record_id"), F.col(referral).alias("referral_id"),
                           in_care.alias("in_care"))

    enquiries = t["s47_enquiry"]
    latest = t["initial_cp_conference"].groupBy(F.col("icpc_s47_enquiry_id").alias("_eid")).agg(F.max("icpc_icpc_date").alias("_met"))
    enquiries = enquiries.join(latest, enquiries["s47e_s47_enquiry_id"] == latest["_eid"], "left") \
        .where(overlaps("s47e_s47_start_date", "s47e_s47_end_date", w) | F.coalesce(in_window("_met", w), F.lit(False)))
    placements = t["cla_placement"].where(overlaps("clap_cla_placement_start_date", "clap_cla_placement_end_date", w))
    care = t["cla_episodes"].select("clae_cla_id", "clae_referral_id")
    placements = placements.join(care, placements["clap_cla_id"] == care["clae_cla_id"], "left")
    found = records("assessment", assessments_in_window_rows(t["cin_assessments"], w), "cina_assessment_id", "cina_referral_id")
    for more in (
        records("cin_plan", t["cin_plans"].where(overlaps("cinp_cin_plan_start_date", "cinp_cin_plan_end_date", w)),
                "cinp_cin_plan_id", "cinp_referral_id"),
        records("cp_plan", t["cp_plans"].where(overlaps("cppl_cp_plan_start_date", "cppl_cp_plan_end_date", w)),
                "cppl_cp_plan_id", "cppl_referral_id"),
        records("enquiry", enquiries, "s47e_s47_enquiry_id", "s47e_referral_id"),
        records("placement", placements, "clap_cla_placement_id", "clae_referral_id", F.col("clae_cla_id").isNotNull()),
    ):
        found = found.unionByName(more)
    return found.distinct()


def unreported_records(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Records of the window that no document carries: ``record_type, record_id, referral_id, person_id, reason``."""
    w = reporting_window(run_date)
    t = load_sources(spark, base_dir, _TABLES)
    referrals = t["cin_episodes"].select(
        F.col("cine_referral_id").alias("_rid"), F.col("cine_person_id").alias("person_id"),
        overlaps("cine_referral_date", "cine_close_date", w).alias("_in_window"))
    # Each referral's standing is looked up once, however many records it has.
    people = t["person"].select(F.col("pers_person_id").alias("_known")).distinct()
    cohort = spec_cohort_frame(t, w).select(F.col("person_id").alias("_member"))
    standing = referrals.join(people, referrals["person_id"] == people["_known"], "left") \
        .join(cohort, referrals["person_id"] == cohort["_member"], "left")
    found = records_in_window(t, w)
    reason = F.when(~F.col("in_care"), "no_care_episode").when(F.col("_rid").isNull(), "no_referral") \
        .when(~F.col("_in_window"), "referral_outside_window").when(F.col("_known").isNull(), "unknown_person") \
        .when(F.col("_member").isNull(), "not_in_cohort")
    return found.join(standing, found["referral_id"] == standing["_rid"], "left").withColumn("reason", reason) \
        .where("reason IS NOT NULL").select("record_type", "record_id", "referral_id", "person_id", "reason")


# Reference SQL (DuckDB), for the default run date.
UNREPORTED_RECORDS_SQL = f"""
WITH w AS (SELECT TIMESTAMP '2024-04-01' AS ws, TIMESTAMP '2026-10-01' AS we),
r AS (
  SELECT 'assessment' AS record_type, cina_assessment_id AS record_id, cina_referral_id AS referral_id, true AS in_care
  FROM cin_assessments, w WHERE cina_assessment_start_date BETWEEN ws AND we OR cina_assessment_auth_date BETWEEN ws AND we
  UNION SELECT 'cin_plan', cinp_cin_plan_id, cinp_referral_id, true FROM cin_plans, w
  WHERE cinp_cin_plan_start_date <= we AND (cinp_cin_plan_end_date IS NULL OR cinp_cin_plan_end_date >= ws)
  UNION SELECT 'cp_plan', cppl_cp_plan_id, cppl_referral_id, true FROM cp_plans, w
  WHERE cppl_cp_plan_start_date <= we AND (cppl_cp_plan_end_date IS NULL OR cppl_cp_plan_end_date >= ws)
  UNION SELECT 'enquiry', s47e_s47_enquiry_id, s47e_referral_id, true FROM s47_enquiry, w
  WHERE (s47e_s47_start_date <= we AND (s47e_s47_end_date IS NULL OR s47e_s47_end_date >= ws))
     OR list_max(s47e_icpc_dates) BETWEEN ws AND we
  UNION SELECT 'placement', clap_cla_placement_id, clae_referral_id, clae_cla_id IS NOT NULL
  FROM w, cla_placement LEFT JOIN cla_episodes ON clae_cla_id = clap_cla_id
  WHERE clap_cla_placement_start_date <= we AND (clap_cla_placement_end_date IS NULL OR clap_cla_placement_end_date >= ws)),
j AS (
  SELECT r.*, e.cine_person_id AS person_id,
    CASE WHEN NOT in_care THEN 'no_care_episode' WHEN e.cine_referral_id IS NULL THEN 'no_referral'
         WHEN e.cine_referral_id NOT IN (SELECT cine_referral_id FROM ({REFERRALS_IN_WINDOW_SQL})) THEN 'referral_outside_window'
         WHEN e.cine_person_id IS NULL OR e.cine_person_id NOT IN (SELECT pers_person_id FROM person) THEN 'unknown_person'
         WHEN e.cine_person_id NOT IN (SELECT person_id FROM ({SPEC_COHORT_SQL})) THEN 'not_in_cohort' END AS reason
  FROM r LEFT JOIN cin_episodes e ON e.cine_referral_id = r.referral_id)
SELECT record_type, record_id, referral_id, person_id, reason FROM j WHERE reason IS NOT NULL
"""
