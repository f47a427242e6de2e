"""One nested JSON document per person, and its fingerprints.

Documents stay typed structs until the last projection, where ``to_json``
serialises them; NULL leaves and absent sections are omitted, so an empty
section never appears as ``[]`` or ``{}``.  The fingerprint is SHA-256 of the
serialised UTF-8 text, a pipelined projection with no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import clean as X
from carefeed.functions.window import DEFAULT_RUN_DATE, ReportingWindow, reporting_window
from carefeed.operators.aggregates import asc, nest, with_default_codes
from carefeed.plans import blocks as B
from carefeed.plans.cohort import of_eligible_age, spec_cohort_frame
from carefeed.sources.tables import load_sources, read_table


def fingerprint(c) -> F.Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(X.col(c), 256)


def _questionnaires(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow) -> DataFrame:
    """Questionnaires of ``people``.  Placeholder ids are dropped where they are read, as they would all meet in one task."""
    real = t["sdq_scores"].filter(~F.col("csdq_person_id").isin(*B.PLACEHOLDER_PEOPLE))
    return B.sdq_items(real.join(people.select(F.col("person_id").alias("csdq_person_id")), "csdq_person_id", "left_semi"), w)


def build_documents(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow) -> DataFrame:
    """``(person_id, legacy_id, json_payload, current_hash)`` for every person in ``people``.

    ``people`` is written once to the checkpoint folder: every section reduces
    its table to these people, and a fixed key set keeps the plan from
    re-deriving the cohort in each of them.
    """
    people = people.select("person_id").checkpoint(eager=True)
    details = B.child_details_frame(t, people, w)
    sdq = _questionnaires(t, people, w)
    episodes = B.episode_frame(t, people, w)
    d = details.join(sdq, "person_id", "left").join(episodes, "person_id", "left")
    wellbeing = F.when(F.col("sdq_assessments").isNotNull(),
                       F.struct(F.col("sdq_assessments"), F.lit(False).alias("purge")))
    doc = F.struct(
        F.col("la_child_id"), F.col("mis_child_id"), F.lit(False).alias("purge"),
        F.col("child_details"), wellbeing.alias("health_and_wellbeing"),
        F.col("social_care_episodes"),
    )
    out = d.select("person_id", X.clean_code("legacy_id").alias("legacy_id"), F.to_json(doc).alias("json_payload"))
    return out.withColumn("current_hash", fingerprint("json_payload"))


def cohort_documents(t: dict[str, DataFrame], w: ReportingWindow) -> DataFrame:
    people = spec_cohort_frame(t, w).select("person_id")
    return build_documents(t, people, w)


def person_documents(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One nested JSON document per cohort person, with its fingerprint."""
    t = load_sources(spark, base_dir, B.DOCUMENT_TABLES)
    return cohort_documents(t, reporting_window(run_date))


def minimal_documents(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Ids and demographics for every age-eligible person, JSON nulls kept."""
    w = reporting_window(run_date)
    p = read_table(spark, base_dir, "person").filter(of_eligible_age(w) & F.col("pers_person_id").isNotNull()) \
        .withColumnRenamed("pers_person_id", "person_id")
    p = p.join(B.disability_sets(read_table(spark, base_dir, "disability")), "person_id", "left")
    p = p.join(B.latest_postcode_frame(read_table(spark, base_dir, "address")).select("person_id", "postcode"),
               "person_id", "left")
    details = F.struct(
        F.col("pers_upn").alias("unique_pupil_number"),
        F.lit(None).cast("string").alias("former_unique_pupil_number"),
        X.unknown_reason("pers_upn_unknown", "pers_upn").alias("unique_pupil_number_unknown_reason"),
        F.col("pers_forename").alias("first_name"),
        F.col("pers_surname").alias("surname"),
        X.iso_date("pers_dob").alias("date_of_birth"),
        X.iso_date("pers_expected_dob").alias("expected_date_of_birth"),
        X.sex_code("pers_sex").alias("sex"),
        X.clean_code("pers_ethnicity", 4).alias("ethnicity"),
        with_default_codes("disabilities").alias("disabilities"),
        F.col("postcode"),
        F.lit(False).alias("uasc_flag"),
        F.lit(None).cast("string").alias("uasc_end_date"),
        F.lit(False).alias("purge"),
    )
    doc = F.struct(F.substring("person_id", 1, 36).alias("la_child_id"),
                   X.clean_code("pers_legacy_id", 36).alias("mis_child_id"),
                   F.lit(False).alias("purge"), details.alias("child_details"))
    return p.select("person_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json_payload"))


def document_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of each stored document's exact text."""
    s = read_table(spark, base_dir, "api_data_staging")
    return s.select("id", "person_id", fingerprint("json_payload").alias("payload_hash"))


# ------------------------------------------------------- semantic projection
def semantic_projection(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow) -> DataFrame:
    """A document projection without system ids, so renumbering alone is not a change.

    Differences from the document: no child ids, pupil numbers, unknown reason
    or purge flags; raw sex; episodes keep the window filter but carry no id
    and their source is simply cut to two characters; assessments and plans
    carry dates only and ignore the window; enquiries keep their window rule
    but carry three dates and no flag; workers are as in the document;
    placements carry raw dates, type and postcode with no reasons, window or
    de-duplication; adoption uses the direct person link only.  Arrays are
    sorted by their content, never by a system id.
    """
    pid = people.select(F.col("person_id").alias("_p"))
    person = t["person"].join(pid, t["person"]["pers_person_id"] == pid["_p"], "left_semi")
    disab = B.disability_sets(t["disability"])
    post = B.latest_postcode_frame(t["address"]).select("person_id", "postcode")
    p = person.withColumnRenamed("pers_person_id", "person_id").join(disab, "person_id", "left") \
        .join(post, "person_id", "left")
    details = F.struct(
        F.col("pers_forename").alias("first_name"), F.col("pers_surname").alias("surname"),
        X.iso_date("pers_dob").alias("date_of_birth"), X.iso_date("pers_expected_dob").alias("expected_date_of_birth"),
        F.col("pers_sex").alias("sex"), X.clean_code("pers_ethnicity", 4).alias("ethnicity"),
        with_default_codes("disabilities").alias("disabilities"), F.col("postcode"))
    p = p.select("person_id", details.alias("child_details"))

    # Sections are nested for these people's referrals only.
    eps = t["cin_episodes"].filter(B.overlaps("cine_referral_date", "cine_close_date", w))
    eps = eps.join(pid, eps["cine_person_id"] == pid["_p"], "left_semi") \
        .withColumnRenamed("cine_referral_id", "referral_id").checkpoint(eager=True)
    refs = eps.select("referral_id")

    def dates_only(df, key, s, e, name):
        item = F.struct(X.iso_date(s).alias("start_date"), X.iso_date(e).alias("end_date"))
        return nest(B.keep_referrals(df, key, refs), key, item, [item], name).withColumnRenamed(key, "referral_id")

    a_item = F.struct(X.iso_date("cina_assessment_start_date").alias("start_date"),
                      X.iso_date("cina_assessment_auth_date").alias("authorisation_date"))
    assessments = nest(B.keep_referrals(t["cin_assessments"], "cina_referral_id", refs), "cina_referral_id", a_item, [a_item],
                       "assessments").withColumnRenamed("cina_referral_id", "referral_id")
    cin = dates_only(t["cin_plans"], "cinp_referral_id", "cinp_cin_plan_start_date", "cinp_cin_plan_end_date", "cin_plans")
    cp = dates_only(t["cp_plans"], "cppl_referral_id", "cppl_cp_plan_start_date", "cppl_cp_plan_end_date", "cp_plans")
    care = B.keep_referrals(t["cla_episodes"], "clae_referral_id", refs)
    pl = t["cla_placement"].join(care, t["cla_placement"]["clap_cla_id"] == care["clae_cla_id"])
    p_item = F.struct(X.iso_date("clap_cla_placement_start_date").alias("start_date"),
                      X.iso_date("clap_cla_placement_end_date").alias("end_date"),
                      F.col("clap_cla_placement_type").alias("placement_type"),
                      F.col("clap_cla_placement_postcode").alias("postcode"))
    placements = nest(pl, "clae_referral_id", p_item, [p_item],
                      "placements").withColumnRenamed("clae_referral_id", "referral_id")
    enq = B.enquiry_items(t["s47_enquiry"], t["initial_cp_conference"], w, refs).select(
        "referral_id", F.transform("section_47_assessments", lambda x: F.struct(
            x["start_date"].alias("start_date"), x["icpc_date"].alias("icpc_date"),
            x["end_date"].alias("end_date"))).alias("enquiries"))
    workers = B.worker_items(t["involvements"], t["professionals"], t["cin_plans"], w, refs)
    for b in (assessments, cin, cp, enq, placements, workers):
        eps = eps.join(b, "referral_id", "left")
    # Enquiry and worker arrays are re-sorted by content so renumbered ids never reorder them.
    e_item = F.struct(
        X.iso_date("cine_referral_date").alias("referral_date"),
        F.substring("cine_referral_source_code", 1, 2).alias("referral_source"),
        X.iso_date("cine_close_date").alias("closure_date"),
        X.clean_code("cine_close_reason", 3).alias("closure_reason"),
        F.col("assessments"), F.col("cin_plans"), F.col("cp_plans"),
        F.array_sort(F.col("enquiries")).alias("enquiries"), F.col("placements"),
        F.array_sort(F.col("care_worker_details")).alias("care_worker_details"))
    episodes = nest(eps, "cine_person_id", e_item, [e_item], "episodes").withColumnRenamed("cine_person_id", "person_id")
    sdq = _questionnaires(t, people, w)
    leaver = B.care_leaver_items(t["care_leavers"])
    leaver = leaver.select("person_id", F.struct("contact_date", "activity", "accommodation").alias("care_leaver"))
    d, m, pl_d = "perm_adm_decision_date", "perm_matched_date", "perm_placed_for_adoption_date"
    adoption = B.first_per_key(
        t["permanence"].filter(F.col("perm_person_id").isNotNull()), "perm_person_id",
        order=B.desc_time(F.coalesce(F.col(pl_d), F.col(m), F.col(d))) + asc(d) + asc(m) + asc(pl_d),
        payload={"adoption": F.struct(X.iso_date(d).alias("initial_decision_date"), X.iso_date(m).alias("matched_date"),
                                      X.iso_date(pl_d).alias("placed_date"))},
    ).withColumnRenamed("perm_person_id", "person_id")
    out = p.join(sdq, "person_id", "left").join(episodes, "person_id", "left") \
        .join(leaver, "person_id", "left").join(adoption, "person_id", "left")
    proj = F.struct("child_details", "sdq_assessments", "episodes", "adoption", "care_leaver")
    return out.select("person_id", F.to_json(proj).alias("semantic_payload"))


def semantic_fingerprint(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per cohort person, SHA-256 of the id-free projection."""
    t = load_sources(spark, base_dir, B.DOCUMENT_TABLES)
    w = reporting_window(run_date)
    people = spec_cohort_frame(t, w).select("person_id").checkpoint(eager=True)
    return semantic_projection(t, people, w).select("person_id", fingerprint("semantic_payload").alias("semantic_hash"))


# Reference SQL (DuckDB) for the stored-document fingerprint.
DOCUMENT_FINGERPRINT_SQL = "SELECT id, person_id, sha256(json_payload) AS payload_hash FROM api_data_staging"

# Reference SQL (DuckDB) for the minimal documents: the same compact JSON text.
def _minimal_documents_sql() -> str:
    from carefeed.plans.blocks import DISABILITY_CODES_SQL, LATEST_POSTCODE_SQL
    from carefeed.plans.cohort import AGE_ELIGIBLE_PEOPLE_SQL
    return f"""
WITH e AS ({AGE_ELIGIBLE_PEOPLE_SQL}), d AS ({DISABILITY_CODES_SQL}), pc AS ({LATEST_POSTCODE_SQL})
SELECT p.pers_person_id AS person_id,
  json_object(
    'la_child_id', left(p.pers_person_id, 36),
    'mis_child_id', left(nullif(trim(p.pers_legacy_id, ' '), ''), 36),
    'purge', false,
    'child_details', json_object(
      'unique_pupil_number', p.pers_upn,
      'former_unique_pupil_number', NULL,
      'unique_pupil_number_unknown_reason', left(coalesce(nullif(trim(p.pers_upn_unknown, ' '), ''),
          CASE WHEN upper(trim(p.pers_upn, ' ')) IN ('UN1','UN2','UN3','UN4','UN5','UN6','UN7','UN8','UN9','UN10')
               THEN upper(trim(p.pers_upn, ' ')) END), 4),
      'first_name', p.pers_forename, 'surname', p.pers_surname,
      'date_of_birth', strftime(p.pers_dob, '%Y-%m-%d'),
      'expected_date_of_birth', strftime(p.pers_expected_dob, '%Y-%m-%d'),
      'sex', CASE WHEN upper(rtrim(p.pers_sex, ' ')) IN ('M', 'F') THEN p.pers_sex ELSE 'U' END,
      'ethnicity', left(nullif(trim(p.pers_ethnicity, ' '), ''), 4),
      'disabilities', d.disabilities, 'postcode', pc.postcode,
      'uasc_flag', false, 'uasc_end_date', NULL, 'purge', false))::VARCHAR AS json_payload
FROM person p JOIN e ON e.person_id = p.pers_person_id
LEFT JOIN d ON d.person_id = p.pers_person_id LEFT JOIN pc ON pc.person_id = p.pers_person_id
"""


MINIMAL_DOCUMENTS_SQL = _minimal_documents_sql()
