"""Document sections, each built at its parent's grain before any join.

Referral-grain sections (assessments, plans, enquiries, placements, workers)
are filtered, reduced to referrals that have an episode in the window, and
aggregated by referral id; they then join the window's episodes on that same
key, so the shuffles line up.  Person-grain sections (demographics, wellbeing,
adoption, care leaver) aggregate by person id and join the episode list after
it has been collected per person.  Joining raw sibling tables would multiply
rows; aggregating first keeps every join one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import clean as X
from carefeed.functions.window import DEFAULT_RUN_DATE, ReportingWindow, reporting_window
from carefeed.operators.aggregates import (asc, code_set, desc_num, desc_time, first_per_key, nest, unwrap_sorted,
                                           with_default_codes, wrapped)
from carefeed.operators.filters import active_on, in_window, overlaps
from carefeed.sources.schemas import OPTIONAL_TABLES
from carefeed.sources.tables import read_table



def _ids(c, n: int = 36) -> Column:
    return F.substring(X.col(c), 1, n)


# ------------------------------------------------------------ person fields
def clean_person_frame(person: DataFrame) -> DataFrame:
    return person.select(
        F.col("pers_person_id").alias("person_id"),
        F.substring("pers_person_id", 1, 20).alias("la_child_id"),
        X.if_length("pers_upn", 13).alias("upn"),
        X.unknown_reason("pers_upn_unknown", "pers_upn").alias("unknown_reason"),
        X.sex_code("pers_sex").alias("sex"),
        X.clean_code("pers_ethnicity", 4).alias("ethnicity"),
    )


def clean_person_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned demographics as documents carry them."""
    return clean_person_frame(read_table(spark, base_dir, "person"))


def clean_referral_frame(episodes: DataFrame) -> DataFrame:
    return episodes.select(
        F.col("cine_referral_id").alias("referral_id"),
        _ids("cine_referral_id").alias("episode_id"),
        X.referral_source("cine_referral_source_code").alias("referral_source"),
        X.clean_code("cine_close_reason", 3).alias("closure_reason"),
        X.tri_bool("cine_referral_nfa").alias("no_further_action"),
    )


def clean_referral_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned referral source, closure reason and no-further-action flag."""
    return clean_referral_frame(read_table(spark, base_dir, "cin_episodes"))


def latest_postcode_frame(address: DataFrame) -> DataFrame:
    start, pc = F.col("addr_address_start_date"), F.col("addr_address_postcode")
    return first_per_key(
        address.filter(F.col("addr_person_id").isNotNull()), "addr_person_id",
        order=[start.isNotNull(), start, pc.isNotNull(), pc],
        payload={"postcode": pc, "address_start": start}, pick="max",
    ).withColumnRenamed("addr_person_id", "person_id")


def latest_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's postcode from their most recent address."""
    return latest_postcode_frame(read_table(spark, base_dir, "address"))


def disability_sets(disability: DataFrame, cap: int = 12) -> DataFrame:
    """Cleaned, de-duplicated, sorted disability codes per person (no default)."""
    return code_set(disability.filter(F.col("disa_person_id").isNotNull()), "disa_person_id",
                    X.clean_code("disa_disability_code", 4, upper=True), cap=cap, name="disabilities") \
        .withColumnRenamed("disa_person_id", "person_id")


def disability_codes_frame(person: DataFrame, disability: DataFrame) -> DataFrame:
    people = person.select(F.col("pers_person_id").alias("person_id"))
    codes = disability_sets(disability)
    return people.join(codes, "person_id", "left").select(
        "person_id", with_default_codes("disabilities").alias("disabilities"))


def disability_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's cleaned disability codes, ["NONE"] when there are none."""
    return disability_codes_frame(read_table(spark, base_dir, "person"), read_table(spark, base_dir, "disability"))


def has_sdq_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known person flagged by whether any wellbeing questionnaire is recorded."""
    from carefeed.operators.joins import flag_if_exists
    people = read_table(spark, base_dir, "person").select(F.col("pers_person_id").alias("person_id"))
    return flag_if_exists(people, read_table(spark, base_dir, "sdq_scores"), "person_id", "csdq_person_id", "has_sdq")


# ---------------------------------------------------------------- wellbeing
#: Ids that stand for no person; a large share of an extract's questionnaires can carry them.
PLACEHOLDER_PEOPLE = ("-1",)


def sdq_rows(scores: DataFrame, w: ReportingWindow) -> DataFrame:
    """``(person_id, sdq)``: in-window questionnaires as wrapped items (newest first once sorted)."""
    d = F.col("csdq_sdq_completed_date")
    q = scores.filter(F.col("csdq_sdq_score").isNotNull() & in_window(d, w)) \
        .withColumn("_score", X.whole_number("csdq_sdq_score"))
    item = F.struct(X.iso_date(d).alias("date"), F.col("_score").alias("score"))
    return q.select(F.col("csdq_person_id").alias("person_id"),
                    wrapped(item, desc_time(d) + desc_num("_score")).alias("sdq"))


def _finish(rows: DataFrame, key: str, col_name: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg(unwrap_sorted(F.collect_list(col_name)).alias(name))


def sdq_items(scores: DataFrame, w: ReportingWindow) -> DataFrame:
    """Per person, in-window questionnaires newest first; unreadable scores give date-only items."""
    return _finish(sdq_rows(scores, w), "person_id", "sdq", "sdq_assessments")


def sdq_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE,
              placeholders: tuple[str, ...] = ()) -> DataFrame:
    """Per person, wellbeing questionnaire dates and scores inside the window, newest first.

    Placeholder person ids are kept by default; name them in ``placeholders``
    (such as ``("-1",)``) to leave them out, since a placeholder holding a large
    share of all rows would otherwise become one very large row.
    """
    scores = read_table(spark, base_dir, "sdq_scores")
    if placeholders:
        scores = scores.filter(~F.col("csdq_person_id").isin(*placeholders))
    return sdq_items(scores, reporting_window(run_date))


# ------------------------------------------------------- referral sections
def keep_referrals(df: DataFrame, key: str, referrals: DataFrame | None) -> DataFrame:
    df = df.filter(F.col(key).isNotNull())
    if referrals is None:
        return df
    r = referrals.select(F.col("referral_id").alias("_rid"))
    return df.join(r, df[key] == r["_rid"], "left_semi")


def cin_plan_rows(plans: DataFrame, w: ReportingWindow, referrals: DataFrame | None = None) -> DataFrame:
    s, e = F.col("cinp_cin_plan_start_date"), F.col("cinp_cin_plan_end_date")
    q = keep_referrals(plans.filter(overlaps(s, e, w)), "cinp_referral_id", referrals)
    item = F.struct(_ids("cinp_cin_plan_id").alias("child_in_need_plan_id"), X.iso_date(s).alias("start_date"),
                    X.iso_date(e).alias("end_date"), F.lit(False).alias("purge"))
    return q.select(F.col("cinp_referral_id").alias("referral_id"),
                    wrapped(item, asc(s) + asc(e) + asc("cinp_cin_plan_id")).alias("cin"))


def cin_plan_items(plans: DataFrame, w: ReportingWindow, referrals: DataFrame | None = None) -> DataFrame:
    return _finish(cin_plan_rows(plans, w, referrals), "referral_id", "cin", "child_in_need_plans")


def cin_plan_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral, the child-in-need plans overlapping the window."""
    return cin_plan_items(read_table(spark, base_dir, "cin_plans"), reporting_window(run_date))


def cp_plan_rows(cp: DataFrame, w: ReportingWindow, referrals: DataFrame | None = None) -> DataFrame:
    s, e = F.col("cppl_cp_plan_start_date"), F.col("cppl_cp_plan_end_date")
    q = keep_referrals(cp.filter(overlaps(s, e, w)), "cppl_referral_id", referrals)
    item = F.struct(_ids("cppl_cp_plan_id").alias("child_protection_plan_id"), X.iso_date(s).alias("start_date"),
                    X.iso_date(e).alias("end_date"), F.lit(False).alias("purge"))
    return q.select(F.col("cppl_referral_id").alias("referral_id"),
                    wrapped(item, asc(s) + asc(e) + asc("cppl_cp_plan_id")).alias("cpp"))


def cp_plan_items(cp: DataFrame, w: ReportingWindow, referrals: DataFrame | None = None) -> DataFrame:
    return _finish(cp_plan_rows(cp, w, referrals), "referral_id", "cpp", "child_protection_plans")


def assessment_rows(assessments: DataFrame, factors: DataFrame, w: ReportingWindow,
                    referrals: DataFrame | None = None) -> DataFrame:
    s, a = F.col("cina_assessment_start_date"), F.col("cina_assessment_auth_date")
    q = assessments.filter(F.coalesce(in_window(s, w), F.lit(False)) | F.coalesce(in_window(a, w), F.lit(False)))
    q = keep_referrals(q, "cina_referral_id", referrals)
    f = factors.select(F.col("cinf_assessment_id").alias("_aid"), F.col("cinf_assessment_factors_json").alias("_fj"))
    q = q.join(f, q["cina_assessment_id"] == f["_aid"], "left")
    item = F.struct(_ids("cina_assessment_id").alias("child_and_family_assessment_id"),
                    X.iso_date(s).alias("start_date"), X.iso_date(a).alias("authorisation_date"),
                    X.json_codes("_fj").alias("factors"), F.lit(False).alias("purge"))
    return q.select(F.col("cina_referral_id").alias("referral_id"),
                    wrapped(item, asc(s) + asc(a) + asc("cina_assessment_id")).alias("ass"))


def assessment_items(assessments: DataFrame, factors: DataFrame, w: ReportingWindow,
                     referrals: DataFrame | None = None) -> DataFrame:
    return _finish(assessment_rows(assessments, factors, w, referrals), "referral_id", "ass",
                   "child_and_family_assessments")


def _sources(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n, optional=n in OPTIONAL_TABLES) for n in names]


def cp_plan_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral, the child-protection plans overlapping the window."""
    return cp_plan_items(*_sources(spark, base_dir, "cp_plans"), reporting_window(run_date))


def enquiry_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral, protection enquiries that overlap the window or whose latest conference falls in it."""
    return enquiry_items(*_sources(spark, base_dir, "s47_enquiry", "initial_cp_conference"), reporting_window(run_date))


def worker_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral with an overlapping plan, registered case workers active on a census date, newest first."""
    return worker_items(*_sources(spark, base_dir, "involvements", "professionals", "cin_plans"), reporting_window(run_date))


def adoption_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per person, the latest adoption decision, match and placement dates, as JSON."""
    return adoption_block_frame(*_sources(spark, base_dir, "permanence", "cla_episodes"), reporting_window(run_date))


def assessment_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral, assessments started or authorised in the window, with their factor codes."""
    return assessment_items(read_table(spark, base_dir, "cin_assessments"),
                            read_table(spark, base_dir, "assessment_factors", optional=True),
                            reporting_window(run_date))


def enquiry_rows(s47: DataFrame, conferences: DataFrame, w: ReportingWindow,
                 referrals: DataFrame | None = None) -> DataFrame:
    """Protection enquiries that overlap the window or whose latest conference is in it."""
    latest = conferences.filter(F.col("icpc_s47_enquiry_id").isNotNull()) \
        .groupBy(F.col("icpc_s47_enquiry_id").alias("_eid")).agg(F.max("icpc_icpc_date").alias("_icpc"))
    q = keep_referrals(s47, "s47e_referral_id", referrals)
    q = q.join(latest, q["s47e_s47_enquiry_id"] == latest["_eid"], "left")
    s, e = F.col("s47e_s47_start_date"), F.col("s47e_s47_end_date")
    q = q.filter(overlaps(s, e, w) | F.coalesce(in_window("_icpc", w), F.lit(False)))
    item = F.struct(_ids("s47e_s47_enquiry_id").alias("section_47_assessment_id"), X.iso_date(s).alias("start_date"),
                    X.json_flag("s47e_s47_outcome_json").alias("icpc_required_flag"),
                    X.iso_date("_icpc").alias("icpc_date"), X.iso_date(e).alias("end_date"),
                    F.lit(False).alias("purge"))
    return q.select(F.col("s47e_referral_id").alias("referral_id"),
                    wrapped(item, asc(s) + asc(e) + asc("s47e_s47_enquiry_id")).alias("enq"))


def enquiry_items(s47: DataFrame, conferences: DataFrame, w: ReportingWindow,
                  referrals: DataFrame | None = None) -> DataFrame:
    return _finish(enquiry_rows(s47, conferences, w, referrals), "referral_id", "enq", "section_47_assessments")


def placement_rows(placements: DataFrame, cla: DataFrame, w: ReportingWindow,
                   referrals: DataFrame | None = None, reasons: str = "distinct") -> DataFrame:
    """``(referral_id, pla)``: overlapping placements, cleaned; identical items collapse first.

    ``reasons="min"`` instead gives each placement one item whose start and end
    reasons are the independent minima over the care episodes it joins.
    """
    s, e = F.col("clap_cla_placement_start_date"), F.col("clap_cla_placement_end_date")
    p = placements.filter(overlaps(s, e, w))
    c = keep_referrals(cla, "clae_referral_id", referrals).select(
        "clae_cla_id", "clae_referral_id", "clae_cla_episode_start_reason", "clae_cla_episode_ceased_reason")
    j = p.join(c, p["clap_cla_id"] == c["clae_cla_id"], "inner")
    if reasons == "min":
        from carefeed.operators.aggregates import collapse_min
        j = j.withColumn("_sr", X.clean_code("clae_cla_episode_start_reason", 1)) \
            .withColumn("_er", X.compact_code("clae_cla_episode_ceased_reason", 3))
        keys = ["clae_referral_id", "clap_cla_placement_id", "clap_cla_placement_start_date",
                "clap_cla_placement_end_date", "clap_cla_placement_postcode", "clap_cla_placement_type",
                "clap_cla_placement_change_reason"]
        j = collapse_min(j, keys, ["_sr", "_er"]) \
            .withColumn("clae_cla_episode_start_reason", F.col("_sr")) \
            .withColumn("clae_cla_episode_ceased_reason", F.col("_er"))
    item = F.struct(
        _ids("clap_cla_placement_id").alias("child_looked_after_placement_id"),
        X.iso_date(s).alias("start_date"),
        X.clean_code("clae_cla_episode_start_reason", 1).alias("start_reason"),
        F.col("clap_cla_placement_postcode").alias("postcode"),
        X.clean_code("clap_cla_placement_type", 3).alias("placement_type"),
        X.iso_date(X.valid_end(s, e)).alias("end_date"),
        X.compact_code("clae_cla_episode_ceased_reason", 3).alias("end_reason"),
        F.col("clap_cla_placement_change_reason").alias("change_reason"),
        F.lit(False).alias("purge"),
    )
    # Identical items collapse before nesting; the latest raw start orders them.
    d = j.groupBy(F.col("clae_referral_id").alias("referral_id"), item.alias("_item")).agg(F.max(s).alias("_start"))
    order = desc_time("_start") + asc(F.col("_item")["child_looked_after_placement_id"])
    return d.select("referral_id", wrapped(F.col("_item"), order).alias("pla"))


def placement_items(placements: DataFrame, cla: DataFrame, w: ReportingWindow,
                    referrals: DataFrame | None = None) -> DataFrame:
    """Per referral, overlapping placements, cleaned, de-duplicated, newest first."""
    return _finish(placement_rows(placements, cla, w, referrals), "referral_id", "pla",
                   "child_looked_after_placements")


def placement_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per referral, care placements overlapping the window, newest first."""
    return placement_items(read_table(spark, base_dir, "cla_placement"), read_table(spark, base_dir, "cla_episodes"),
                           reporting_window(run_date))


def placements_on_census_date(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Placements in force at midnight of the window's census date."""
    w = reporting_window(run_date)
    p = read_table(spark, base_dir, "cla_placement")
    days = [w.census_date] if w.census_date else []
    cond = active_on("clap_cla_placement_start_date", "clap_cla_placement_end_date", days)
    return p.filter(cond & F.col("clap_cla_placement_id").isNotNull()) \
        .select(F.col("clap_cla_placement_id").alias("placement_id")).distinct()


def worker_rows(involvements: DataFrame, professionals: DataFrame, plans: DataFrame, w: ReportingWindow,
                referrals: DataFrame | None = None) -> DataFrame:
    """Registered case workers active on a census date, for referrals with an overlapping plan."""
    gate = plans.filter(overlaps("cinp_cin_plan_start_date", "cinp_cin_plan_end_date", w)) \
        .select(F.col("cinp_referral_id").alias("_gid")).filter(F.col("_gid").isNotNull()).distinct()
    s, e = F.col("invo_involvement_start_date"), F.col("invo_involvement_end_date")
    i = involvements.filter((F.upper(F.trim("invo_professional_role_id")) == "CW")
                            & active_on(s, e, list(w.census_dates)))
    i = keep_referrals(i, "invo_referral_id", referrals)
    i = i.join(gate, i["invo_referral_id"] == gate["_gid"], "left_semi")
    pr = professionals.filter(F.col("prof_social_worker_registration_no").isNotNull()) \
        .select(F.col("prof_professional_id").alias("_pid"), "prof_social_worker_registration_no")
    j = i.join(pr, i["invo_professional_id"] == pr["_pid"], "inner")
    item = F.struct(F.substring("prof_social_worker_registration_no", 1, 12).alias("worker_id"),
                    X.iso_date(s).alias("start_date"), X.iso_date(e).alias("end_date"))
    return j.select(F.col("invo_referral_id").alias("referral_id"),
                    wrapped(item, desc_time(s) + asc(item["worker_id"])).alias("wrk"))


def worker_items(involvements: DataFrame, professionals: DataFrame, plans: DataFrame, w: ReportingWindow,
                 referrals: DataFrame | None = None) -> DataFrame:
    """Per referral with an overlapping plan, registered case workers active on a census date."""
    return _finish(worker_rows(involvements, professionals, plans, w, referrals), "referral_id", "wrk",
                   "care_worker_details")


def adoption_items(permanence: DataFrame, cla: DataFrame, w: ReportingWindow) -> DataFrame:
    """Per person, the latest permanence row with any date in the window.

    A row belongs to a person directly or through one of their care episodes;
    the OR-join runs as two equi-joins and a distinct union.
    """
    from carefeed.operators.joins import link_by_either
    d, m, p = F.col("perm_adm_decision_date"), F.col("perm_matched_date"), F.col("perm_placed_for_adoption_date")
    rows = permanence.filter(F.coalesce(in_window(d, w), F.lit(False)) | F.coalesce(in_window(m, w), F.lit(False))
                             | F.coalesce(in_window(p, w), F.lit(False)))
    linked = link_by_either(rows, "perm_person_id", "perm_cla_id", cla, "clae_cla_id", "clae_person_id")
    latest = F.coalesce(p, m, d)
    top = first_per_key(linked, "person_id",
                        order=desc_time(latest) + asc(d) + asc(m) + asc(p),
                        payload={"adoption": F.struct(X.iso_date(d).alias("initial_decision_date"),
                                                      X.iso_date(m).alias("matched_date"),
                                                      X.iso_date(p).alias("placed_date"),
                                                      F.lit(False).alias("purge"))})
    return top


def adoption_block_frame(permanence: DataFrame, cla: DataFrame, w: ReportingWindow) -> DataFrame:
    return adoption_items(permanence, cla, w).select("person_id", F.to_json("adoption").alias("adoption"))


def care_leaver_items(leavers: DataFrame) -> DataFrame:
    """Per person, the latest contact (no window), ties by smallest activity then accommodation."""
    c = F.col("clea_care_leaver_latest_contact")
    a, m = F.col("clea_care_leaver_activity"), F.col("clea_care_leaver_accommodation")
    top = first_per_key(leavers.filter(F.col("clea_person_id").isNotNull()), "clea_person_id",
                        order=desc_time(c) + asc(a) + asc(m),
                        payload={"contact": c, "activity": a, "accommodation": m})
    return top.select(F.col("clea_person_id").alias("person_id"),
                      X.iso_date("contact").alias("contact_date"),
                      X.clean_code("activity", 2).alias("activity"),
                      X.clean_code("accommodation", 1).alias("accommodation"))


def care_leaver_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each care leaver's latest contact with cleaned activity and accommodation codes."""
    return care_leaver_items(read_table(spark, base_dir, "care_leavers"))


def former_upn(identifiers: DataFrame) -> DataFrame:
    """The latest former pupil number per person, kept only when it has 13 characters."""
    f = identifiers.filter((F.col("link_identifier_type") == "Former Unique Pupil Number")
                           & F.col("link_person_id").isNotNull())
    v, t = F.col("link_identifier_value"), F.col("link_valid_from_date")
    top = first_per_key(f, "link_person_id", order=desc_time(t) + asc(v), payload={"v": v})
    return top.select(F.col("link_person_id").alias("person_id"), X.if_length("v", 13).alias("former_upn"))


def uasc_status(immigration: DataFrame, w: ReportingWindow, rule: str = "code") -> DataFrame:
    """Unaccompanied asylum-seeker status not ended before the window: open first, then latest end.

    ``rule="code"`` matches the status code ``U``; ``rule="contains"`` matches any
    status containing ``UASC`` ignoring case (accented letters folded).
    """
    status = F.col("immi_immigration_status")
    if rule == "contains":
        folded = F.upper(F.translate(status, "ÀÁÂÃÄÅàáâãäåÇçÙÚÛÜùúûü", "AAAAAAaaaaaaCcUUUUuuuu"))
        match = folded.contains("UASC")
    else:
        match = F.upper(F.trim(status)) == "U"
    s = immigration.filter(match
                           & F.col("immi_person_id").isNotNull()
                           & (F.col("immi_immigration_status_end_date").isNull()
                              | (F.col("immi_immigration_status_end_date") >= w.ws)))
    e = F.col("immi_immigration_status_end_date")
    top = first_per_key(s, "immi_person_id", order=[e.isNotNull(), -F.unix_micros(e.cast("timestamp"))],
                        payload={"end": e})
    return top.select(F.col("immi_person_id").alias("person_id"), F.lit(True).alias("uasc_flag"),
                      X.iso_date("end").alias("uasc_end_date"))


def _for_people(df: DataFrame, key: str, people: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is one of ``people``' ids (a semi-join)."""
    return df.join(people.select(F.col("person_id").alias(key)), key, "left_semi")


def child_details_frame(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow,
                        uasc: str = "code") -> DataFrame:
    """The demographics object per person in ``people`` (a ``person_id`` frame)."""
    p = _for_people(t["person"], "pers_person_id", people).withColumnRenamed("pers_person_id", "person_id")
    # Each source is reduced to these people before it is aggregated, so the
    # aggregations shuffle only cohort rows.
    p = p.join(disability_sets(_for_people(t["disability"], "disa_person_id", people)), "person_id", "left")
    p = p.join(latest_postcode_frame(_for_people(t["address"], "addr_person_id", people))
               .select("person_id", "postcode"), "person_id", "left")
    p = p.join(former_upn(_for_people(t["linked_identifiers"], "link_person_id", people)), "person_id", "left")
    p = p.join(uasc_status(_for_people(t["immigration_status"], "immi_person_id", people), w, uasc),
               "person_id", "left")
    details = F.struct(
        X.if_length("pers_upn", 13).alias("unique_pupil_number"),
        F.col("former_upn").alias("former_unique_pupil_number"),
        X.unknown_reason("pers_upn_unknown", "pers_upn").alias("unique_pupil_number_unknown_reason"),
        F.col("pers_forename").alias("first_name"),
        F.col("pers_surname").alias("surname"),
        X.iso_date("pers_dob").alias("date_of_birth"),
        X.iso_date("pers_expected_dob").alias("expected_date_of_birth"),
        X.sex_code("pers_sex").alias("sex"),
        X.clean_code("pers_ethnicity", 4).alias("ethnicity"),
        with_default_codes("disabilities").alias("disabilities"),
        F.col("postcode").alias("postcode"),
        F.coalesce(F.col("uasc_flag"), F.lit(False)).alias("uasc_flag"),
        F.col("uasc_end_date").alias("uasc_end_date"),
        F.lit(False).alias("purge"),
    )
    return p.select("person_id", F.substring("person_id", 1, 20).alias("la_child_id"),
                    X.clean_code("pers_legacy_id", 36).alias("mis_child_id"),
                    F.col("pers_legacy_id").alias("legacy_id"), details.alias("child_details"))


# ------------------------------------------------------------------ episodes
def episode_frame(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow) -> DataFrame:
    """Per person, the window's referral episodes with every nested section.

    Returns ``person_id`` and ``social_care_episodes`` (ordered by referral date,
    then id); people with no episode in the window get no row.
    """
    eps = t["cin_episodes"].filter(overlaps("cine_referral_date", "cine_close_date", w))
    pid = people.select(F.col("person_id").alias("cine_person_id"))
    # The window's episodes of these people feed every referral section; they
    # are written once so each section's semi-join reads a fixed key set.
    eps = eps.join(pid, "cine_person_id", "left_semi").checkpoint(eager=True)
    refs = eps.select(F.col("cine_referral_id").alias("referral_id"))
    blocks = [
        assessment_items(t["cin_assessments"], t["assessment_factors"], w, refs),
        cin_plan_items(t["cin_plans"], w, refs),
        enquiry_items(t["s47_enquiry"], t["initial_cp_conference"], w, refs),
        cp_plan_items(t["cp_plans"], w, refs),
        placement_items(t["cla_placement"], t["cla_episodes"], w, refs),
        worker_items(t["involvements"], t["professionals"], t["cin_plans"], w, refs),
    ]
    e = eps.withColumnRenamed("cine_referral_id", "referral_id")
    for b in blocks:
        e = e.join(b, "referral_id", "left")
    adoption = adoption_items(t["permanence"], t["cla_episodes"], w)
    adoption = _for_people(adoption, "person_id", people).withColumnRenamed("person_id", "cine_person_id")
    leaver = care_leaver_items(_for_people(t["care_leavers"], "clea_person_id", people)).select(
        F.col("person_id").alias("cine_person_id"),
        F.struct("contact_date", "activity", "accommodation", F.lit(False).alias("purge")).alias("care_leavers"))
    e = e.join(adoption, "cine_person_id", "left").join(leaver, "cine_person_id", "left")
    r = F.col("cine_referral_date")
    item = F.struct(
        _ids("referral_id").alias("social_care_episode_id"),
        X.iso_date(r).alias("referral_date"),
        X.referral_source("cine_referral_source_code").alias("referral_source"),
        X.iso_date("cine_close_date").alias("closure_date"),
        X.clean_code("cine_close_reason", 3).alias("closure_reason"),
        X.tri_bool("cine_referral_nfa").alias("referral_no_further_action_flag"),
        F.col("child_and_family_assessments"),
        F.col("child_in_need_plans"),
        F.col("section_47_assessments"),
        F.col("child_protection_plans"),
        F.col("child_looked_after_placements"),
        F.col("adoption"),
        F.col("care_leavers"),
        F.col("care_worker_details"),
        F.lit(False).alias("purge"),
    )
    return nest(e, "cine_person_id", item, asc(r) + asc("referral_id"), "social_care_episodes") \
        .withColumnRenamed("cine_person_id", "person_id")


DOCUMENT_TABLES = ("person", "address", "disability", "sdq_scores", "cin_episodes", "cin_assessments", "cin_plans",
                   "cla_episodes", "cla_placement", "care_leavers", "immigration_status", "linked_identifiers",
                   "assessment_factors", "cp_plans", "s47_enquiry", "initial_cp_conference", "permanence",
                   "involvements", "professionals")


def episode_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per cohort person, the window's referral episodes with all nested sections, as JSON."""
    from carefeed.plans.cohort import spec_cohort_frame
    from carefeed.sources.tables import load_sources
    t = load_sources(spark, base_dir, DOCUMENT_TABLES)
    w = reporting_window(run_date)
    people = spec_cohort_frame(t, w).select("person_id").checkpoint(eager=True)
    return episode_frame(t, people, w).select("person_id", F.to_json("social_care_episodes").alias("social_care_episodes"))


def child_details_block(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The demographics object per cohort person, as JSON."""
    from carefeed.plans.cohort import spec_cohort_frame
    from carefeed.sources.tables import load_sources
    t = load_sources(spark, base_dir, DOCUMENT_TABLES)
    w = reporting_window(run_date)
    people = spec_cohort_frame(t, w).select("person_id").checkpoint(eager=True)
    return child_details_frame(t, people, w).select("person_id", F.to_json("child_details").alias("child_details"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Default run date 2026-09-30: ws 2024-04-01, we 2026-10-01, census 2026-03-31.
_WS, _WE = "TIMESTAMP '2024-04-01 00:00:00'", "TIMESTAMP '2026-10-01 00:00:00'"

LATEST_POSTCODE_SQL = """
SELECT addr_person_id AS person_id, addr_address_postcode AS postcode, addr_address_start_date AS address_start
FROM (SELECT *, row_number() OVER (PARTITION BY addr_person_id
        ORDER BY addr_address_start_date DESC NULLS LAST, addr_address_postcode DESC NULLS LAST) AS rn
      FROM address WHERE addr_person_id IS NOT NULL) WHERE rn = 1
"""

DISABILITY_CODES_SQL = """
WITH c AS (
  SELECT disa_person_id AS pid, upper(left(nullif(trim(disa_disability_code, ' '), ''), 4)) AS code FROM disability),
s AS (SELECT pid, list_sort(list(DISTINCT code) FILTER (WHERE code IS NOT NULL))[1:12] AS codes FROM c GROUP BY pid)
SELECT p.pers_person_id AS person_id,
       CASE WHEN s.codes IS NULL OR len(s.codes) = 0 THEN ['NONE'] ELSE s.codes END AS disabilities
FROM person p LEFT JOIN s ON s.pid = p.pers_person_id
"""

HAS_SDQ_FLAG_SQL = """
SELECT pers_person_id AS person_id, pers_person_id IN (SELECT csdq_person_id FROM sdq_scores) AS has_sdq FROM person
"""

SDQ_BLOCK_SQL = f"""
SELECT csdq_person_id AS person_id,
  list({{'date': strftime(csdq_sdq_completed_date, '%Y-%m-%d'),
         'score': CASE WHEN regexp_full_match(trim(csdq_sdq_score, ' '), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(csdq_sdq_score, ' ') AS INTEGER) END}}
       ORDER BY csdq_sdq_completed_date DESC,
                CASE WHEN regexp_full_match(trim(csdq_sdq_score, ' '), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(csdq_sdq_score, ' ') AS INTEGER) END DESC NULLS LAST) AS sdq_assessments
FROM sdq_scores
WHERE csdq_sdq_score IS NOT NULL AND csdq_sdq_completed_date BETWEEN {_WS} AND {_WE}
GROUP BY csdq_person_id
"""

CIN_PLAN_BLOCK_SQL = f"""
SELECT cinp_referral_id AS referral_id,
  list({{'child_in_need_plan_id': left(cinp_cin_plan_id, 36),
         'start_date': strftime(cinp_cin_plan_start_date, '%Y-%m-%d'),
         'end_date': strftime(cinp_cin_plan_end_date, '%Y-%m-%d'), 'purge': false}}
       ORDER BY cinp_cin_plan_start_date, cinp_cin_plan_end_date NULLS LAST, cinp_cin_plan_id) AS child_in_need_plans
FROM cin_plans
WHERE cinp_referral_id IS NOT NULL AND cinp_cin_plan_start_date <= {_WE}
  AND (cinp_cin_plan_end_date IS NULL OR cinp_cin_plan_end_date >= {_WS})
GROUP BY cinp_referral_id
"""

PLACEMENT_BLOCK_SQL = f"""
WITH j AS (
  SELECT DISTINCT e.clae_referral_id AS referral_id, p.clap_cla_placement_start_date AS s,
    {{'child_looked_after_placement_id': left(p.clap_cla_placement_id, 36),
      'start_date': strftime(p.clap_cla_placement_start_date, '%Y-%m-%d'),
      'start_reason': nullif(left(trim(e.clae_cla_episode_start_reason, ' '), 1), ''),
      'postcode': p.clap_cla_placement_postcode,
      'placement_type': nullif(left(trim(p.clap_cla_placement_type, ' '), 3), ''),
      'end_date': strftime(CASE WHEN p.clap_cla_placement_end_date >= p.clap_cla_placement_start_date
                                THEN p.clap_cla_placement_end_date END, '%Y-%m-%d'),
      'end_reason': nullif(regexp_replace(left(e.clae_cla_episode_ceased_reason, 3), '[ \\t\\r\\n]', '', 'g'), ''),
      'change_reason': p.clap_cla_placement_change_reason, 'purge': false}} AS item
  FROM cla_placement p JOIN cla_episodes e ON p.clap_cla_id = e.clae_cla_id
  WHERE e.clae_referral_id IS NOT NULL AND p.clap_cla_placement_start_date <= {_WE}
    AND (p.clap_cla_placement_end_date IS NULL OR p.clap_cla_placement_end_date >= {_WS})),
d AS (SELECT referral_id, item, max(s) AS s FROM j GROUP BY referral_id, item)
SELECT referral_id, list(item ORDER BY s DESC, item.child_looked_after_placement_id) AS child_looked_after_placements
FROM d GROUP BY referral_id
"""

PLACEMENTS_ON_CENSUS_DATE_SQL = """
SELECT DISTINCT clap_cla_placement_id AS placement_id FROM cla_placement
WHERE clap_cla_placement_id IS NOT NULL AND clap_cla_placement_start_date <= TIMESTAMP '2026-03-31 00:00:00'
  AND (clap_cla_placement_end_date IS NULL OR clap_cla_placement_end_date >= TIMESTAMP '2026-03-31 00:00:00')
"""

CARE_LEAVER_BLOCK_SQL = """
SELECT clea_person_id AS person_id, strftime(clea_care_leaver_latest_contact, '%Y-%m-%d') AS contact_date,
       left(nullif(trim(clea_care_leaver_activity, ' '), ''), 2) AS activity,
       left(nullif(trim(clea_care_leaver_accommodation, ' '), ''), 1) AS accommodation
FROM (SELECT *, row_number() OVER (PARTITION BY clea_person_id ORDER BY clea_care_leaver_latest_contact DESC NULLS LAST,
        clea_care_leaver_activity NULLS LAST, clea_care_leaver_accommodation NULLS LAST) AS rn
      FROM care_leavers WHERE clea_person_id IS NOT NULL) WHERE rn = 1
"""

CLEAN_PERSON_FIELDS_SQL = """
SELECT pers_person_id AS person_id, left(pers_person_id, 20) AS la_child_id,
  CASE WHEN length(rtrim(pers_upn, ' ')) = 13 THEN pers_upn END AS upn,
  left(coalesce(nullif(trim(pers_upn_unknown, ' '), ''),
       CASE WHEN upper(trim(pers_upn, ' ')) IN ('UN1','UN2','UN3','UN4','UN5','UN6','UN7','UN8','UN9','UN10')
            THEN upper(trim(pers_upn, ' ')) END), 4) AS unknown_reason,
  CASE WHEN upper(rtrim(pers_sex, ' ')) IN ('M', 'F') THEN pers_sex ELSE 'U' END AS sex,
  left(nullif(trim(pers_ethnicity, ' '), ''), 4) AS ethnicity
FROM person
"""

CLEAN_REFERRAL_FIELDS_SQL = """
SELECT cine_referral_id AS referral_id, left(cine_referral_id, 36) AS episode_id,
  nullif(regexp_extract(trim(cine_referral_source_code, ' '), '^(10|[1-3][A-Fa-f]|5[A-Da-d]|[46789])', 1), '')
    AS referral_source,
  left(nullif(trim(cine_close_reason, ' '), ''), 3) AS closure_reason,
  CASE WHEN upper(trim(cine_referral_nfa, ' ')) IN ('Y','T','1','TRUE') THEN true
       WHEN upper(trim(cine_referral_nfa, ' ')) IN ('N','F','0','FALSE') THEN false
       WHEN regexp_full_match(trim(cine_referral_nfa, ' '), '[+-]?[0-9]+')
            THEN NOT regexp_full_match(trim(cine_referral_nfa, ' '), '[+-]?0+') END AS no_further_action
FROM cin_episodes
"""

ASSESSMENT_BLOCK_SQL = f"""
SELECT cina_referral_id AS referral_id,
  list({{'child_and_family_assessment_id': left(cina_assessment_id, 36),
         'start_date': strftime(cina_assessment_start_date, '%Y-%m-%d'),
         'authorisation_date': strftime(cina_assessment_auth_date, '%Y-%m-%d'),
         'factors': []::VARCHAR[], 'purge': false}}
       ORDER BY cina_assessment_start_date NULLS LAST, cina_assessment_auth_date NULLS LAST, cina_assessment_id)
    AS child_and_family_assessments
FROM cin_assessments
WHERE cina_referral_id IS NOT NULL
  AND (cina_assessment_start_date BETWEEN {_WS} AND {_WE} OR cina_assessment_auth_date BETWEEN {_WS} AND {_WE})
GROUP BY cina_referral_id
"""
