"""Who is in scope on a run date.

The reporting cohort is everyone of eligible age who meets at least one
inclusion group inside the reporting window: an active referral, an open
referral awaiting assessment, a child-in-need plan, being looked after, or
being a care leaver aged 16 to 25.  Each group is a distinct set of person ids;
the cohort tags and unions them, collapses per person in one shuffle, and keeps
people of eligible age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions.window import DEFAULT_RUN_DATE, ReportingWindow, reporting_window, ts_lit
from carefeed.operators.aggregates import activity_span as span_of
from carefeed.operators.aggregates import count_flags
from carefeed.operators.filters import active_members, drop_sentinels, ever_coded, in_window, overlaps
from carefeed.operators.sets import reconcile, tagged_union
from carefeed.sources.tables import read_table

COHORT_GROUPS = ("active_referral", "awaiting_assessment", "cin_plan", "looked_after", "care_leaver")



def years(n: int):
    """A calendar-year interval literal (month arithmetic: 29 February clamps to 28)."""
    return F.expr(f"INTERVAL '{int(n)}' YEAR")


# ---------------------------------------------------------------- window rows
def referrals_overlapping(episodes: DataFrame, w: ReportingWindow) -> DataFrame:
    return episodes.filter(overlaps("cine_referral_date", "cine_close_date", w))


def referrals_in_window(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Referral episodes whose interval overlaps the reporting window, ends inclusive."""
    w = reporting_window(run_date)
    return referrals_overlapping(read_table(spark, base_dir, "cin_episodes"), w) \
        .select("cine_referral_id", "cine_person_id")


def assessments_in_window_rows(assessments: DataFrame, w: ReportingWindow) -> DataFrame:
    return assessments.filter(
        F.coalesce(in_window("cina_assessment_start_date", w), F.lit(False))
        | F.coalesce(in_window("cina_assessment_auth_date", w), F.lit(False)))


def assessments_in_window(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Assessments started or authorised inside the window."""
    w = reporting_window(run_date)
    return assessments_in_window_rows(read_table(spark, base_dir, "cin_assessments"), w) \
        .select("cina_assessment_id", "cina_referral_id")


# ------------------------------------------------------------- people groups
def of_eligible_age(w: ReportingWindow, under: int = 26) -> Column:
    """Whether a person is of eligible age at some point in the window, or unborn with an expected birth in it."""
    dob, exp = F.col("pers_dob"), F.col("pers_expected_dob")
    years = F.expr(f"INTERVAL '{int(under)}' YEAR")
    born = dob.isNotNull() & (dob <= w.we) & ((dob + years) > w.ws)
    unborn = dob.isNull() & exp.isNotNull() & (exp >= w.ws) & (exp <= w.we)
    return born | unborn


def eligible_people(person: DataFrame, w: ReportingWindow, under: int = 26) -> DataFrame:
    """The ids of people of eligible age."""
    return person.filter(of_eligible_age(w, under)).select(F.col("pers_person_id").alias("person_id")).distinct()


def active_referral_members(episodes: DataFrame, w: ReportingWindow, distinct: bool = True) -> DataFrame:
    return active_members(episodes, "cine_person_id", "cine_referral_date", "cine_close_date", w, distinct=distinct)


def awaiting_assessment_members(episodes: DataFrame, assessments: DataFrame, distinct: bool = True) -> DataFrame:
    """Open referrals with no started assessment; ignores the window."""
    started = assessments.filter(F.col("cina_assessment_start_date").isNotNull()) \
        .select(F.col("cina_referral_id").alias("_rid")).distinct()
    open_eps = episodes.filter(F.col("cine_close_date").isNull() & F.col("cine_person_id").isNotNull())
    out = open_eps.join(started, open_eps["cine_referral_id"] == started["_rid"], "left_anti") \
        .select(F.col("cine_person_id").alias("person_id"))
    return out.distinct() if distinct else out


def cin_plan_members(plans: DataFrame, w: ReportingWindow, distinct: bool = True) -> DataFrame:
    return active_members(plans, "cinp_person_id", "cinp_cin_plan_start_date", "cinp_cin_plan_end_date", w,
                          distinct=distinct)


def looked_after_members(cla: DataFrame, episodes: DataFrame, placements: DataFrame,
                         w: ReportingWindow, distinct: bool = True) -> DataFrame:
    """Care episodes linked to an overlapping referral, or with an overlapping placement."""
    refs = referrals_overlapping(episodes, w).select(F.col("cine_referral_id").alias("_rid"))
    pl = placements.filter(overlaps("clap_cla_placement_start_date", "clap_cla_placement_end_date", w)) \
        .select(F.col("clap_cla_id").alias("_cid")).distinct()
    a = cla.join(refs, cla["clae_referral_id"] == refs["_rid"], "left_semi")
    b = cla.join(pl, cla["clae_cla_id"] == pl["_cid"], "left_semi")
    out = a.select("clae_person_id").unionByName(b.select("clae_person_id")) \
        .filter(F.col("clae_person_id").isNotNull()).select(F.col("clae_person_id").alias("person_id"))
    return out.distinct() if distinct else out


def care_leaver_members(person: DataFrame, leavers: DataFrame, episodes: DataFrame,
                        w: ReportingWindow, distinct: bool = True) -> DataFrame:
    """Aged 16 to 25 in the window, a contact in [ws, we), and an open referral by we."""
    dob = F.col("pers_dob")
    aged = person.filter(dob.isNotNull() & ((dob + years(16)) < w.we) & ((dob + years(26)) >= w.ws))
    contact = F.col("clea_care_leaver_latest_contact")
    contacts = leavers.filter((contact >= w.ws) & (contact < w.we)) \
        .select(F.col("clea_person_id").alias("_p1")).distinct()
    open_refs = episodes.filter((F.col("cine_referral_date") <= w.we) & F.col("cine_close_date").isNull()) \
        .select(F.col("cine_person_id").alias("_p2")).distinct()
    out = aged.join(contacts, aged["pers_person_id"] == contacts["_p1"], "left_semi") \
        .join(open_refs, aged["pers_person_id"] == open_refs["_p2"], "left_semi") \
        .select(F.col("pers_person_id").alias("person_id"))
    return out.distinct() if distinct else out


def referral_with_cin_plan_members(episodes: DataFrame, plans: DataFrame, w: ReportingWindow) -> DataFrame:
    refs = referrals_overlapping(episodes, w).filter(F.col("cine_person_id").isNotNull())
    pl = plans.filter(overlaps("cinp_cin_plan_start_date", "cinp_cin_plan_end_date", w)) \
        .select(F.col("cinp_referral_id").alias("_rid")).distinct()
    return (refs.join(pl, refs["cine_referral_id"] == pl["_rid"], "left_semi")
            .select(F.col("cine_person_id").alias("person_id")).distinct())


def cp_plan_members(plans: DataFrame, w: ReportingWindow) -> DataFrame:
    return active_members(plans, "cppl_person_id", "cppl_cp_plan_start_date", "cppl_cp_plan_end_date", w, distinct=False)


#: Inclusion groups that a deployment can switch on, with the table each reads.
OPTIONAL_GROUPS = {"cp_plan": "cp_plans", "disabled": "disability"}


def spec_cohort_frame(t: dict[str, DataFrame], w: ReportingWindow, optional: Sequence[str] = ()) -> DataFrame:
    """The cohort with one flag per inclusion group.

    ``optional`` names groups of ``OPTIONAL_GROUPS`` to include besides the
    standard ones; each adds its flag.
    """
    # Group rows are not de-duplicated one by one: the single aggregation of
    # the tagged union collapses them (map-side first), saving a shuffle each.
    groups = {
        "active_referral": active_referral_members(t["cin_episodes"], w, distinct=False),
        "awaiting_assessment": awaiting_assessment_members(t["cin_episodes"], t["cin_assessments"], distinct=False),
        "cin_plan": cin_plan_members(t["cin_plans"], w, distinct=False),
        "looked_after": looked_after_members(t["cla_episodes"], t["cin_episodes"], t["cla_placement"], w,
                                             distinct=False),
        "care_leaver": care_leaver_members(t["person"], t["care_leavers"], t["cin_episodes"], w, distinct=False),
    }
    if "cp_plan" in optional:
        groups["cp_plan"] = cp_plan_members(t["cp_plans"], w)
    if "disabled" in optional:
        groups["disabled"] = ever_coded(t["disability"], "disa_person_id", "disa_disability_code")
    flags = tagged_union(groups)
    eligible = eligible_people(t["person"], w)
    return flags.join(eligible, "person_id", "left_semi").select("person_id", *groups)


COHORT_TABLES = ("person", "cin_episodes", "cin_assessments", "cin_plans", "cla_episodes",
                 "cla_placement", "care_leavers")


def _tables(spark, base_dir, names):
    return {n: read_table(spark, base_dir, n) for n in names}


# ------------------------------------------------------------ query functions
def age_eligible_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """People of eligible age at some point in the window, or unborn with an expected birth in it."""
    return eligible_people(read_table(spark, base_dir, "person"), reporting_window(run_date))


def active_referral_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """People with at least one referral episode overlapping the window."""
    return active_referral_members(read_table(spark, base_dir, "cin_episodes"), reporting_window(run_date))


def cin_plan_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """People with at least one child-in-need plan overlapping the window."""
    return cin_plan_members(read_table(spark, base_dir, "cin_plans"), reporting_window(run_date))


def awaiting_assessment_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with an open referral that has no started assessment."""
    return awaiting_assessment_members(read_table(spark, base_dir, "cin_episodes"),
                                       read_table(spark, base_dir, "cin_assessments"))


def looked_after_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """People in care during the window."""
    t = _tables(spark, base_dir, ("cla_episodes", "cin_episodes", "cla_placement"))
    return looked_after_members(t["cla_episodes"], t["cin_episodes"], t["cla_placement"], reporting_window(run_date))


def care_leaver_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Care leavers aged 16 to 25 in the window with a contact in it and an open referral."""
    t = _tables(spark, base_dir, ("person", "care_leavers", "cin_episodes"))
    return care_leaver_members(t["person"], t["care_leavers"], t["cin_episodes"], reporting_window(run_date))


def referral_with_cin_plan_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """People whose overlapping referral carries an overlapping child-in-need plan."""
    t = _tables(spark, base_dir, ("cin_episodes", "cin_plans"))
    return referral_with_cin_plan_members(t["cin_episodes"], t["cin_plans"], reporting_window(run_date))


def spec_cohort(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The reporting cohort with a flag per inclusion group."""
    return spec_cohort_frame(_tables(spark, base_dir, COHORT_TABLES), reporting_window(run_date))


def optional_group_cohort(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE,
                          groups: Sequence[str] = tuple(OPTIONAL_GROUPS)) -> DataFrame:
    """The cohort with optional groups switched on: whether each person is in it by default, and by which group."""
    t = _tables(spark, base_dir, COHORT_TABLES)
    t |= {OPTIONAL_GROUPS[g]: read_table(spark, base_dir, OPTIONAL_GROUPS[g], optional=True) for g in groups}
    cohort = spec_cohort_frame(t, reporting_window(run_date), groups)
    return cohort.select("person_id", F.greatest(*COHORT_GROUPS).alias("by_default"),
                         *[F.col(g) if g in groups else F.lit(False).alias(g) for g in OPTIONAL_GROUPS])


def cohort_summary(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Cohort size and the number of members meeting each inclusion group."""
    c = spec_cohort(spark, base_dir, run_date)
    out = count_flags(c, COHORT_GROUPS)
    return out.select(*[F.col(n).cast("bigint").alias(n) for n in ("total",) + COHORT_GROUPS])


def any_evidence_frame(t: dict[str, DataFrame]) -> DataFrame:
    keys = None
    for table, key in (("cin_episodes", "cine_person_id"), ("cin_plans", "cinp_person_id"),
                       ("cla_episodes", "clae_person_id"), ("care_leavers", "clea_person_id"),
                       ("sdq_scores", "csdq_person_id")):
        part = t[table].select(F.col(key).alias("_k"))
        keys = part if keys is None else keys.unionByName(part)
    people = t["person"].select(F.col("pers_person_id").alias("person_id"))
    # Evidence keys are de-duplicated map-side before the semi-join, so a key
    # repeated on a third of all rows (such as the placeholder person) ships
    # once per task instead of landing whole on one reducer.
    return people.join(keys.distinct(), people["person_id"] == keys["_k"], "left_semi").distinct()


def any_evidence_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known people with any recorded social-care evidence, whatever its date."""
    return any_evidence_frame(_tables(spark, base_dir, ("person", "cin_episodes", "cin_plans", "cla_episodes",
                                                        "care_leavers", "sdq_scores")))


def cohort_reconciliation(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Compare the specification cohort with the any-evidence cohort."""
    t = _tables(spark, base_dir, COHORT_TABLES + ("sdq_scores",))
    a = spec_cohort_frame(t, reporting_window(run_date))
    b = any_evidence_frame(t)
    return reconcile(a, b)


def cohort_changes_between_runs(spark: SparkSession, base_dir: str, earlier="2026-09-29",
                                later=DEFAULT_RUN_DATE) -> DataFrame:
    """People who joined or left the cohort between two run dates."""
    from carefeed.plans.membership import changes_between
    return changes_between(_tables(spark, base_dir, COHORT_TABLES), earlier, later)


def disabled_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with any non-blank disability code on record."""
    return ever_coded(read_table(spark, base_dir, "disability"), "disa_person_id", "disa_disability_code")


def recently_active_people(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, years: int = 6) -> DataFrame:
    """People with referral activity in the last ``years`` years, or a referral still open."""
    from carefeed.functions.window import add_months, as_date
    from carefeed.operators.filters import recent_activity
    cutoff = ts_lit(add_months(as_date(run_date), -12 * int(years)))
    return recent_activity(read_table(spark, base_dir, "cin_episodes"), "cine_person_id",
                           ["cine_referral_date", "cine_close_date"], cutoff, open_end="cine_close_date")


def sdq_without_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wellbeing scores without placeholder people or placeholder/missing dates."""
    return drop_sentinels(read_table(spark, base_dir, "sdq_scores"), keys={"csdq_person_id": ["-1"]},
                          dates=["csdq_sdq_completed_date"])


def activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last referral or care-leaver contact per person, with the row count."""
    floor = ts_lit("1900-01-01")
    eps = read_table(spark, base_dir, "cin_episodes").select(
        F.col("cine_person_id").alias("person_id"), F.col("cine_referral_date").alias("t"))
    cl = read_table(spark, base_dir, "care_leavers").select(
        F.col("clea_person_id").alias("person_id"), F.col("clea_care_leaver_latest_contact").alias("t"))
    acts = eps.unionByName(cl).filter(F.col("person_id").isNotNull() & (F.col("t") > floor))
    return span_of(acts, "person_id", "t")


# ------------------------------------------------------ reference SQL (DuckDB)
# These statements state each result independently of the Spark plans.  The
# default run date 2026-09-30 gives ws = 2024-04-01 and we = 2026-10-01.
def _ts(d) -> str:
    return f"TIMESTAMP '{d.isoformat()} 00:00:00'"


def cohort_sql(run_date=DEFAULT_RUN_DATE) -> dict[str, str]:
    """Reference statements of the cohort groups and the cohort for one run date."""
    w = reporting_window(run_date)
    WS, WE = _ts(w.start), _ts(w.end)
    q = {}
    q["referrals_in_window"] = f"""
SELECT cine_referral_id, cine_person_id FROM cin_episodes
WHERE cine_referral_date <= {WE} AND (cine_close_date IS NULL OR cine_close_date >= {WS})
"""
    q["assessments_in_window"] = f"""
SELECT cina_assessment_id, cina_referral_id FROM cin_assessments
WHERE cina_assessment_start_date BETWEEN {WS} AND {WE} OR cina_assessment_auth_date BETWEEN {WS} AND {WE}
"""
    q["age_eligible_people"] = f"""
SELECT DISTINCT pers_person_id AS person_id FROM person
WHERE (pers_dob IS NOT NULL AND pers_dob <= {WE} AND pers_dob + INTERVAL 26 YEAR > {WS})
   OR (pers_dob IS NULL AND pers_expected_dob BETWEEN {WS} AND {WE})
"""
    q["active_referral_people"] = f"""
SELECT DISTINCT cine_person_id AS person_id FROM cin_episodes
WHERE cine_person_id IS NOT NULL AND cine_referral_date <= {WE}
  AND (cine_close_date IS NULL OR cine_close_date >= {WS})
"""
    q["cin_plan_people"] = f"""
SELECT DISTINCT cinp_person_id AS person_id FROM cin_plans
WHERE cinp_person_id IS NOT NULL AND cinp_cin_plan_start_date <= {WE}
  AND (cinp_cin_plan_end_date IS NULL OR cinp_cin_plan_end_date >= {WS})
"""
    q["awaiting_assessment_people"] = """
SELECT DISTINCT e.cine_person_id AS person_id FROM cin_episodes e
WHERE e.cine_person_id IS NOT NULL AND e.cine_close_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM cin_assessments a
                  WHERE a.cina_referral_id = e.cine_referral_id AND a.cina_assessment_start_date IS NOT NULL)
"""
    q["looked_after_people"] = f"""
SELECT DISTINCT clae_person_id AS person_id FROM cla_episodes c
WHERE clae_person_id IS NOT NULL AND (
  EXISTS (SELECT 1 FROM cin_episodes e WHERE e.cine_referral_id = c.clae_referral_id
          AND e.cine_referral_date <= {WE} AND (e.cine_close_date IS NULL OR e.cine_close_date >= {WS}))
  OR EXISTS (SELECT 1 FROM cla_placement p WHERE p.clap_cla_id = c.clae_cla_id
          AND p.clap_cla_placement_start_date <= {WE}
          AND (p.clap_cla_placement_end_date IS NULL OR p.clap_cla_placement_end_date >= {WS})))
"""
    q["care_leaver_people"] = f"""
SELECT DISTINCT p.pers_person_id AS person_id FROM person p
WHERE p.pers_dob IS NOT NULL AND p.pers_dob + INTERVAL 16 YEAR < {WE} AND p.pers_dob + INTERVAL 26 YEAR >= {WS}
  AND EXISTS (SELECT 1 FROM care_leavers c WHERE c.clea_person_id = p.pers_person_id
              AND c.clea_care_leaver_latest_contact >= {WS} AND c.clea_care_leaver_latest_contact < {WE})
  AND EXISTS (SELECT 1 FROM cin_episodes e WHERE e.cine_person_id = p.pers_person_id
              AND e.cine_referral_date <= {WE} AND e.cine_close_date IS NULL)
"""
    q["referral_with_cin_plan_people"] = f"""
SELECT DISTINCT e.cine_person_id AS person_id FROM cin_episodes e
WHERE e.cine_person_id IS NOT NULL AND e.cine_referral_date <= {WE}
  AND (e.cine_close_date IS NULL OR e.cine_close_date >= {WS})
  AND EXISTS (SELECT 1 FROM cin_plans p WHERE p.cinp_referral_id = e.cine_referral_id
              AND p.cinp_cin_plan_start_date <= {WE}
              AND (p.cinp_cin_plan_end_date IS NULL OR p.cinp_cin_plan_end_date >= {WS}))
"""
    q["spec_cohort"] = f"""
WITH g AS (
  SELECT person_id, 'a' AS g FROM ({q["active_referral_people"]})
  UNION ALL SELECT person_id, 'w' FROM ({q["awaiting_assessment_people"]})
  UNION ALL SELECT person_id, 'c' FROM ({q["cin_plan_people"]})
  UNION ALL SELECT person_id, 'l' FROM ({q["looked_after_people"]})
  UNION ALL SELECT person_id, 'k' FROM ({q["care_leaver_people"]})
)
SELECT g.person_id,
       bool_or(g = 'a') AS active_referral, bool_or(g = 'w') AS awaiting_assessment,
       bool_or(g = 'c') AS cin_plan, bool_or(g = 'l') AS looked_after, bool_or(g = 'k') AS care_leaver
FROM g WHERE g.person_id IN ({q["age_eligible_people"]})
GROUP BY g.person_id
"""
    return q


_DEFAULT_SQL = cohort_sql()
REFERRALS_IN_WINDOW_SQL = _DEFAULT_SQL["referrals_in_window"]
ASSESSMENTS_IN_WINDOW_SQL = _DEFAULT_SQL["assessments_in_window"]
AGE_ELIGIBLE_PEOPLE_SQL = _DEFAULT_SQL["age_eligible_people"]
ACTIVE_REFERRAL_PEOPLE_SQL = _DEFAULT_SQL["active_referral_people"]
CIN_PLAN_PEOPLE_SQL = _DEFAULT_SQL["cin_plan_people"]
AWAITING_ASSESSMENT_PEOPLE_SQL = _DEFAULT_SQL["awaiting_assessment_people"]
LOOKED_AFTER_PEOPLE_SQL = _DEFAULT_SQL["looked_after_people"]
CARE_LEAVER_PEOPLE_SQL = _DEFAULT_SQL["care_leaver_people"]
REFERRAL_WITH_CIN_PLAN_PEOPLE_SQL = _DEFAULT_SQL["referral_with_cin_plan_people"]
SPEC_COHORT_SQL = _DEFAULT_SQL["spec_cohort"]

COHORT_SUMMARY_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE active_referral) AS active_referral,
       count(*) FILTER (WHERE awaiting_assessment) AS awaiting_assessment,
       count(*) FILTER (WHERE cin_plan) AS cin_plan,
       count(*) FILTER (WHERE looked_after) AS looked_after,
       count(*) FILTER (WHERE care_leaver) AS care_leaver
FROM ({SPEC_COHORT_SQL})
"""

COHORT_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH a AS (SELECT person_id FROM ({cohort_sql("2026-09-29")["spec_cohort"]})),
     b AS (SELECT person_id FROM ({SPEC_COHORT_SQL}))
SELECT person_id, 'joined' AS change FROM b WHERE person_id NOT IN (SELECT person_id FROM a)
UNION ALL
SELECT person_id, 'left' AS change FROM a WHERE person_id NOT IN (SELECT person_id FROM b)
"""

ANY_EVIDENCE_PEOPLE_SQL = """
SELECT DISTINCT pers_person_id AS person_id FROM person WHERE pers_person_id IN (
  SELECT cine_person_id FROM cin_episodes UNION ALL SELECT cinp_person_id FROM cin_plans
  UNION ALL SELECT clae_person_id FROM cla_episodes UNION ALL SELECT clea_person_id FROM care_leavers
  UNION ALL SELECT csdq_person_id FROM sdq_scores)
"""

COHORT_RECONCILIATION_SQL = f"""
WITH a AS (SELECT DISTINCT person_id FROM ({SPEC_COHORT_SQL})),
     b AS (SELECT DISTINCT person_id FROM ({ANY_EVIDENCE_PEOPLE_SQL}))
SELECT (SELECT count(*) FROM a) AS size_a, (SELECT count(*) FROM b) AS size_b,
       (SELECT count(*) FROM a WHERE person_id IN (SELECT person_id FROM b)) AS in_both,
       (SELECT count(*) FROM a WHERE person_id NOT IN (SELECT person_id FROM b)) AS only_a,
       (SELECT count(*) FROM b WHERE person_id NOT IN (SELECT person_id FROM a)) AS only_b
"""

DISABLED_PEOPLE_SQL = """
SELECT DISTINCT disa_person_id AS person_id FROM disability
WHERE disa_person_id IS NOT NULL AND disa_disability_code IS NOT NULL AND trim(disa_disability_code, ' ') <> ''
"""

RECENTLY_ACTIVE_PEOPLE_SQL = """
SELECT DISTINCT cine_person_id AS person_id FROM cin_episodes
WHERE cine_person_id IS NOT NULL AND (cine_referral_date >= TIMESTAMP '2020-09-30 00:00:00'
  OR cine_close_date >= TIMESTAMP '2020-09-30 00:00:00' OR cine_close_date IS NULL)
"""

SDQ_WITHOUT_SENTINELS_SQL = """
SELECT csdq_person_id, csdq_sdq_score, csdq_sdq_completed_date FROM sdq_scores
WHERE csdq_person_id IS NOT NULL AND csdq_person_id <> '-1'
  AND csdq_sdq_completed_date IS NOT NULL AND csdq_sdq_completed_date > TIMESTAMP '1900-01-01 00:00:00'
"""

ACTIVITY_SPAN_SQL = """
WITH a AS (
  SELECT cine_person_id AS person_id, cine_referral_date AS t FROM cin_episodes
  UNION ALL SELECT clea_person_id, clea_care_leaver_latest_contact FROM care_leavers)
SELECT person_id, min(t) AS first_activity, max(t) AS last_activity, count(*) AS activities
FROM a WHERE person_id IS NOT NULL AND t > TIMESTAMP '1900-01-01 00:00:00' GROUP BY person_id
"""


# ---------------------------------------------------------- provenance cohort
def provenance_frame(sources: dict[str, DataFrame], exclude_keys=("-1",)) -> DataFrame:
    """One row per person across tagged sources.

    Each source frame has ``person_id`` and optionally ``activity_at`` and
    ``legacy_id``.  The result has a ``has_<source>`` flag per source, the first
    and last activity, and the greatest legacy id.  Placeholder keys are
    excluded.  All sources are unioned and collapsed in one aggregation, which
    combines map-side, so a person with most of the rows costs one row per task.
    """
    names = list(sources)
    parts = None
    for name, df in sources.items():
        cols = df.columns
        part = df.select(
            F.col("person_id").cast("string").alias("person_id"),
            (F.col("activity_at") if "activity_at" in cols else F.lit(None).cast("timestamp_ntz")).alias("activity_at"),
            (F.col("legacy_id").cast("string") if "legacy_id" in cols else F.lit(None).cast("string")).alias("legacy_id"),
            *[F.lit(n == name).alias(f"has_{n}") for n in names],
        )
        parts = part if parts is None else parts.unionByName(part)
    parts = parts.filter(F.col("person_id").isNotNull() & ~F.col("person_id").isin(*exclude_keys))
    return parts.groupBy("person_id").agg(
        *[F.bool_or(F.col(f"has_{n}")).alias(f"has_{n}") for n in names],
        F.min("activity_at").alias("first_activity"), F.max("activity_at").alias("last_activity"),
        F.max("legacy_id").alias("legacy_id"),
    )


# Reference SQL (DuckDB).
OPTIONAL_GROUP_COHORT_SQL = f"""
WITH base AS ({SPEC_COHORT_SQL}), eligible AS ({AGE_ELIGIBLE_PEOPLE_SQL}), disabled AS ({DISABLED_PEOPLE_SQL}),
plan AS (SELECT DISTINCT cppl_person_id AS person_id FROM cp_plans
         WHERE cppl_cp_plan_start_date <= TIMESTAMP '2026-10-01'
           AND (cppl_cp_plan_end_date IS NULL OR cppl_cp_plan_end_date >= TIMESTAMP '2024-04-01')),
found AS (
  SELECT person_id, person_id IN (SELECT person_id FROM base) AS by_default,
    person_id IN (SELECT person_id FROM plan WHERE person_id IS NOT NULL) AS cp_plan,
    person_id IN (SELECT person_id FROM disabled) AS disabled
  FROM eligible)
SELECT * FROM found WHERE by_default OR cp_plan OR disabled
"""
