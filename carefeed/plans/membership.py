"""Cohort membership over many run dates at once.

The reporting window starts on the same day for all run dates of a fiscal year
and ends the day after the run date.  Within such a year a piece of evidence thus
counts from some run date on, and until the year's last: membership begins once
and does not end.  So each person's first run date per fiscal year says all, and
one pass over each table finds it for any number of run dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions.window import DEFAULT_RUN_DATE, as_date, reporting_window, ts_lit
from carefeed.plans.cohort import COHORT_TABLES, years
from carefeed.sources.tables import load_sources

#: First and last run date, and the start of their common window.
Span = tuple[dt.date, dt.date, dt.date]


def spans_of_equal_start(first: dt.date, last: dt.date) -> list[Span]:
    """The run dates from ``first`` to ``last``, cut where the reporting window's start moves."""
    spans: list[Span] = []
    while first <= last:
        start = reporting_window(first).start
        end = first
        while end < last and reporting_window(end + dt.timedelta(days=1)).start == start:
            end += dt.timedelta(days=1)
        spans.append((first, end, start))
        first = end + dt.timedelta(days=1)
    return spans


def _counts_from(moment: Column) -> Column:
    """The first run date whose window, which ends at the next midnight, reaches ``moment``."""
    day = moment.cast("date")
    return F.when(moment == day.cast("timestamp_ntz"), F.date_sub(day, 1)).otherwise(day)


def _evidence(t: dict[str, DataFrame]) -> DataFrame:
    """``person_id, kind, since, until``: what may put a person into the cohort, from run date ``since`` on.

    ``interval`` counts alone, ``contact`` and ``open`` (a referral) only together, for care leavers.
    """
    episodes, assessments, placements = t["cin_episodes"], t["cin_assessments"], t["cla_placement"]
    always = F.lit("0001-01-01").cast("date")

    def part(kind: str, since: Column, until: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), since.alias("since"), until.alias("until"))

    no_end = F.lit(None).cast("timestamp_ntz")
    begun, closed = F.col("cine_referral_date"), F.col("cine_close_date")
    started = assessments.where("cina_assessment_start_date IS NOT NULL").select(F.col("cina_referral_id").alias("_rid")).distinct() \
        .withColumn("assessed", F.lit(True))
    referral = episodes.join(started, episodes["cine_referral_id"] == started["_rid"], "left").select(
        F.col("cine_person_id").alias("person_id"), F.explode(F.array(
            part("interval", _counts_from(begun), closed),
            F.when(closed.isNull() & F.col("assessed").isNull(), part("interval", always, no_end)),
            F.when(closed.isNull(), part("open", _counts_from(begun), no_end)))).alias("e"))
    plan = t["cin_plans"].select(F.col("cinp_person_id").alias("person_id"), part(
        "interval", _counts_from(F.col("cinp_cin_plan_start_date")), F.col("cinp_cin_plan_end_date")).alias("e"))
    contact_at = F.col("clea_care_leaver_latest_contact")
    contact = t["care_leavers"].select(F.col("clea_person_id").alias("person_id"),
                                       part("contact", contact_at.cast("date"), contact_at).alias("e"))
    care = t["cla_episodes"].where("clae_person_id IS NOT NULL")
    by_referral = care.join(episodes, care["clae_referral_id"] == episodes["cine_referral_id"]).select(
        F.col("clae_person_id").alias("person_id"), part("interval", _counts_from(begun), closed).alias("e"))
    by_placement = care.join(placements, care["clae_cla_id"] == placements["clap_cla_id"]).select(
        F.col("clae_person_id").alias("person_id"), part("interval", _counts_from(F.col("clap_cla_placement_start_date")),
                                                         F.col("clap_cla_placement_end_date")).alias("e"))
    rows = referral
    for more in (plan, contact, by_referral, by_placement):
        rows = rows.unionByName(more)
    return rows.select("person_id", "e.*").where("person_id IS NOT NULL AND since IS NOT NULL")


def membership(t: dict[str, DataFrame], spans: Sequence[Span]) -> DataFrame:
    """``person_id`` and, per span, the first run date in it on which the person is in the cohort (null: none).

    The dates are an array in the order of ``spans``; people who are never in the cohort are left out.
    """
    def first(kind: str, start: dt.date) -> Column:
        counts = (F.col("kind") == kind) & (F.col("until").isNull() | (F.col("until") >= ts_lit(start)))
        return F.min(F.when(counts, F.col("since")))

    found = _evidence(t).groupBy("person_id").agg(*[
        first(kind, start).alias(f"{kind}{i}") for i, (_, _, start) in enumerate(spans) for kind in ("interval", "contact", "open")])
    people = t["person"].select(F.col("pers_person_id").alias("person_id"), F.col("pers_dob").alias("dob"),
                                F.col("pers_expected_dob").alias("due"))

    def joined(i: int, begin: dt.date, end: dt.date, start: dt.date) -> Column:
        ws, dob, due = ts_lit(start), F.col("dob"), F.col("due")
        eligible = F.when(dob + years(26) > ws, _counts_from(dob)).when(dob.isNull() & (due >= ws), _counts_from(due))
        leaver = [(dob + years(16)).cast("date"), F.col(f"contact{i}"), F.col(f"open{i}")]
        is_leaver = (dob + years(26) >= ws) & leaver[1].isNotNull() & leaver[2].isNotNull()
        evidence = F.least(F.col(f"interval{i}"), F.when(is_leaver, F.greatest(*leaver)))
        since = F.greatest(eligible, evidence, F.lit(begin))
        return F.when(eligible.isNotNull() & evidence.isNotNull() & (since <= F.lit(end)), since)

    dates = F.array(*[joined(i, *span) for i, span in enumerate(spans)])
    return people.join(found, "person_id").select("person_id", dates.alias("joined")) \
        .where(F.exists("joined", lambda d: d.isNotNull()))


def changes_between(t: dict[str, DataFrame], earlier, later) -> DataFrame:
    """``person_id, change``: who joined or left the cohort from one run date to another."""
    days = [as_date(earlier), as_date(later)]
    before, after = (F.get("joined", F.lit(i)) for i in range(2))
    return membership(t, [(day, day, reporting_window(day).start) for day in days]) \
        .where(before.isNull() | after.isNull()) \
        .select("person_id", F.when(before.isNull(), F.lit("joined")).otherwise(F.lit("left")).alias("change"))


def cohort_membership_spells(spark: SparkSession, base_dir: str, first="2025-10-01", last=DEFAULT_RUN_DATE) -> DataFrame:
    """Each person's unbroken series of run dates, from ``first`` to ``last``, on which they are in the cohort."""
    spans = spans_of_equal_start(as_date(first), as_date(last))
    joined = [F.get("joined", F.lit(i)) for i in range(len(spans))]
    # Someone in the cohort on a span's last day goes on into the next one if they are in it from its first.
    goes_on = [F.lit(False), *[a.isNotNull() & F.coalesce(b == F.lit(span[0]), F.lit(False))
                               for a, b, span in zip(joined, joined[1:], spans[1:])], F.lit(False)]
    starts = F.array_compact(F.array(*[F.when(~on, day) for day, on in zip(joined, goes_on)]))
    ends = F.array_compact(F.array(*[F.when(day.isNotNull() & ~on, F.lit(span[1])) for day, on, span in zip(joined, goes_on[1:], spans)]))
    spells = F.arrays_zip(starts.alias("from_date"), ends.alias("to_date"))
    return membership(load_sources(spark, base_dir, COHORT_TABLES), spans) \
        .select("person_id", F.inline(spells).alias("from_date", "to_date"))


# Reference SQL (DuckDB): the cohort of each of the default run dates, then unbroken series of dates.
COHORT_MEMBERSHIP_SPELLS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS run, d + INTERVAL 1 DAY AS we,
         make_date(CAST(year(d) - 2 - CASE WHEN month(d) < 4 THEN 1 ELSE 0 END AS INT), 4, 1)::TIMESTAMP AS ws
  FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-09-30', INTERVAL 1 DAY) AS g(d)),
spans AS (
  SELECT cine_person_id AS person_id, cine_referral_date AS s, cine_close_date AS e FROM cin_episodes
  UNION ALL SELECT cinp_person_id, cinp_cin_plan_start_date, cinp_cin_plan_end_date FROM cin_plans
  UNION ALL SELECT c.clae_person_id, r.cine_referral_date, r.cine_close_date
            FROM cla_episodes c JOIN cin_episodes r ON r.cine_referral_id = c.clae_referral_id
  UNION ALL SELECT c.clae_person_id, p.clap_cla_placement_start_date, p.clap_cla_placement_end_date
            FROM cla_episodes c JOIN cla_placement p ON p.clap_cla_id = c.clae_cla_id),
found AS (
  SELECT run, person_id FROM days JOIN spans ON s <= we AND (e IS NULL OR e >= ws)
  UNION
  SELECT run, cine_person_id FROM days, cin_episodes r
  WHERE cine_close_date IS NULL AND NOT EXISTS (
    SELECT 1 FROM cin_assessments a WHERE a.cina_referral_id = r.cine_referral_id AND a.cina_assessment_start_date IS NOT NULL)
  UNION
  SELECT run, pers_person_id FROM days, person p
    JOIN care_leavers c ON c.clea_person_id = p.pers_person_id
    JOIN cin_episodes r ON r.cine_person_id = p.pers_person_id AND r.cine_close_date IS NULL
  WHERE pers_dob + INTERVAL 16 YEAR < we AND pers_dob + INTERVAL 26 YEAR >= ws
    AND clea_care_leaver_latest_contact >= ws AND clea_care_leaver_latest_contact < we AND cine_referral_date <= we),
members AS (
  SELECT DISTINCT f.run, f.person_id FROM found f JOIN days d ON d.run = f.run JOIN person p ON p.pers_person_id = f.person_id
  WHERE (pers_dob <= we AND pers_dob + INTERVAL 26 YEAR > ws) OR (pers_dob IS NULL AND pers_expected_dob BETWEEN ws AND we)),
series AS (
  SELECT *, run - CAST(row_number() OVER (PARTITION BY person_id ORDER BY run) AS INT) AS island FROM members)
SELECT person_id, min(run) AS from_date, max(run) AS to_date FROM series GROUP BY person_id, island
"""
