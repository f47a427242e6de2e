"""Documents of people whose records changed; everyone else keeps the stored one.

Every source row has a digest of its values and of where its dates lie against
the window's bounds.  A person's digest is the sum over the rows that may enter
the document, so the order of rows does not matter and repeated rows count.  A
document is built again only if that sum differs from the one it was built from.
From one night to the next the window moves by a day, which touches few dates;
when its start moves to the next April, many documents are rebuilt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from carefeed.functions.window import DEFAULT_RUN_DATE, ReportingWindow, as_date, reporting_window, ts_lit
from carefeed.operators.joins import link_by_either
from carefeed.plans.blocks import DOCUMENT_TABLES
from carefeed.plans.cohort import spec_cohort_frame
from carefeed.plans.documents import build_documents
from carefeed.sources.state import BucketedTable
from carefeed.sources.tables import load_sources

#: To be changed whenever the same records give another document text, so that all documents are built again.
DOCUMENT_FORM = "1"

_SUM = DecimalType(38, 0)
STORED_SCHEMA = StructType([StructField("person_id", StringType()), StructField("digest", _SUM),
                            StructField("legacy_id", StringType()), StructField("json_payload", StringType()),
                            StructField("current_hash", StringType())])

#: Tables whose rows belong to a person, by the column that names the person.
_OF_PERSON = {"person": "pers_person_id", "address": "addr_person_id", "disability": "disa_person_id",
              "sdq_scores": "csdq_person_id", "care_leavers": "clea_person_id", "immigration_status": "immi_person_id",
              "linked_identifiers": "link_person_id"}
#: Tables whose rows belong to a referral and have no rows below them.
_OF_REFERRAL = {"cin_plans": "cinp_referral_id", "cp_plans": "cppl_referral_id"}


def row_digest(df: DataFrame, name: str, w: ReportingWindow) -> Column:
    """A number for one row of table ``name``: its values and where its dates lie in the window."""
    bounds = [w.ws, w.we, *map(ts_lit, w.census_dates)]
    dates = [c for c, kind in df.dtypes if kind in ("date", "timestamp", "timestamp_ntz")]
    places = [(F.col(c) >= b).cast("int") + (F.col(c) > b).cast("int") for c in dates for b in bounds]
    values = F.to_json(F.struct(*df.columns, F.array(*places).alias("_places")))
    return F.xxhash64(F.lit(DOCUMENT_FORM), F.lit(name), values).cast(_SUM)


def _owned(df: DataFrame, key: str, digest: Column) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias("_owner"), digest.alias("_digest"))


def _total(rows: DataFrame, total: str) -> DataFrame:
    return rows.groupBy("_owner").agg(F.sum("_digest").cast(_SUM).alias(total))


def _with_rows_below(parent: DataFrame, key: str, below: DataFrame) -> DataFrame:
    """``parent`` and in ``_below`` the sum of the digests in ``below`` that its ``key`` owns."""
    return parent.join(_total(below, "_below"), F.col(key) == F.col("_owner"), "left").drop("_owner")


def source_digests(t: dict[str, DataFrame], people: DataFrame, w: ReportingWindow) -> DataFrame:
    """``person_id, digest`` for each of ``people`` with a source row.

    Only keys and digests are shuffled, and each sum is formed before it is.
    """
    def rows(name: str, key: str) -> DataFrame:
        return _owned(t[name], key, row_digest(t[name], name, w))

    def rows_with(name: str, key: str, own_key: str, below: DataFrame) -> DataFrame:
        both = _with_rows_below(t[name], own_key, below)
        return _owned(both, key, row_digest(both, name, w))

    of_referral = [rows(name, key) for name, key in _OF_REFERRAL.items()] + [
        rows_with("cin_assessments", "cina_referral_id", "cina_assessment_id",
                  rows("assessment_factors", "cinf_assessment_id")),
        rows_with("s47_enquiry", "s47e_referral_id", "s47e_s47_enquiry_id",
                  rows("initial_cp_conference", "icpc_s47_enquiry_id")),
        rows_with("cla_episodes", "clae_referral_id", "clae_cla_id", rows("cla_placement", "clap_cla_id")),
        rows_with("involvements", "invo_referral_id", "invo_professional_id",
                  rows("professionals", "prof_professional_id")),
    ]
    permanence = t["permanence"].select("perm_person_id", "perm_cla_id",
                                        row_digest(t["permanence"], "permanence", w).alias("_digest"))
    adoptions = link_by_either(permanence, "perm_person_id", "perm_cla_id", t["cla_episodes"], "clae_cla_id",
                               "clae_person_id", "_owner").select("_owner", "_digest")
    of_person = [rows(name, key) for name, key in _OF_PERSON.items()] + [
        adoptions, rows_with("cin_episodes", "cine_person_id", "cine_referral_id", _union(of_referral))]
    return _total(_union(of_person), "digest").withColumnRenamed("_owner", "person_id") \
        .join(people.select("person_id"), "person_id", "left_semi")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def document_store(spark: SparkSession, root: str, buckets: int = 256) -> BucketedTable:
    """Where the documents of earlier runs are kept, with the digests that they were built from."""
    return BucketedTable(spark, f"{root.rstrip('/')}/documents", STORED_SCHEMA, buckets=buckets)


def changed_documents(t: dict[str, DataFrame], w: ReportingWindow, store: BucketedTable) -> DataFrame:
    """The cohort's documents, as :func:`carefeed.plans.documents.cohort_documents` gives them.

    Only people whose digest differs from the stored one are built, and only
    the buckets that hold them are written.  People who left the cohort keep
    their stored document, which counts again if they return unchanged.
    """
    people = spec_cohort_frame(t, w).select("person_id").checkpoint()
    digests = source_digests(t, people, w).checkpoint()

    def stale(stored: DataFrame) -> DataFrame:
        return digests.join(stored.select("person_id", "digest"), ["person_id", "digest"], "left_anti")

    def rebuild(stored: DataFrame, within) -> DataFrame:
        due = stale(stored).transform(within).checkpoint()
        built = build_documents(t, due, w).join(due, "person_id")
        return stored.join(due.select("person_id"), "person_id", "left_anti").unionByName(built)

    version = store.update_some(stale, rebuild)
    return store.read(version).join(people, "person_id", "left_semi").drop("digest")


def people_to_rebuild(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, last_run=None) -> DataFrame:
    """``person_id, reason``: whose documents a run must build because the window moved since the last run.

    The reason is ``joined`` for people who were not in the cohort then, else
    ``changed``.  ``last_run`` is the day before by default.  This tells how
    much work a night has, and which nights (the first of April) have most.
    """
    t = load_sources(spark, base_dir, DOCUMENT_TABLES)
    last = reporting_window(last_run or as_date(run_date) - dt.timedelta(days=1))
    now = reporting_window(run_date)
    then, today = [source_digests(t, spec_cohort_frame(t, w).select("person_id"), w) for w in (last, now)]
    then = then.withColumnRenamed("digest", "_last")
    return today.join(then, "person_id", "left").where(~F.col("digest").eqNullSafe(F.col("_last"))) \
        .select("person_id", F.when(F.col("_last").isNull(), "joined").otherwise("changed").alias("reason"))
