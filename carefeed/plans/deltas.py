"""Deltas: partial documents and deletion markers for changed state rows.

Each row's diff depends only on its own two documents, so every step here is
a projection over the state table: no shuffle, parallel across partitions.
Rows are narrowed with native predicates (state, NULLs, text equality) before
any document is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import docudf as U
from carefeed.sources.tables import read_table

DOC_SCHEMA_FOR_PROFILE = (
    "struct<health_and_wellbeing:struct<sdq_assessments:array<string>>,"
    "social_care_episodes:array<struct<section_47_assessments:array<struct<icpc_date:string>>,"
    "adoption:map<string,string>>>>"
)


def _state(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "api_data_staging")


def considered_for_delta(state: DataFrame) -> DataFrame:
    """Rows a delta run looks at: both payloads present and a state other than unchanged."""
    return state.filter(F.col("json_payload").isNotNull() & F.col("previous_json_payload").isNotNull()
                        & F.col("row_state").isNotNull() & (F.lower("row_state") != "unchanged"))


def prepare_deltas_frame(state: DataFrame) -> DataFrame:
    """(id, outcome, partial) per considered row; identical texts never reach the parser."""
    rows = considered_for_delta(state)
    same_text = F.col("json_payload") == F.col("previous_json_payload")
    # A Python UDF sees every row of its input, so identical pairs are split
    # off natively and never reach the parser.
    identical = rows.filter(same_text).select(
        "id", F.lit("identical").alias("outcome"), F.lit(None).cast("string").alias("partial"))
    found = rows.filter(~same_text).select("id", U.delta("json_payload", "previous_json_payload", "row_state").alias("d"))
    changed = found.select("id", "d.outcome", "d.partial")
    return identical.unionByName(changed)


def prepare_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and partial document (or tombstone) per changed state row."""
    return prepare_deltas_frame(_state(spark, base_dir))


def apply_partials(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """Write each prepared partial into ``partial_json_payload``; other rows keep theirs."""
    d = deltas.filter(F.col("partial").isNotNull()).select(F.col("id").alias("_did"), "partial")
    j = state.join(d, state["id"] == d["_did"], "left")
    return j.withColumn("partial_json_payload", F.coalesce("partial", "partial_json_payload")) \
        .drop("_did", "partial")


def delta_stats_frame(deltas: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return deltas.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(o == "identical").cast("bigint").alias("identical"),
        F.count_if(o == "tombstone").cast("bigint").alias("tombstones"),
        F.count_if(o == "delta").cast("bigint").alias("deltas"),
        F.count_if(o == "error").cast("bigint").alias("errors"),
    )


def delta_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of a delta preparation run by outcome."""
    return delta_stats_frame(prepare_deltas(spark, base_dir))


def tombstones_frame(state: DataFrame) -> DataFrame:
    deleted = state.filter(F.lower(F.trim("row_state")) == "deleted")
    return deleted.select("id", "person_id", U.tombstone("previous_json_payload").alias("tombstone"))


def tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletion markers for soft-deleted rows, from their previous ids."""
    return tombstones_frame(_state(spark, base_dir))


def seed_partials_frame(state: DataFrame) -> DataFrame:
    pending = F.lower(F.trim("submission_status")) == "pending"
    blank = F.col("partial_json_payload").isNull() | (F.regexp_replace("partial_json_payload", r"\s", "") == "")
    return state.withColumn("partial_json_payload",
                            F.when(pending & blank, F.col("json_payload")).otherwise(F.col("partial_json_payload")))


def seed_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending rows with no usable partial get the full document."""
    return seed_partials_frame(_state(spark, base_dir)).select("id", "partial_json_payload")


def object_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored pair, the keys new or changed since the previous version (arrays whole)."""
    s = _state(spark, base_dir).filter(F.col("json_payload").isNotNull() & F.col("previous_json_payload").isNotNull())
    return s.select("id", U.object_diff("json_payload", "previous_json_payload").alias("diff")) \
        .filter(F.col("diff").isNotNull())


def keyed_array_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored pair, the episode array reduced to new items and changed parts of matched ones."""
    s = _state(spark, base_dir).filter(F.col("json_payload").isNotNull() & F.col("previous_json_payload").isNotNull()
                                       & (F.col("json_payload") != F.col("previous_json_payload")))
    return s.select("id", U.episodes_diff("json_payload", "previous_json_payload").alias("episodes")) \
        .filter(F.col("episodes").isNotNull())


def purge_removed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items present in the previous document but gone from the current one, as id plus purge."""
    s = _state(spark, base_dir).filter(F.col("json_payload").isNotNull() & F.col("previous_json_payload").isNotNull())
    r = s.select("id", F.explode(U.removed_items("json_payload", "previous_json_payload")).alias("r"))
    return r.select("id", "r.array_name", "r.episode_id", "r.item_key", "r.item_id")


def section_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored document: wellbeing and enquiry counts, any conference, adoption in the first episode.

    The document is read by structure with a typed ``from_json`` that declares
    only the fields counted; higher-order functions walk the arrays natively.
    """
    s = _state(spark, base_dir).filter(U.is_json_object("json_payload"))
    d = F.from_json("json_payload", DOC_SCHEMA_FOR_PROFILE)
    eps = d["social_care_episodes"]
    s47 = F.flatten(F.transform(F.coalesce(eps, F.array()), lambda e: F.coalesce(
        e["section_47_assessments"], F.array().cast("array<struct<icpc_date:string>>"))))
    first = F.get(eps, 0)
    return s.select(
        "id",
        F.coalesce(F.array_size(d["health_and_wellbeing"]["sdq_assessments"]), F.lit(0)).cast("int").alias("sdq_count"),
        F.size(s47).cast("int").alias("s47_count"),
        F.exists(s47, lambda x: x["icpc_date"].isNotNull()).alias("has_conference"),
        F.coalesce(first["adoption"].isNotNull(), F.lit(False)).alias("first_episode_adoption"),
    )


# Reference SQL (DuckDB).
SEED_PARTIALS_SQL = """
SELECT id, CASE WHEN lower(trim(submission_status)) = 'pending'
                 AND (partial_json_payload IS NULL OR regexp_full_match(partial_json_payload, '\\s*'))
                THEN json_payload ELSE partial_json_payload END AS partial_json_payload
FROM api_data_staging
"""


def unsent_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-deleted rows whose deletion a delta run would never send.

    A deleted row is skipped when its status is not pending or error, or when
    its two payloads are identical text (checked before the tombstone branch),
    so the receiving service keeps the person.  Re-queue these with the merge
    option ``requeue_deletes`` or by resetting their status.
    """
    s = _state(spark, base_dir).filter(F.lower(F.trim("row_state")) == "deleted")
    status = F.lower(F.trim("submission_status"))
    not_queued = F.coalesce(~status.isin("pending", "error"), F.lit(True))
    identical = F.coalesce(F.col("json_payload") == F.col("previous_json_payload"), F.lit(False))
    reason = F.when(not_queued, F.lit("not_queued")).when(identical, F.lit("identical_payloads"))
    return s.select("id", "person_id", "submission_status", reason.alias("reason")).filter(F.col("reason").isNotNull())

TOMBSTONES_SQL = """
WITH d AS (
  SELECT id, person_id, previous_json_payload AS p,
         CASE WHEN coalesce(json_valid(previous_json_payload), false)
              THEN json_type(previous_json_payload) = 'OBJECT' ELSE false END AS ok
  FROM api_data_staging WHERE lower(trim(row_state)) = 'deleted')
SELECT id, person_id,
  json_object('la_child_id', CASE WHEN ok THEN json_extract(p, '$.la_child_id') END,
              'mis_child_id', CASE WHEN ok THEN json_extract(p, '$.mis_child_id') END,
              'purge', true)::VARCHAR AS tombstone
FROM d
"""


DELTA_STATS_SQL = """
WITH r AS (
  SELECT json_payload AS c, previous_json_payload AS p, row_state FROM api_data_staging
  WHERE json_payload IS NOT NULL AND previous_json_payload IS NOT NULL AND row_state IS NOT NULL
    AND lower(row_state) <> 'unchanged'),
o AS (
  SELECT CASE WHEN c = p THEN 'identical'
              WHEN NOT (CASE WHEN coalesce(json_valid(c), false) THEN json_type(c) = 'OBJECT' ELSE false END)
                OR NOT (CASE WHEN coalesce(json_valid(p), false) THEN json_type(p) = 'OBJECT' ELSE false END)
              THEN 'error'
              WHEN lower(row_state) = 'deleted' THEN 'tombstone' ELSE 'delta' END AS outcome
  FROM r)
SELECT count(*) AS checked, count(*) FILTER (WHERE outcome = 'identical') AS identical,
       count(*) FILTER (WHERE outcome = 'tombstone') AS tombstones,
       count(*) FILTER (WHERE outcome = 'delta') AS deltas, count(*) FILTER (WHERE outcome = 'error') AS errors
FROM o
"""


SECTION_PROFILE_SQL = """
WITH d AS (
  SELECT id, json_payload::JSON AS j FROM api_data_staging
  WHERE CASE WHEN coalesce(json_valid(json_payload), false) THEN json_type(json_payload) = 'OBJECT' ELSE false END),
s AS (
  SELECT id, j,
    json_extract(j, '$.social_care_episodes[*].section_47_assessments[*]') AS s47
  FROM d)
SELECT id,
  CAST(coalesce(CASE WHEN json_type(j, '$.health_and_wellbeing.sdq_assessments') = 'ARRAY'
                     THEN json_array_length(j, '$.health_and_wellbeing.sdq_assessments') END, 0) AS INT) AS sdq_count,
  CAST(coalesce(len(s47), 0) AS INT) AS s47_count,
  coalesce(len(list_filter(s47, lambda x: json_type(x, '$.icpc_date') IS NOT NULL
                                          AND json_type(x, '$.icpc_date') <> 'NULL')) > 0, false) AS has_conference,
  coalesce(json_type(j, '$.social_care_episodes[0].adoption') IS NOT NULL
           AND json_type(j, '$.social_care_episodes[0].adoption') <> 'NULL', false) AS first_episode_adoption
FROM s
"""


UNSENT_DELETIONS_SQL = """
SELECT id, person_id, submission_status,
  CASE WHEN submission_status IS NULL OR lower(trim(submission_status)) NOT IN ('pending', 'error') THEN 'not_queued'
       ELSE 'identical_payloads' END AS reason
FROM api_data_staging
WHERE lower(trim(row_state)) = 'deleted'
  AND (submission_status IS NULL OR lower(trim(submission_status)) NOT IN ('pending', 'error')
       OR coalesce(json_payload = previous_json_payload, false))
"""
