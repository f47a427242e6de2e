"""State-table jobs: merge, version log, re-queues, baselines, backups and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import clean as X
from carefeed.functions.window import DEFAULT_RUN_DATE, as_date, as_datetime
from carefeed.operators import statemachine as SM
from carefeed.operators.sampling import sample_keys as sample_keys_op
from carefeed.operators.sampling import sample_per_group, top_k
from carefeed.sources.tables import read_table


def id_snapshot(person: DataFrame) -> DataFrame:
    """A snapshot of identifiers only: ``{la_child_id, mis_child_id}`` per person, the second only where known.

    Its hash covers ``person_id|legacy_id`` so it changes exactly when an
    identifier does.
    """
    legacy = X.clean_code("pers_legacy_id")
    return person.select(
        F.col("pers_person_id").alias("person_id"), legacy.alias("legacy_id"),
        F.to_json(F.struct(F.col("pers_person_id").alias("la_child_id"), legacy.alias("mis_child_id"))).alias("json_payload"),
        F.sha2(F.concat(F.col("pers_person_id"), F.lit("|"), F.coalesce(legacy, F.lit(""))), 256).alias("current_hash"),
    )


def merge_state(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Merge an identifier snapshot of ``person`` into the staged state."""
    state = read_table(spark, base_dir, "api_data_staging")
    snap = id_snapshot(read_table(spark, base_dir, "person"))
    return SM.merge_snapshot(state, snap, as_datetime(now))


def append_versions(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Rows to append to the version log for new or changed people."""
    state = read_table(spark, base_dir, "api_data_staging")
    log = state.select("person_id", "current_hash", F.col("last_updated").alias("version_at"), "id")
    snap = id_snapshot(read_table(spark, base_dir, "person"))
    return SM.versions_to_append(log, snap, as_datetime(now))


def reflag_changed(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Re-queue rows whose current and previous hashes differ."""
    s = SM.reflag(read_table(spark, base_dir, "api_data_staging"), as_datetime(now))
    return s.select("id", "row_state", "submission_status", "api_response", "last_updated")


def requeue_failed(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Reset failed rows to new and pending for a full resend."""
    s = read_table(spark, base_dir, "api_data_staging")
    s = SM.requeue(s, X.lower_trim("submission_status") == "error", as_datetime(now))
    return s.select("id", "row_state", "submission_status", "api_response", "last_updated")


def state_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy current payloads and hashes into the previous columns."""
    s = SM.baseline(read_table(spark, base_dir, "api_data_staging"))
    return s.select("id", "previous_json_payload", "json_payload", "previous_hash", "current_hash")


def allowlisted_state(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Restrict the feed to people with a care episode; others are soft-deleted."""
    s = read_table(spark, base_dir, "api_data_staging")
    allow = read_table(spark, base_dir, "cla_episodes")
    out = SM.mark_deleted_outside(s, allow, "clae_person_id", as_datetime(now))
    return out.select("id", "person_id", "row_state", "submission_status", "last_updated")


def state_snapshot_backup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state table exactly as stored: the content a backup version receives."""
    return read_table(spark, base_dir, "api_data_staging", optional=True)


def delivery_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts by normalised delivery status and row state."""
    s = read_table(spark, base_dir, "api_data_staging")
    return s.groupBy(X.lower_trim("submission_status").alias("submission_status"),
                     X.lower_trim("row_state").alias("row_state")).agg(F.count(F.lit(1)).alias("rows"))


def age_distribution(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, under: int = 16) -> DataFrame:
    """Distinct staged people under ``under`` by completed years of age at the run date."""
    run = as_date(run_date)
    s = read_table(spark, base_dir, "api_data_staging").select("person_id")
    p = read_table(spark, base_dir, "person").filter(F.col("pers_dob").isNotNull()) \
        .select(F.col("pers_person_id").alias("person_id"), F.col("pers_dob").cast("date").alias("dob"))
    j = s.join(p, "person_id", "inner")
    age = X.age_years("dob", F.lit(run.isoformat()).cast("date"))
    return j.withColumn("age", age.cast("int")).filter((F.col("age") >= 0) & (F.col("age") < under)) \
        .groupBy("age").agg(F.countDistinct("person_id").cast("bigint").alias("people"))


def top_documents(spark: SparkSession, base_dir: str, k: int = 10, by: str = "chars") -> DataFrame:
    """The k largest stored documents (``by="chars"``) or richest ones (``by="episodes"``), ties by greater id."""
    s = read_table(spark, base_dir, "api_data_staging").select(
        "id", "person_id", "json_payload", F.char_length("json_payload").cast("int").alias("payload_chars"))
    if by == "episodes":
        eps = F.from_json("json_payload", "struct<social_care_episodes:array<string>>")["social_care_episodes"]
        s = s.withColumn("episodes", F.coalesce(F.size(eps), F.lit(0)).cast("int"))
        out = top_k(s, [F.col("episodes").desc(), F.col("id").desc()], k)
        return out.select("rank", "id", "person_id", "episodes", "payload_chars")
    out = top_k(s, [F.col("payload_chars").desc(), F.col("id").desc()], k)
    return out.select("rank", "id", "person_id", "payload_chars")


def sample_per_state(spark: SparkSession, base_dir: str, n: int = 2, seed: int = 7) -> DataFrame:
    """A repeatable few rows of each normalised row state."""
    s = read_table(spark, base_dir, "api_data_staging")
    out = sample_per_group(s, X.lower_trim("row_state"), "id", n, seed, group_name="row_state_group")
    return out.select("row_state_group", "id", "person_id")


def sample_keys(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable share of people, whole people in or out."""
    p = read_table(spark, base_dir, "person").select(F.col("pers_person_id").alias("person_id")).distinct()
    return sample_keys_op(p, "person_id", fraction, seed)


# ------------------------------------------------------ reference SQL (DuckDB)
REFLAG_CHANGED_SQL = """
SELECT id,
  CASE WHEN lower(current_hash) IS DISTINCT FROM lower(previous_hash) THEN 'updated' ELSE row_state END AS row_state,
  CASE WHEN lower(current_hash) IS DISTINCT FROM lower(previous_hash) THEN 'pending' ELSE submission_status END AS submission_status,
  CASE WHEN lower(current_hash) IS DISTINCT FROM lower(previous_hash) THEN NULL ELSE api_response END AS api_response,
  CASE WHEN lower(current_hash) IS DISTINCT FROM lower(previous_hash) THEN TIMESTAMP '2026-09-30 00:00:00' ELSE last_updated END AS last_updated
FROM api_data_staging
"""

REQUEUE_FAILED_SQL = """
SELECT id,
  CASE WHEN lower(trim(submission_status)) = 'error' THEN 'new' ELSE row_state END AS row_state,
  CASE WHEN lower(trim(submission_status)) = 'error' THEN 'pending' ELSE submission_status END AS submission_status,
  CASE WHEN lower(trim(submission_status)) = 'error' THEN NULL ELSE api_response END AS api_response,
  CASE WHEN lower(trim(submission_status)) = 'error' THEN TIMESTAMP '2026-09-30 00:00:00' ELSE last_updated END AS last_updated
FROM api_data_staging
"""

STATE_BASELINE_SQL = """
SELECT id, json_payload AS previous_json_payload, json_payload, current_hash AS previous_hash, current_hash
FROM api_data_staging
"""

ALLOWLISTED_STATE_SQL = """
SELECT id, person_id,
  CASE WHEN person_id IN (SELECT clae_person_id FROM cla_episodes WHERE clae_person_id IS NOT NULL)
       THEN row_state ELSE 'deleted' END AS row_state,
  submission_status,
  CASE WHEN person_id IN (SELECT clae_person_id FROM cla_episodes WHERE clae_person_id IS NOT NULL)
       THEN last_updated ELSE TIMESTAMP '2026-09-30 00:00:00' END AS last_updated
FROM api_data_staging
"""

STATE_SNAPSHOT_BACKUP_SQL = "SELECT * FROM api_data_staging"

DELIVERY_STATUS_SUMMARY_SQL = """
SELECT lower(trim(submission_status)) AS submission_status, lower(trim(row_state)) AS row_state, count(*) AS rows
FROM api_data_staging GROUP BY ALL
"""

AGE_DISTRIBUTION_SQL = """
WITH a AS (
  SELECT s.person_id,
         date_diff('year', CAST(p.pers_dob AS DATE), DATE '2026-09-30')
         - CASE WHEN CAST(p.pers_dob AS DATE) + to_years(date_diff('year', CAST(p.pers_dob AS DATE), DATE '2026-09-30'))
                     > DATE '2026-09-30' THEN 1 ELSE 0 END AS age
  FROM api_data_staging s JOIN person p ON s.person_id = p.pers_person_id WHERE p.pers_dob IS NOT NULL)
SELECT CAST(age AS INT) AS age, count(DISTINCT person_id) AS people FROM a WHERE age >= 0 AND age < 16 GROUP BY age
"""

TOP_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY length(json_payload) DESC, id DESC) AS INT) AS rank,
       id, person_id, CAST(length(json_payload) AS INT) AS payload_chars
FROM api_data_staging ORDER BY rank LIMIT 10
"""


APPEND_VERSIONS_SQL = """
WITH snap AS (
  SELECT pers_person_id AS person_id, nullif(trim(pers_legacy_id, ' '), '') AS legacy FROM person),
s AS (
  SELECT person_id,
    CASE WHEN legacy IS NULL THEN json_object('la_child_id', person_id)
         ELSE json_object('la_child_id', person_id, 'mis_child_id', legacy) END::VARCHAR AS json_payload,
    sha256(person_id || '|' || coalesce(legacy, '')) AS current_hash FROM snap),
latest AS (
  SELECT person_id, current_hash AS latest_hash FROM (
    SELECT person_id, current_hash, row_number() OVER (PARTITION BY person_id
      ORDER BY last_updated DESC NULLS LAST, id DESC) AS rn
    FROM api_data_staging WHERE person_id IS NOT NULL) WHERE rn = 1)
SELECT s.person_id, s.json_payload, s.current_hash, l.latest_hash AS previous_hash,
       TIMESTAMP '2026-09-30 00:00:00' AS version_at
FROM s LEFT JOIN latest l ON l.person_id = s.person_id
WHERE l.person_id IS NULL OR l.latest_hash IS NULL OR lower(l.latest_hash) <> lower(s.current_hash)
"""

# The merge with the default now; new people get ids after the largest stored id, in person id order.
MERGE_STATE_SQL = """
WITH snap AS (
  SELECT pers_person_id AS person_id, nullif(trim(pers_legacy_id, ' '), '') AS legacy FROM person),
n AS (
  SELECT person_id AS n_pid, legacy AS n_legacy,
    CASE WHEN legacy IS NULL THEN json_object('la_child_id', person_id)
         ELSE json_object('la_child_id', person_id, 'mis_child_id', legacy) END::VARCHAR AS n_payload,
    sha256(person_id || '|' || coalesce(legacy, '')) AS n_hash FROM snap),
j AS (
  SELECT s.*, n.*, n.n_pid IS NOT NULL AS in_n,
    n.n_pid IS NOT NULL AND (s.current_hash IS NULL OR lower(s.current_hash) <> lower(n.n_hash)) AS changed
  FROM api_data_staging s LEFT JOIN n ON s.person_id = n.n_pid),
kept AS (
  SELECT id, person_id,
    legacy_id,
    CASE WHEN changed THEN json_payload ELSE previous_json_payload END AS previous_json_payload,
    CASE WHEN changed THEN n_payload ELSE json_payload END AS json_payload,
    CASE WHEN changed THEN NULL ELSE partial_json_payload END AS partial_json_payload,
    CASE WHEN changed THEN n_hash ELSE current_hash END AS current_hash,
    CASE WHEN changed THEN current_hash ELSE previous_hash END AS previous_hash,
    CASE WHEN changed THEN 'pending' ELSE submission_status END AS submission_status,
    submission_timestamp, api_response,
    CASE WHEN changed THEN 'updated' WHEN NOT in_n THEN 'deleted' ELSE row_state END AS row_state,
    CASE WHEN changed OR NOT in_n THEN TIMESTAMP '2026-09-30 00:00:00' ELSE last_updated END AS last_updated
  FROM j),
fresh AS (
  SELECT n_pid AS person_id, n_legacy AS legacy_id, n_payload AS json_payload, n_hash AS current_hash
  FROM n WHERE n_pid NOT IN (SELECT person_id FROM api_data_staging WHERE person_id IS NOT NULL))
SELECT * FROM kept
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM api_data_staging) + row_number() OVER (ORDER BY person_id) AS id,
  person_id, legacy_id, NULL AS previous_json_payload, json_payload, NULL AS partial_json_payload, current_hash,
  NULL AS previous_hash, 'pending' AS submission_status, TIMESTAMP '2026-09-30 00:00:00' AS submission_timestamp,
  NULL AS api_response, 'new' AS row_state, TIMESTAMP '2026-09-30 00:00:00' AS last_updated
FROM fresh
"""
