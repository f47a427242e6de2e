"""Submission jobs: select ready records, batch, deliver, reconcile, write back.

A submission run is a short sequence of writes: batches first, then the
responses of one wave of them after another, then the updated state as a new
version.  A stopped run resumes from what its folder shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carefeed.functions import clean as X
from carefeed.functions import docudf as U
from carefeed.functions.window import as_datetime
from carefeed.operators import delivery as D
from carefeed.plans.deltas import apply_partials, prepare_deltas_frame
from carefeed.sources.schemas import BATCH_SCHEMA, RUN_LOG_SCHEMA
from carefeed.sources.state import VersionedTable
from carefeed.sources.tables import read_table


def pending_frame(state: DataFrame, mode: str = "full") -> DataFrame:
    """Rows awaiting delivery with the first failing check as their reason (NULL when ready)."""
    col = "json_payload" if mode == "full" else "partial_json_payload"
    q = state.filter(X.lower_trim("submission_status").isin("pending", "error"))
    blank_id = F.col("person_id").isNull() | (F.trim("person_id") == "")
    reason = F.when(blank_id, F.lit("blank_id")).otherwise(U.payload_reason(col))
    payload = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return q.select("id", "person_id", payload.alias("payload"), reason.alias("reason"), "current_hash") \
        .withColumn("ready", F.col("reason").isNull())


def pending_ready_and_rejected(spark: SparkSession, base_dir: str, mode: str = "full") -> DataFrame:
    """State rows awaiting delivery split into ready records and rejects with a reason."""
    p = pending_frame(read_table(spark, base_dir, "api_data_staging"), mode)
    return p.select("id", "person_id", "payload", "ready", "reason")


def pending_batches(spark: SparkSession, base_dir: str, size: int = 100, shards: int = 1) -> DataFrame:
    """Ready records cut into delivery batches of at most ``size``."""
    ready = pending_frame(read_table(spark, base_dir, "api_data_staging"), "full").filter("ready")
    return D.make_batches(ready, size, shards).select("batch_id", "record_ids", "body")


def receipt_matching(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Receipt tokens paired with records by position for each accepted batch."""
    log = read_table(spark, base_dir, "api_response_log")
    r = D.receipt_outcomes(log, as_datetime(now))
    return r.select("batch_id", "position", "person_id", "status", "receipt", "received_at")


def error_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record of each failed batch, its error message and whether the reply named it."""
    log = read_table(spark, base_dir, "api_response_log")
    return D.error_rows(log).select("batch_id", "position", "person_id", "named", "message")


def apply_delivery_outcomes(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """The state table after writing back the logged delivery outcomes."""
    state = read_table(spark, base_dir, "api_data_staging")
    log = read_table(spark, base_dir, "api_response_log")
    out = D.apply_outcomes(state, D.record_outcomes(log, as_datetime(now)))
    return out.select("id", "submission_status", "api_response", "submission_timestamp",
                      "previous_json_payload", "previous_hash", "row_state")


def batch_attempt_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery batch: attempts, final status, time span and record count."""
    return D.attempt_profile(read_table(spark, base_dir, "api_response_log"))


# ------------------------------------------------------------ run a cycle
def prepare_for_mode(state: DataFrame, mode: str) -> DataFrame:
    """In delta mode, write every queued row's partial document; in full mode, leave the state as it is.

    A queued row that was deleted gets its deletion marker, even when its two
    payloads are equal.  Others get a fresh delta or keep a readable partial;
    rows with neither get their full document, so that nothing sendable stays
    behind.
    """
    if mode != "delta":
        return state
    with_partials = apply_partials(state, prepare_deltas_frame(state))
    queued = X.lower_trim("submission_status").isin("pending", "error")
    return with_partials.withColumn("partial_json_payload",
                                    F.when(queued, _outgoing("partial_json_payload", queued))
                                    .otherwise(F.col("partial_json_payload")))


def _outgoing(payload: str, queued: Column) -> Column:
    """What a queued row sends: a deletion marker if it was deleted, else ``payload`` or its full document."""
    deleted = F.coalesce(X.lower_trim("row_state") == "deleted", F.lit(False))
    # Rows that are not queued reach the Python helper as NULLs.
    return U.outgoing(*[F.when(queued, F.col(c)) for c in (payload, "json_payload", "previous_json_payload")], deleted)


# Batches of one wave: how much a stopped run may have to send again.
WAVE = 512
_WAVE_SCHEMA = StructType([*BATCH_SCHEMA.fields, StructField("wave", LongType())])


def submission_cycle(spark: SparkSession, state: DataFrame, transport, work_dir: str, mode: str = "full",
                     now: dt.datetime | None = None, **options) -> tuple[DataFrame, DataFrame]:
    """Send every ready record and return ``(new_state, response_log)``; options as for :func:`send_ready`."""
    prepared = prepare_for_mode(state, mode)
    if mode == "delta":  # diffs are parsed once, for the batches and for the new state
        prepared = prepared.checkpoint()
    log = send_ready(spark, prepared, transport, work_dir, mode, **options)
    return record_run(spark, prepared, work_dir, now), log


def send_ready(spark: SparkSession, prepared: DataFrame, transport, work_dir: str, mode: str = "full",
               policy: D.DeliveryPolicy = D.DEFAULT_POLICY, size: int = 100, shards: int = 1, tasks: int | None = None,
               dry_run: bool = False, wave: int = WAVE, clock=None, deletions: bool = True, isolate: bool = False,
               with_ids: bool = False) -> DataFrame:
    """Send every ready record of a state that :func:`prepare_for_mode` returned; returns the response log.

    ``work_dir`` holds the run: its batches, written before any is posted, and
    the responses, written after every ``wave`` of them.  Called again with the
    folder of a run that stopped, it goes on from there: acknowledged records
    are not sent again, the rest are.  So at most one wave is sent twice.

    ``isolate`` sets refused records aside and posts the others of their batch
    again (see :func:`carefeed.operators.delivery.deliver`).  Without
    ``deletions`` a full run sends deleted rows' documents as they are stored.
    """
    batches, responses = run_tables(spark, work_dir)
    if batches.latest() is None:
        queued = X.lower_trim("submission_status").isin("pending", "error")
        outgoing = prepared if mode == "delta" or not deletions else \
            prepared.filter(queued).withColumn("json_payload", _outgoing("json_payload", queued))
        ready = pending_frame(outgoing, mode).filter("ready")
        made = D.make_batches(ready, size, shards)
        batches.write(made.withColumn("wave", F.floor((F.col("batch_id") - 1) / wave)).repartition("wave"), "wave")
    written = batches.read()
    # One number per wave reaches the driver.
    waves = D.open_records(written, responses.read_all(), isolate).select("wave").distinct().orderBy("wave").collect()
    for number in [r["wave"] for r in waves]:
        log = responses.read_all()
        tried = log.groupBy("batch_id").agg(F.max("attempt").alias("tried"))
        todo = D.open_records(written.filter(F.col("wave") == number), log, isolate)
        responses.write(D.deliver(todo.join(tried, "batch_id", "left"), transport, policy, dry_run=dry_run, tasks=tasks,
                                  clock=clock, isolate=isolate, with_ids=with_ids))
    return responses.read_all()


def record_run(spark: SparkSession, state: DataFrame, work_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """``state`` with the outcomes of a run, which may have started from an older version of it."""
    batches, responses = run_tables(spark, work_dir)
    return D.apply_outcomes(state, D.row_outcomes(responses.read_all(), batches.read(), as_datetime(now)), "id")


def run_tables(spark: SparkSession, work_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """A run's batches (one version) and responses (a version per wave)."""
    return (VersionedTable(spark, f"{work_dir}/batches", _WAVE_SCHEMA),
            VersionedTable(spark, f"{work_dir}/responses", RUN_LOG_SCHEMA))


def deliver_batches(spark: SparkSession, base_dir: str, dry_run: bool = True, transport=None,
                    policy: D.DeliveryPolicy = D.DEFAULT_POLICY) -> DataFrame:
    """Post each prepared batch (a dry run unless a transport is given); one log row per attempt."""
    ready = pending_frame(read_table(spark, base_dir, "api_data_staging"), "full").filter("ready")
    batches = D.make_batches(ready)
    fixed = dt.datetime(2026, 9, 30)
    return D.deliver(batches, transport, policy, dry_run=dry_run or transport is None, clock=lambda: fixed) \
        .drop("positions")


# ------------------------------------------------------ reference SQL (DuckDB)
BATCH_ATTEMPT_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_response_log),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, sent_at DESC) AS rn
                     FROM d) WHERE rn = 1)
SELECT d.batch_id, CAST(count(DISTINCT d.attempt) AS INT) AS attempts, any_value(l.http_status) AS final_status,
       min(d.sent_at) AS first_sent, max(d.sent_at) AS last_sent, CAST(any_value(len(l.person_ids)) AS INT) AS records,
       coalesce(any_value(l.http_status) = 200, false) AS succeeded
FROM d JOIN l ON d.batch_id = l.batch_id GROUP BY d.batch_id
"""

ERROR_ATTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_response_log),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, sent_at DESC) AS rn
                     FROM d) WHERE rn = 1 AND http_status <> 200),
x AS (SELECT batch_id, http_status, response_body,
             regexp_extract_all(coalesce(response_body, ''), '\\[(\\d+)\\]', 1) AS named,
             unnest(person_ids) AS person_id, unnest(range(len(person_ids))) AS position FROM l)
SELECT batch_id, CAST(position AS INT) AS position, person_id,
  coalesce(list_contains(named, CAST(position AS VARCHAR)), false) AS named,
  'API error (' || http_status || '): ' ||
  CASE http_status WHEN 204 THEN 'No content' WHEN 400 THEN 'Malformed Payload' WHEN 401 THEN 'Invalid API token'
       WHEN 403 THEN 'API access disallowed' WHEN 413 THEN 'Payload exceeds limit' WHEN 429 THEN 'Rate limit exceeded'
       ELSE 'Unexpected Error: ' || http_status END || ' — ' ||
  CASE WHEN coalesce(list_contains(named, CAST(position AS VARCHAR)), false) THEN coalesce(response_body, '')
       ELSE 'Record valid but batch failed' END AS message
FROM x
"""


def rejected_summary(spark: SparkSession, base_dir: str, mode: str = "full") -> DataFrame:
    """Pending or failed rows that cannot be sent, counted by reason, for the run report."""
    p = pending_frame(read_table(spark, base_dir, "api_data_staging"), mode)
    return p.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


PENDING_READY_AND_REJECTED_SQL = """
WITH q AS (
  SELECT id, person_id, json_payload AS c FROM api_data_staging
  WHERE lower(trim(submission_status)) IN ('pending', 'error')),
r AS (
  SELECT id, person_id, regexp_replace(c, '^\\s+|\\s+$', '', 'g') AS payload,
    CASE WHEN person_id IS NULL OR trim(person_id, ' ') = '' THEN 'blank_id'
         WHEN c IS NULL OR regexp_full_match(c, '\\s*') THEN 'blank_payload'
         WHEN NOT coalesce(json_valid(c), false) THEN 'invalid_json'
         WHEN json_type(c) <> 'OBJECT' THEN 'invalid_json'
         WHEN len(json_keys(c)) = 0 THEN 'empty_object' END AS reason
  FROM q)
SELECT id, person_id, payload, reason IS NULL AS ready, reason FROM r
"""

REJECTED_SUMMARY_SQL = f"""
SELECT reason, count(*) AS rows FROM ({PENDING_READY_AND_REJECTED_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""


# Receipts paired by position; tokens that do not parse take the default now, 2026-09-30 00:00.
RECEIPT_MATCHING_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_response_log),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, sent_at DESC) AS rn
                     FROM d) WHERE rn = 1 AND http_status = 200),
v AS (SELECT *, CASE WHEN coalesce(json_valid(response_body), false) THEN json_type(response_body) = 'ARRAY'
                     ELSE false END AS is_array FROM l),
a AS (SELECT batch_id, person_ids,
        CASE WHEN is_array THEN coalesce(list_bool_and(list_transform(json_extract(response_body, '$[*]'),
                                                                      lambda e: json_type(e) = 'VARCHAR')), true)
             ELSE false END AS strings,
        CASE WHEN is_array THEN json_extract_string(response_body, '$[*]') END AS tokens
      FROM v),
x AS (SELECT batch_id, strings AND len(tokens) = len(person_ids) AS ok, tokens,
             unnest(person_ids) AS person_id, unnest(range(len(person_ids))) AS position FROM a),
t AS (SELECT *, CASE WHEN ok THEN tokens[position + 1] END AS token FROM x),
p AS (SELECT *, string_split(token, '_') AS parts FROM t),
w AS (SELECT *, ok AND len(parts) = 3 AND regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2}')
                AND regexp_full_match(parts[2], '\\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}')
                AND TRY_CAST(parts[1] || ' ' || parts[2] AS TIMESTAMP) IS NOT NULL AS well_formed FROM p)
SELECT batch_id, CAST(position AS INT) AS position, person_id,
  CASE WHEN ok THEN 'sent' ELSE 'error' END AS status,
  CASE WHEN ok THEN CASE WHEN well_formed THEN parts[3] ELSE parts[len(parts)] END END AS receipt,
  CASE WHEN ok THEN CASE WHEN well_formed THEN TRY_CAST(parts[1] || ' ' || parts[2] AS TIMESTAMP)
                         ELSE TIMESTAMP '2026-09-30 00:00:00' END END AS received_at
FROM w
"""


# Outcomes written back to the state table, with the default now, 2026-09-30 00:00.
APPLY_DELIVERY_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_response_log),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC, sent_at DESC) AS rn
                     FROM d) WHERE rn = 1),
v AS (SELECT *, CASE WHEN coalesce(json_valid(response_body), false) THEN json_type(response_body) = 'ARRAY'
                     ELSE false END AS is_array,
                coalesce(json_valid(response_body), false) AS is_json FROM l WHERE http_status = 200),
a AS (SELECT batch_id, sent_at, person_ids, response_body, is_json, is_array,
        CASE WHEN is_array THEN coalesce(list_bool_and(list_transform(json_extract(response_body, '$[*]'),
                                                                      lambda e: json_type(e) = 'VARCHAR')), true)
             ELSE false END AS strings,
        CASE WHEN is_array THEN json_extract_string(response_body, '$[*]') END AS tokens
      FROM v),
x AS (SELECT *, strings AND len(tokens) = len(person_ids) AS ok,
             unnest(person_ids) AS person_id, unnest(range(len(person_ids))) AS position FROM a),
p AS (SELECT *, string_split(CASE WHEN ok THEN tokens[position + 1] END, '_') AS parts FROM x),
w AS (SELECT *, ok AND len(parts) = 3 AND regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2}')
                AND regexp_full_match(parts[2], '\\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}')
                AND TRY_CAST(parts[1] || ' ' || parts[2] AS TIMESTAMP) IS NOT NULL AS well_formed FROM p),
sent AS (
  SELECT person_id, batch_id, position, sent_at, CASE WHEN ok THEN 'sent' ELSE 'error' END AS status,
    CASE WHEN ok THEN CASE WHEN well_formed THEN parts[3] ELSE parts[len(parts)] END END AS receipt,
    CASE WHEN ok THEN CASE WHEN well_formed THEN TRY_CAST(parts[1] || ' ' || parts[2] AS TIMESTAMP)
                           ELSE TIMESTAMP '2026-09-30 00:00:00' END END AS received_at,
    CASE WHEN ok THEN NULL WHEN NOT is_json THEN 'Invalid JSON response: ' || coalesce(response_body, '')
         WHEN NOT (is_array AND strings) THEN 'Invalid JSON structure from API'
         ELSE 'Response count mismatch' END AS message
  FROM w),
f AS (SELECT batch_id, sent_at, http_status, response_body,
             regexp_extract_all(coalesce(response_body, ''), '\\[(\\d+)\\]', 1) AS named,
             unnest(person_ids) AS person_id, unnest(range(len(person_ids))) AS position
      FROM l WHERE http_status <> 200),
failed AS (
  SELECT person_id, batch_id, position, sent_at, 'error' AS status, NULL AS receipt, NULL::TIMESTAMP AS received_at,
    'API error (' || http_status || '): ' ||
    CASE http_status WHEN 204 THEN 'No content' WHEN 400 THEN 'Malformed Payload' WHEN 401 THEN 'Invalid API token'
         WHEN 403 THEN 'API access disallowed' WHEN 413 THEN 'Payload exceeds limit' WHEN 429 THEN 'Rate limit exceeded'
         ELSE 'Unexpected Error: ' || http_status END || ' — ' ||
    CASE WHEN coalesce(list_contains(named, CAST(position AS VARCHAR)), false) THEN coalesce(response_body, '')
         ELSE 'Record valid but batch failed' END AS message
  FROM f),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person_id
                                                  ORDER BY sent_at DESC, batch_id DESC, position DESC) AS rn
                     FROM (SELECT * FROM sent UNION ALL SELECT * FROM failed) WHERE person_id IS NOT NULL)
      WHERE rn = 1)
SELECT s.id,
  CASE o.status WHEN 'sent' THEN 'sent' WHEN 'error' THEN 'error' ELSE s.submission_status END AS submission_status,
  CASE o.status WHEN 'sent' THEN o.receipt WHEN 'error' THEN left(o.message, 500) ELSE s.api_response END AS api_response,
  CASE WHEN o.status = 'sent' THEN o.received_at ELSE s.submission_timestamp END AS submission_timestamp,
  CASE WHEN o.status = 'sent' THEN s.json_payload ELSE s.previous_json_payload END AS previous_json_payload,
  CASE WHEN o.status = 'sent' THEN s.current_hash ELSE s.previous_hash END AS previous_hash,
  s.row_state
FROM api_data_staging s LEFT JOIN o ON o.person_id = s.person_id
"""
