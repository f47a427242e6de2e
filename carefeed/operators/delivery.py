"""Batching, delivery and reconciliation of replies.

Ready records are cut into batches by position (no global sort); batches are
written before anything is sent; executors post their batches through a
caller-supplied transport; the response log is then reconciled into per-record
outcomes with native expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from carefeed.functions.window import ts_lit
from carefeed.operators.aggregates import first_per_key
from carefeed.operators.keys import positions
from carefeed.sources.schemas import RUN_LOG_SCHEMA

# Messages for failed batches, by HTTP status.
STATUS_LABELS = {
    204: "No content",
    400: "Malformed Payload",
    401: "Invalid API token",
    403: "API access disallowed",
    413: "Payload exceeds limit",
    429: "Rate limit exceeded",
}


# ------------------------------------------------------------------ batching
def make_batches(ready: DataFrame, size: int = 100, shards: int = 1, order: str = "id",
                 payload: str = "payload") -> DataFrame:
    """Cut ready records into batches of at most ``size`` per shard.

    Records are spread over ``shards`` by a hash of their id; inside a shard
    they are cut into consecutive batches, only the last possibly short.  One
    row per batch: ``batch_id, record_ids, person_ids, hashes, body`` where
    ``body`` is the JSON array of the payloads in position order.
    """
    r = ready.withColumn("_shard", F.pmod(F.xxhash64(F.col(order)), F.lit(int(shards))).cast("int"))
    r = positions(r, "_shard", [order], "_pos")
    counts = {row["_shard"]: row["n"] for row in r.groupBy("_shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    base, acc = {}, 0
    for s in range(int(shards)):
        base[s] = acc
        acc += -(-counts.get(s, 0) // size)
    base_arr = F.array(*[F.lit(base[s]).cast("bigint") for s in range(int(shards))])
    r = r.withColumn("batch_id", F.element_at(base_arr, F.col("_shard") + 1) + F.floor(F.col("_pos") / size) + 1)
    hash_col = F.col("current_hash") if "current_hash" in ready.columns else F.lit(None).cast("string")
    item = F.struct(F.col("_pos"), F.col(order).alias("rid"), F.col("person_id").alias("pid"),
                    hash_col.alias("h"), F.col(payload).alias("p"))
    g = r.groupBy("batch_id").agg(F.sort_array(F.collect_list(item)).alias("_it"))
    return g.select(
        F.col("batch_id").cast("bigint"),
        F.transform("_it", lambda x: x["rid"]).alias("record_ids"),
        F.transform("_it", lambda x: x["pid"]).alias("person_ids"),
        F.transform("_it", lambda x: x["h"]).alias("hashes"),
        F.concat(F.lit("["), F.array_join(F.transform("_it", lambda x: x["p"]), ","), F.lit("]")).alias("body"),
    )


# ------------------------------------------------------------------ delivery
@dataclass(frozen=True)
class DeliveryPolicy:
    """Retries, waits and pacing for posting batches.

    The default retries 401, 403 and 429 with waits of 5 s doubling to at most
    30 s.  ``CAUTIOUS`` retries every failure except 204, 400 and 413, waits
    10 s doubling with jitter, and paces posts 400 ms apart plus jitter.
    ``per_second`` limits the posts of all tasks together (None: no limit), and
    at most ``posters`` tasks post at once, whatever the cluster's size.
    """
    attempts: int = 3
    retry_statuses: tuple[int, ...] | None = (401, 403, 429)
    no_retry_statuses: tuple[int, ...] = ()
    first_wait: float = 5.0
    max_wait: float = 30.0
    jitter: float = 0.0
    pace: float = 0.0
    pace_jitter: tuple[float, float] = (0.0, 0.0)
    status_max_wait: tuple[tuple[int, float], ...] = ()
    per_second: float | None = 2.5
    posters: int = 4

    def should_retry(self, status: int) -> bool:
        if status in (200,):
            return False
        if self.retry_statuses is not None:
            return status in self.retry_statuses
        return status not in self.no_retry_statuses

    def wait(self, attempt: int, status: int | None = None, retry_after: float | None = None) -> float:
        """Seconds before the next attempt: the server's Retry-After if given, else doubling backoff."""
        cap = dict(self.status_max_wait).get(status, self.max_wait)
        if retry_after is not None:
            return min(float(retry_after), cap)
        w = min(self.first_wait * (2 ** (attempt - 1)), cap)
        return w + (random.uniform(0, self.jitter) if self.jitter else 0.0)


DEFAULT_POLICY = DeliveryPolicy()
CAUTIOUS_POLICY = DeliveryPolicy(retry_statuses=None, no_retry_statuses=(200, 204, 400, 413), first_wait=10.0,
                                 max_wait=30.0, jitter=1.0, pace=0.4, pace_jitter=(0.025, 0.150),
                                 status_max_wait=((403, 120.0),))

# A transport posts one body and returns (status, reply) or (status, reply, retry_after_seconds).
Transport = Callable[..., tuple]
BATCHES_PER_TASK = 16
# Replies that blame what was posted: a smaller or cleaner batch may pass.
REFUSALS = (400, 413)


def array_items(body: str) -> list[str]:
    """The texts of a JSON array's items."""
    decoder, items, at = json.JSONDecoder(), [], 1
    while (start := re.compile(r"[\s,]*").match(body, at).end()) < len(body) and body[start] != "]":
        at = decoder.raw_decode(body, start)[1]
        items.append(body[start:at])
    return items


def posts_after_refusal(posted: list[int], reply: str | None) -> list[list[int]]:
    """What to post after a refusal: all but the records it names as ``[i]``, or two halves if it names none.

    Named records, and one that was refused alone, are refused for good.
    """
    named = {int(i) for i in re.findall(r"\[(\d+)\]", reply or "")} & set(range(len(posted)))
    if named:
        rest = [p for i, p in enumerate(posted) if i not in named]
        return [rest] if rest else []
    half = len(posted) // 2
    return [posted[:half], posted[half:]] if half else []


def deliver(batches: DataFrame, transport: Transport | None, policy: DeliveryPolicy = DEFAULT_POLICY,
            dry_run: bool = False, tasks: int | None = None,
            clock: Callable[[], dt.datetime] | None = None,
            sleep: Callable[[float], None] = time.sleep, isolate: bool = False, with_ids: bool = False) -> DataFrame:
    """Post each batch from the executors; one log row per attempt.

    ``transport(body) -> (status, reply)`` is supplied by the caller (it holds
    the endpoint and headers and must be picklable).  Batches are spread over
    ``tasks`` partitions by id, by default as many as the policy lets post at
    once; each waits its share between posts, so that all together keep to the
    policy's rate.  A column ``tried`` in ``batches`` holds earlier attempts,
    from which the new ones are numbered on, and a column ``open`` the places of
    the records still to be posted.  A dry run posts nothing and logs each batch
    with a NULL status.  The returned frame is lazy: write it once (the caller
    does), so each batch is posted by exactly one task attempt.

    ``isolate`` answers a refusal at once: the records that it names are set
    aside and the others are posted again, in halves where it names none, until
    every record is accepted or refused for good.  ``with_ids`` also hands the
    transport the state ids of the posted records.
    """
    schema = RUN_LOG_SCHEMA
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    def column(name: str, default: Column) -> Column:
        return (F.coalesce(name, default) if name in batches.columns else default).alias(name)

    places = F.sequence(F.lit(0), F.size("person_ids") - 1)
    src = batches.select("batch_id", "person_ids", "body", column("tried", F.lit(0)), column("open", places),
                         column("record_ids", F.array().cast("array<bigint>")))
    if not tasks:
        tasks = max(1, min(policy.posters, -(-src.count() // BATCHES_PER_TASK)))
    tasks = int(tasks)
    gap = max(policy.pace, tasks / policy.per_second if policy.per_second else 0.0)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        # Tasks start together; each begins its turn a little later than the last.
        wait = gap * (context.partitionId() % tasks) / tasks if context else 0.0

        def post(body: str, ids: list[int]) -> tuple:
            nonlocal wait
            if gap:
                sleep(wait + random.uniform(*policy.pace_jitter))
                wait = gap
            sent = now()
            try:
                status, reply, *after = transport(body, ids) if with_ids else transport(body)
            except Exception as e:  # a transport failure is logged like a server error
                status, reply, after = 503, f"transport error: {e}", []
            return int(status), reply, after[0] if after else None, sent

        for pdf in parts:
            for row in pdf.itertuples(index=False):
                people, attempt, out = list(row.person_ids), row.tried, []
                if dry_run or transport is None:
                    yield _log_rows([(row.batch_id, attempt + 1, people, None, "dry run", now(), None)])
                    continue
                items = array_items(row.body) if isolate or len(row.open) < len(people) else []
                waiting = [[int(p) for p in row.open]]
                while waiting:
                    posted = waiting.pop(0)
                    whole = len(posted) == len(people)
                    body = row.body if whole else f"[{','.join(items[p] for p in posted)}]"
                    for turn in range(1, policy.attempts + 1):
                        attempt += 1
                        status, reply, retry_after, sent = post(body, [int(row.record_ids[p]) for p in posted] if with_ids else [])
                        out.append((row.batch_id, attempt, [people[p] for p in posted], status, reply, sent,
                                    None if whole else posted))
                        if not policy.should_retry(status) or turn == policy.attempts:
                            break
                        sleep(policy.wait(turn, status, retry_after))
                    if isolate and status in REFUSALS:
                        waiting += posts_after_refusal(posted, reply)
                yield _log_rows(out)

    src = src.repartition(tasks, "batch_id")
    return src.mapInPandas(run, schema)


def _log_rows(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.name for f in RUN_LOG_SCHEMA.fields])


def open_records(batches: DataFrame, log: DataFrame, isolate: bool = False) -> DataFrame:
    """Batches with records that were neither accepted nor refused for good; ``open`` lists their places.

    Refusals are final for the records they name, and for a record posted alone, if the run isolates them.
    """
    posted = F.coalesce("positions", F.sequence(F.lit(0), F.size("person_ids") - 1))
    alone = F.size(posted) == 1
    final = F.when(F.col("http_status") == 200, posted)
    if isolate:
        named = F.filter(posted, lambda p, i: F.array_contains(_named(), i.cast("string")) | alone)
        final = final.when(F.col("http_status").isin(*REFUSALS), named)
    done = log.where(final.isNotNull()).groupBy("batch_id").agg(F.flatten(F.collect_set(final)).alias("done"))
    places = F.sequence(F.lit(0), F.size("person_ids") - 1)
    return batches.join(done, "batch_id", "left") \
        .withColumn("open", F.array_except(places, F.coalesce("done", F.array().cast("array<int>")))).drop("done") \
        .where(F.size("open") > 0)


# -------------------------------------------------------------- reconciling
def last_attempts(log: DataFrame) -> DataFrame:
    """Each batch's greatest attempt; repeated rows make no difference."""
    return first_per_key(log, "batch_id", order=[F.col("attempt"), F.col("sent_at")],
                         payload={c: F.col(c) for c in ("attempt", "person_ids", "http_status",
                                                        "response_body", "sent_at")}, pick="max")


def _named() -> Column:
    """The places that a reply names, as written: "[01]" does not name position 1."""
    return F.regexp_extract_all(F.coalesce("response_body", F.lit("")), F.lit(r"\[(\d+)\]"), 1)


@pandas_udf(StructType([StructField("kind", StringType()), StructField("items", ArrayType(StringType()))]))
def _string_array(text: pd.Series) -> pd.DataFrame:
    def one(t):
        if t is None or (isinstance(t, float) and pd.isna(t)):
            return ("not_json", None)
        try:
            v = json.loads(t, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (ValueError, TypeError):
            return ("not_json", None)
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            return ("ok", v)
        return ("bad_structure", None)
    rows = [one(t) for t in text]
    return pd.DataFrame({"kind": [r[0] for r in rows], "items": [r[1] for r in rows]})


def receipt_outcomes(log: DataFrame, now: dt.datetime, strip_json_suffix: bool = False,
                     count_mismatch: str = "error") -> DataFrame:
    """Per record of each accepted batch: status, receipt, time and an error message.

    ``strip_json_suffix`` drops a trailing ``.json`` from receipts;
    ``count_mismatch="ignore"`` leaves records of a batch whose reply has the
    wrong number of receipts without an outcome instead of marking them failed.
    """
    return accepted_rows(last_attempts(log), now, strip_json_suffix, count_mismatch)


def accepted_rows(attempts: DataFrame, now: dt.datetime, strip_json_suffix: bool = False,
                  count_mismatch: str = "error") -> DataFrame:
    """The outcome of every record of the attempts that were accepted; see :func:`receipt_outcomes`."""
    parsed = attempts.filter(F.col("http_status") == 200).withColumn("_r", _string_array(F.col("response_body")))
    ok = (F.col("_r.kind") == "ok") & (F.size("_r.items") == F.size("person_ids"))
    message = (F.when(F.col("_r.kind") == "not_json",
                      F.concat(F.lit("Invalid JSON response: "), F.coalesce("response_body", F.lit(""))))
               .when(F.col("_r.kind") == "bad_structure", F.lit("Invalid JSON structure from API"))
               .otherwise(F.lit("Response count mismatch")))
    rows = parsed.select("batch_id", "attempt", "sent_at", ok.alias("_ok"), F.col("_r.items").alias("_items"),
                         F.when(ok, F.lit(None).cast("string")).otherwise(message).alias("message"),
                         F.posexplode("person_ids").alias("position", "person_id"))
    token = F.when(F.col("_ok"), F.get(F.col("_items"), F.col("position")))
    parts = F.split(token, "_")
    stamp = F.concat(F.get(parts, 0), F.lit(" "), F.get(parts, 1))
    well_formed = (F.size(parts) == 3) & F.get(parts, 0).rlike(r"\A\d{4}-\d{2}-\d{2}\z") \
        & F.get(parts, 1).rlike(r"\A\d{2}:\d{2}:\d{2}\.\d{1,6}\z") & stamp.try_cast("timestamp_ntz").isNotNull()
    receipt = F.when(F.col("_ok"), F.when(well_formed, F.get(parts, 2)).otherwise(F.element_at(parts, -1)))
    if strip_json_suffix:
        receipt = F.regexp_replace(receipt, r"\.json$", "")
    received = F.when(F.col("_ok"), F.when(well_formed, stamp.try_cast("timestamp_ntz")).otherwise(ts_lit(now)))
    if count_mismatch == "ignore":
        rows = rows.filter(F.col("_ok") | F.col("message").isNull() | (F.col("message") != "Response count mismatch"))
    return rows.select("batch_id", F.col("position").cast("int"), "person_id",
                       F.when(F.col("_ok"), F.lit("sent")).otherwise(F.lit("error")).alias("status"),
                       receipt.alias("receipt"), received.alias("received_at"), "message",
                       F.col("sent_at").alias("batch_sent_at"), "attempt")


def status_label(status: Column) -> Column:
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when(status == code, F.lit(label)) if expr is None else expr.when(status == code, F.lit(label)))
    return expr.otherwise(F.concat(F.lit("Unexpected Error: "), status.cast("string")))


def error_rows(log: DataFrame) -> DataFrame:
    """Per record of each failed batch: whether the reply names it, and its message."""
    return refused_rows(last_attempts(log))


def refused_rows(attempts: DataFrame) -> DataFrame:
    """The outcome of every record of the attempts that failed; see :func:`error_rows`."""
    failed = attempts.filter(F.col("http_status") != 200)
    rows = failed.select("batch_id", "attempt", "http_status", "response_body", "sent_at", _named().alias("_named"),
                       F.posexplode("person_ids").alias("position", "person_id"))
    is_named = F.coalesce(F.array_contains("_named", F.col("position").cast("string")), F.lit(False))
    head = F.concat(F.lit("API error ("), F.col("http_status").cast("string"), F.lit("): "),
                    status_label(F.col("http_status")), F.lit(" — "))
    msg = F.concat(head, F.when(is_named, F.coalesce("response_body", F.lit("")))
                   .otherwise(F.lit("Record valid but batch failed")))
    return rows.select("batch_id", F.col("position").cast("int"), "person_id", is_named.alias("named"),
                       msg.alias("message"), F.col("sent_at").alias("batch_sent_at"), "attempt")


_OUTCOME = ("batch_id", "status", "receipt", "received_at", "message")


def attempt_outcomes(attempts: DataFrame, now: dt.datetime, **receipt_options) -> DataFrame:
    """What each attempt meant for each of its records, row by row, so that it also works on a stream.

    ``person_id, position, batch_sent_at, attempt, batch_id, status, receipt, received_at, message``.
    """
    columns = ["person_id", "position", "batch_sent_at", "attempt", *_OUTCOME]
    ok = accepted_rows(attempts, now, **receipt_options).select(*columns)
    bad = refused_rows(attempts).withColumns({"status": F.lit("error"), "receipt": F.lit(None).cast("string"),
                                              "received_at": F.lit(None).cast("timestamp_ntz")})
    return ok.unionByName(bad.select(*columns))


def _latest_outcome(rows: DataFrame, key: str, *more: str) -> DataFrame:
    """One outcome per key: from the batch sent last, ties to the greater batch id, then position."""
    return first_per_key(rows.filter(F.col(key).isNotNull()), key,
                         order=[F.col("batch_sent_at"), F.col("batch_id"), F.col("position")],
                         payload={c: F.col(c) for c in (*_OUTCOME, *more)}, pick="max")


def record_outcomes(log: DataFrame, now: dt.datetime, **receipt_options) -> DataFrame:
    """One outcome per person, from the log alone.

    A person listed twice in one batch takes the later position, as
    record-by-record write-backs in position order would leave it.
    """
    return _latest_outcome(attempt_outcomes(last_attempts(log), now, **receipt_options), "person_id")


def logged_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per person, from :func:`attempt_outcomes` of all attempts so far, in any order and repeated or not.

    Of each batch only the greatest attempt counts.
    """
    last = outcomes.groupBy("batch_id").agg(F.max(F.struct("attempt", F.col("batch_sent_at").alias("at"))).alias("last"))
    kept = outcomes.join(last, "batch_id") \
        .where((F.col("attempt") == F.col("last.attempt")) & (F.col("batch_sent_at") == F.col("last.at")))
    return _latest_outcome(kept, "person_id")


def outcomes_by_row(outcomes: DataFrame, state: DataFrame) -> DataFrame:
    """Outcomes per person as outcomes per row of the ``state`` that was sent, with the hash of what was sent."""
    rows = state.select("id", "person_id", F.col("current_hash").alias("sent_hash"))
    return rows.join(outcomes, "person_id").drop("person_id")


def row_outcomes(log: DataFrame, batches: DataFrame, now: dt.datetime, **receipt_options) -> DataFrame:
    """One outcome per state row: ``id``, the outcome, and ``sent_hash`` of the document version that was sent.

    ``batches`` are the written batches that the log is about; they say which
    state row and version stood at each position.
    """
    members = batches.select("batch_id", F.posexplode(F.arrays_zip("record_ids", "hashes")).alias("position", "m")) \
        .select("batch_id", "position", F.col("m.record_ids").alias("id"), F.col("m.hashes").alias("sent_hash"))
    rows = attempt_outcomes(log, now, **receipt_options)
    if "positions" in log.columns:  # places in what was posted become places in the batch
        parts = log.where("positions IS NOT NULL").select("batch_id", "attempt", "positions").distinct()
        rows = rows.join(parts, ["batch_id", "attempt"], "left") \
            .withColumn("position", F.coalesce(F.get("positions", F.col("position")), "position")).drop("positions")
    last = first_per_key(rows, ["batch_id", "position"], order=[F.col("attempt"), F.col("batch_sent_at")],
                         payload={c: F.col(c) for c in ("batch_sent_at", *_OUTCOME[1:])}, pick="max")
    return _latest_outcome(last.join(members, ["batch_id", "position"]), "id", "sent_hash")


def apply_outcomes(state: DataFrame, outcomes: DataFrame, key: str = "person_id") -> DataFrame:
    """Write outcomes to every state row with the same ``key``.

    Acknowledged rows become sent with the receipt, its time, and the current
    document as the new baseline; failed rows become error with the message
    cut to 500 characters.  Where outcomes carry a ``sent_hash``, they never
    settle a document that has since taken the place of the one sent: while it
    waits, its row only takes the receipt or message and its time, as if the
    outcome had come before the new document.
    """
    versions = [F.col("sent_hash").alias("_sent_hash")] if "sent_hash" in outcomes.columns else []
    o = outcomes.select(F.col(key).alias("_key"), F.col("status").alias("_st"), "receipt", "received_at", "message", *versions)
    j = state.join(o, state[key] == o["_key"], "left")
    settled, told = F.lit(True), F.lit(True)
    if versions:
        settled = F.lower("_sent_hash").eqNullSafe(F.lower("current_hash"))
        told = settled | F.coalesce(F.lower(F.trim("submission_status")) == "pending", F.lit(False))
    sent, err = F.col("_st") == "sent", F.col("_st") == "error"
    out = j.withColumns({
        "submission_status": F.when(settled & (sent | err), F.col("_st")).otherwise(F.col("submission_status")),
        "api_response": F.when(told & sent, F.col("receipt")).when(told & err, F.substring("message", 1, 500))
        .otherwise(F.col("api_response")),
        "submission_timestamp": F.when(told & sent, F.col("received_at")).otherwise(F.col("submission_timestamp")),
        "previous_json_payload": F.when(settled & sent, F.col("json_payload")).otherwise(F.col("previous_json_payload")),
        "previous_hash": F.when(settled & sent, F.col("current_hash")).otherwise(F.col("previous_hash")),
    })
    return out.drop("_key", "_st", "receipt", "received_at", "message", "_sent_hash")


def attempt_profile(log: DataFrame) -> DataFrame:
    """Per batch: attempts, final status, time span, records and success; one aggregation over short fields."""
    last = F.max(F.struct("attempt", "sent_at", "http_status", F.size("person_ids").cast("int").alias("records")))
    found = log.groupBy("batch_id").agg(F.countDistinct("attempt").cast("int").alias("attempts"),
                                        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"),
                                        last.alias("last"))
    return found.select("batch_id", "attempts", F.col("last.http_status").alias("final_status"), "first_sent", "last_sent",
                        F.col("last.records").alias("records"),
                        F.coalesce(F.col("last.http_status") == 200, F.lit(False)).alias("succeeded"))
