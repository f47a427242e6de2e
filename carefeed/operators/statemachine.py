"""The state table's transitions as set-based DataFrame steps.

State rows: ``id, person_id, legacy_id, previous_json_payload, json_payload,
partial_json_payload, current_hash, previous_hash, submission_status,
submission_timestamp, api_response, row_state, last_updated``.  Statuses and
row states are written lower-case; values a step does not touch stay as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.functions.window import ts_lit
from carefeed.operators.keys import positions
from carefeed.sources.schemas import STATE_SCHEMA

STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]


def hashes_differ(a, b) -> Column:
    """Hashes differ ignoring case, NULL equal to NULL and unequal to a value."""
    return ~F.lower(F.col(a) if isinstance(a, str) else a).eqNullSafe(F.lower(F.col(b) if isinstance(b, str) else b))


def _outdated(stored: str, fresh: str) -> Column:
    """The stored hash is missing, or another one than the fresh hash."""
    return F.col(stored).isNull() | (F.lower(F.col(stored)) != F.lower(F.col(fresh)))


def _is_deleted() -> Column:
    return F.coalesce(F.lower(F.trim("row_state")) == "deleted", F.lit(False))


def greatest_id(state: DataFrame) -> int:
    return state.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]


def merge_snapshot(state: DataFrame, snapshot: DataFrame, now: dt.datetime,
                   revive: bool = False, stamp_once: bool = False, requeue_deletes: bool = False,
                   baseline: str = "previous", stored: bool = False, last_id: int | None = None) -> DataFrame:
    """Merge a fresh snapshot into the state table: a left join plus an anti-join.

    ``snapshot`` has ``person_id, legacy_id, json_payload, current_hash``, one
    row per person.  Staged people missing from it are soft-deleted (re-stamped
    every run); matched people whose stored hash is NULL or differs become
    updated and pending with the stored version moved to ``previous_*`` and keep
    their ``legacy_id``; equal hashes keep the row untouched (a deleted row stays deleted unless
    ``revive``); new people are inserted as new and pending with fresh ids.
    Merging the same snapshot again at the same ``now`` changes nothing.

    Options for known weak spots of the default rules:
    ``revive`` re-queues a deleted person who returns with an unchanged hash;
    ``stamp_once`` stamps ``last_updated`` only when a row is first deleted;
    ``requeue_deletes`` sets deleted rows pending so their deletion is sent;
    ``baseline="acknowledged"`` keeps ``previous_*`` at the last acknowledged
    version while an update is still unsent, so the next delta covers both changes.
    ``stored`` says that the snapshot is a written table already.  ``last_id`` is
    the greatest id in use where ``state`` is only a part of the table.
    """
    t = ts_lit(now)
    # Both branches below read the snapshot (often freshly built documents), so it is written once.
    n = snapshot.select(F.col("person_id").alias("_n_pid"), F.col("legacy_id").alias("_n_legacy"),
                        F.col("json_payload").alias("_n_payload"), F.col("current_hash").alias("_n_hash"))
    n = n if stored else n.checkpoint(eager=True)
    # Staged rows keep their place through a left join: the snapshot has one
    # row per person, and adaptive execution can split a staged person id
    # that repeats on many rows (a full outer join could not be split).
    j = state.select(*STATE_COLUMNS).join(n, F.col("person_id") == F.col("_n_pid"), "left")
    in_n = F.col("_n_pid").isNotNull()
    changed = in_n & _outdated("current_hash", "_n_hash")
    gone = ~in_n
    already_deleted = _is_deleted()
    newly_gone = gone & ~already_deleted if stamp_once else gone
    unsent = F.coalesce(F.lower(F.trim("submission_status")) != "sent", F.lit(True))
    keep_baseline = changed & F.lit(baseline == "acknowledged") & unsent & F.col("previous_hash").isNotNull()
    revived = in_n & ~changed & F.lit(bool(revive)) & already_deleted

    def pick(c: str, on_changed: Column) -> Column:
        return F.when(changed, on_changed).otherwise(F.col(c))

    kept = j.select(
        "id", "person_id", "legacy_id",
        F.when(keep_baseline, F.col("previous_json_payload"))
        .otherwise(pick("previous_json_payload", F.col("json_payload"))).alias("previous_json_payload"),
        pick("json_payload", F.col("_n_payload")).alias("json_payload"),
        pick("partial_json_payload", F.lit(None).cast("string")).alias("partial_json_payload"),
        pick("current_hash", F.col("_n_hash")).alias("current_hash"),
        F.when(keep_baseline, F.col("previous_hash"))
        .otherwise(pick("previous_hash", F.col("current_hash"))).alias("previous_hash"),
        F.when(changed | revived | (gone & F.lit(bool(requeue_deletes))), F.lit("pending"))
        .otherwise(F.col("submission_status")).alias("submission_status"),
        "submission_timestamp", "api_response",
        F.when(changed | revived, F.lit("updated")).when(gone, F.lit("deleted"))
        .otherwise(F.col("row_state")).alias("row_state"),
        F.when(changed | newly_gone | revived, t).otherwise(F.col("last_updated")).alias("last_updated"),
    )
    # New people: an anti-join against staged ids, de-duplicated map-side first.
    staged = state.select(F.col("person_id").alias("_s_pid")).filter(F.col("_s_pid").isNotNull()).distinct()
    new_ids = n.select("_n_pid").join(staged, F.col("_n_pid") == F.col("_s_pid"), "left_anti")
    # New ids follow person id order: range partitions of the person ids alone
    # are sorted and numbered by per-partition offsets, so ids repeat across
    # re-runs, no single task sees all new people, and documents stay put.
    numbered = positions(new_ids.repartitionByRange("_n_pid"), None, ["_n_pid"], "_pos").withColumnRenamed("_n_pid", "_f_pid")
    base = greatest_id(state) if last_id is None else last_id
    fresh = n.join(numbered, F.col("_n_pid").eqNullSafe(F.col("_f_pid"))).select(
        (F.lit(int(base) + 1) + F.col("_pos")).cast("bigint").alias("id"),
        F.col("_n_pid").alias("person_id"), F.col("_n_legacy").alias("legacy_id"),
        F.lit(None).cast("string").alias("previous_json_payload"), F.col("_n_payload").alias("json_payload"),
        F.lit(None).cast("string").alias("partial_json_payload"), F.col("_n_hash").alias("current_hash"),
        F.lit(None).cast("string").alias("previous_hash"), F.lit("pending").alias("submission_status"),
        t.alias("submission_timestamp"), F.lit(None).cast("string").alias("api_response"),
        F.lit("new").alias("row_state"), t.alias("last_updated"),
    )
    return kept.unionByName(fresh.select(*STATE_COLUMNS))


def people_to_merge(state: DataFrame, snapshot: DataFrame, revive: bool = False) -> DataFrame:
    """``person_id`` of everyone whose row a merge with ``stamp_once`` would change or add.

    Only ids, hashes and row states are read, so no document moves.
    """
    fresh = snapshot.select(F.col("person_id").alias("_n_pid"), F.col("current_hash").alias("_n_hash"))
    known = state.select("person_id", "current_hash", _is_deleted().alias("_deleted"))
    there = F.col("_n_pid").isNotNull()
    returned = F.lit(revive) & F.col("_deleted")
    changed = known.join(fresh, F.col("person_id") == F.col("_n_pid"), "left") \
        .where((there & (_outdated("current_hash", "_n_hash") | returned)) | (~there & ~F.col("_deleted")))
    new = snapshot.select("person_id").join(state.select("person_id").distinct(), "person_id", "left_anti")
    return changed.select("person_id").unionByName(new)


def apply_rebuilds(state: DataFrame, rebuilds: DataFrame, now: dt.datetime) -> DataFrame:
    """Put rebuilt documents of some rows into the state.

    ``rebuilds`` has ``id, json_payload, current_hash, deleted``, one row per
    state row that was looked at.  A changed document takes its row's place as
    updated and pending, and the stored one becomes the previous one; a deleted
    row only changes its state.  Other rows stay as they are, and applying the
    same rebuilds again changes nothing.
    """
    new = rebuilds.select(F.col("id").alias("_id"), F.col("json_payload").alias("_payload"), F.col("current_hash").alias("_hash"),
                          F.col("deleted").alias("_deleted"))
    gone = F.coalesce("_deleted", F.lit(False))
    changed = F.col("_id").isNotNull() & ~gone & hashes_differ("current_hash", "_hash")
    values = {"previous_json_payload": F.col("json_payload"), "previous_hash": F.col("current_hash"),
              "json_payload": F.col("_payload"), "current_hash": F.col("_hash"), "partial_json_payload": F.lit(None).cast("string"),
              "submission_status": F.lit("pending")}
    return state.join(new, state["id"] == new["_id"], "left").withColumns({
        **{c: F.when(changed, v).otherwise(F.col(c)) for c, v in values.items()},
        "row_state": F.when(changed, F.lit("updated")).when(gone, F.lit("deleted")).otherwise(F.col("row_state")),
        "last_updated": F.when(changed | gone, ts_lit(now)).otherwise(F.col("last_updated")),
    }).select(*STATE_COLUMNS)


def latest_versions(log: DataFrame) -> DataFrame:
    """Each person's newest logged version (greatest ``version_at``, ties by greatest id)."""
    from carefeed.operators.aggregates import first_per_key
    return first_per_key(log.filter(F.col("person_id").isNotNull()), "person_id",
                         order=[F.col("version_at").isNotNull(), F.col("version_at"), F.col("id")],
                         payload={"latest_hash": F.col("current_hash")}, pick="max")


def versions_to_append(log: DataFrame, snapshot: DataFrame, now: dt.datetime) -> DataFrame:
    """Snapshot rows whose person is new to the log or whose hash differs from their latest version."""
    latest = latest_versions(log).withColumnRenamed("person_id", "_lp").withColumn("_seen", F.lit(True))
    j = snapshot.join(latest, snapshot["person_id"] == latest["_lp"], "left")
    new_or_changed = F.col("_seen").isNull() | F.col("latest_hash").isNull() | \
        (F.lower(F.col("latest_hash")) != F.lower(F.col("current_hash")))
    return j.filter(new_or_changed).select(
        "person_id", "json_payload", "current_hash", F.col("latest_hash").alias("previous_hash"),
        ts_lit(now).alias("version_at"))


def reflag(state: DataFrame, now: dt.datetime) -> DataFrame:
    """Re-queue rows whose current and previous hashes differ."""
    ch = hashes_differ("current_hash", "previous_hash")
    return state.withColumns({
        "row_state": F.when(ch, F.lit("updated")).otherwise(F.col("row_state")),
        "submission_status": F.when(ch, F.lit("pending")).otherwise(F.col("submission_status")),
        "api_response": F.when(ch, F.lit(None).cast("string")).otherwise(F.col("api_response")),
        "last_updated": F.when(ch, ts_lit(now)).otherwise(F.col("last_updated")),
    })


def requeue(state: DataFrame, where: Column, now: dt.datetime) -> DataFrame:
    """Reset matching rows to new and pending so the next run resends them in full."""
    c = F.coalesce(where, F.lit(False))
    return state.withColumns({
        "row_state": F.when(c, F.lit("new")).otherwise(F.col("row_state")),
        "submission_status": F.when(c, F.lit("pending")).otherwise(F.col("submission_status")),
        "api_response": F.when(c, F.lit(None).cast("string")).otherwise(F.col("api_response")),
        "last_updated": F.when(c, ts_lit(now)).otherwise(F.col("last_updated")),
    })


def baseline(state: DataFrame) -> DataFrame:
    """Copy each row's current payload and hash into its previous columns."""
    return state.withColumns({"previous_json_payload": F.col("json_payload"),
                              "previous_hash": F.col("current_hash")})


def mark_deleted_outside(state: DataFrame, allowlist: DataFrame, key: str, now: dt.datetime) -> DataFrame:
    """Soft-delete staged rows whose person is not on the allow-list."""
    a = allowlist.select(F.col(key).alias("_ak")).filter(F.col("_ak").isNotNull()).distinct() \
        .withColumn("_on", F.lit(True))
    j = state.join(a, state["person_id"] == a["_ak"], "left")
    off = F.col("_on").isNull()
    return j.withColumns({
        "row_state": F.when(off, F.lit("deleted")).otherwise(F.col("row_state")),
        "last_updated": F.when(off, ts_lit(now)).otherwise(F.col("last_updated")),
    }).select(*STATE_COLUMNS)
