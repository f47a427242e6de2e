"""Delivery outcomes while a run still sends.

Senders write their response logs to a folder as replies arrive.  A Structured
Streaming query turns each reply into one row per record and appends those to a
folder of outcomes; a micro-batch writes no more than its own rows, each exactly
once.  Whoever reads the state meanwhile lays the outcomes so far over it.  Only
the greatest attempt of a batch and the latest batch of a person count, so
neither the order of arrival nor repeated rows matter.  When the run has ended,
:func:`fold_outcomes` writes its outcomes into the state table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carefeed.functions.window import as_datetime
from carefeed.operators import delivery as D
from carefeed.session import checkpoint_dir
from carefeed.sources.files import path_exists
from carefeed.sources.schemas import RESPONSE_LOG_SCHEMA
from carefeed.sources.state import state_table
from carefeed.sources.tables import empty_table, read_table

OUTCOMES = "outcomes"
_PROGRESS = "progress"


def start_outcome_stream(spark: SparkSession, log_dir: str, run_dir: str, now: dt.datetime | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Start (or go on with) the query that records outcomes of the replies in ``log_dir`` under ``run_dir``.

    ``run_dir`` also keeps the query's progress, so a stopped query started
    again neither loses nor repeats an outcome.  ``now`` is the time of receipts
    that carry none.  With ``available_now`` the query ends after what is there.
    """
    log = spark.readStream.schema(RESPONSE_LOG_SCHEMA).parquet(log_dir)
    writer = D.attempt_outcomes(log, as_datetime(now)).writeStream.format("parquet") \
        .option("path", f"{run_dir}/{OUTCOMES}").option("checkpointLocation", f"{run_dir}/{_PROGRESS}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def outcomes_so_far(spark: SparkSession, run_dir: str) -> DataFrame:
    """The latest outcome of every person that the run's replies have named."""
    columns = D.attempt_outcomes(empty_table(spark, RESPONSE_LOG_SCHEMA), as_datetime(None)).schema
    folder = f"{run_dir}/{OUTCOMES}"
    found = spark.read.schema(columns).parquet(folder) if path_exists(spark, folder) else empty_table(spark, columns)
    return D.logged_outcomes(found)


def current_state(spark: SparkSession, state: DataFrame, run_dir: str) -> DataFrame:
    """``state``, the one that the run sends, with the outcomes so far."""
    return D.apply_outcomes(state, outcomes_so_far(spark, run_dir))


def fold_outcomes(spark: SparkSession, state_root: str, run_dir: str, sent_version: int) -> int:
    """Write the run's outcomes into the newest state; returns the new version.

    ``sent_version`` is the state that the run sent.  Documents that a build has
    replaced since then stay pending.  Doing it again changes nothing.
    """
    table = state_table(spark, state_root)
    outcomes = D.outcomes_by_row(outcomes_so_far(spark, run_dir), table.read(sent_version)).checkpoint()
    return table.update(lambda state: D.apply_outcomes(state, outcomes, "id"))


def delivery_log_stream(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The staged state after the response log has been followed to its end."""
    state = read_table(spark, base_dir, "api_data_staging")
    run_dir = f"{checkpoint_dir(spark).rstrip('/')}/outcomes-{uuid.uuid4().hex}"
    start_outcome_stream(spark, f"{base_dir.rstrip('/')}/api_response_log*.parquet", run_dir, now, available_now=True) \
        .awaitTermination()
    return current_state(spark, state, run_dir).select(
        "id", "submission_status", "api_response", "submission_timestamp", "previous_json_payload", "previous_hash", "row_state")
