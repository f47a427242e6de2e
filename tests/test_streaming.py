"""Outcomes are recorded while response logs land, and folded into the state afterwards."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from carefeed.operators.statemachine import apply_rebuilds
from carefeed.plans.delivery import APPLY_DELIVERY_OUTCOMES_SQL, apply_delivery_outcomes
from carefeed.sources.schemas import RESPONSE_LOG_SCHEMA, STATE_SCHEMA
from carefeed.sources.state import state_table
from carefeed.sources.tables import read_table
from carefeed.streaming import outcomes as O
from tests.conftest import data_root
from tests.oracle import assert_same

NOW = dt.datetime(2026, 9, 30)


def _follow(spark, log_dir, run_dir):
    query = O.start_outcome_stream(spark, log_dir, run_dir, NOW, available_now=True)
    assert query.awaitTermination(200)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_followed_log_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(O.delivery_log_stream(spark, base), base, APPLY_DELIVERY_OUTCOMES_SQL)


def test_order_repeats_and_restarts_change_nothing(spark, sf_dir, scratch_dir):
    log = read_table(spark, sf_dir, "api_response_log")
    state = read_table(spark, sf_dir, "api_data_staging")
    logs, run = f"{scratch_dir}/logs", f"{scratch_dir}/run"
    # Later attempts land first, some rows land twice, and the query stops after each part.
    for part, rows in enumerate(["attempt > 1", "batch_id % 3 = 0", "batch_id % 2 = 0", "attempt = 1"]):
        log.where(rows).write.parquet(f"{logs}/part{part}")
        _follow(spark, f"{logs}/*", run)
    columns = ["id", "submission_status", "api_response", "submission_timestamp", "previous_json_payload", "previous_hash", "row_state"]
    got = sorted(map(tuple, O.current_state(spark, state, run).select(columns).collect()), key=repr)
    assert got == sorted(map(tuple, apply_delivery_outcomes(spark, sf_dir, NOW).collect()), key=repr)


def _state(spark, *hashes):
    rows = [(i, f"p{i}", None, None, "{}", None, h, None, "pending", None, None, "new", None) for i, h in enumerate(hashes)]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def test_state_follows_before_any_reply(spark, scratch_dir):
    assert O.current_state(spark, _state(spark, "h"), scratch_dir).first()["submission_status"] == "pending"


def test_folding_spares_documents_rebuilt_meanwhile(spark, scratch_dir):
    table = state_table(spark, scratch_dir)
    sent = table.write(_state(spark, "h0", "h1"))
    replies = [(1, 1, ["p0", "p1"], 200, json.dumps(["2026-09-30_02:00:00.0_a", "b"]), NOW)]
    spark.createDataFrame(replies, RESPONSE_LOG_SCHEMA).write.parquet(f"{scratch_dir}/logs/1")
    _follow(spark, f"{scratch_dir}/logs/*", f"{scratch_dir}/run")
    new = spark.createDataFrame([(1, '{"new":1}', "h9", False)], "id long, json_payload string, current_hash string, deleted boolean")
    table.update(lambda state: apply_rebuilds(state, new, NOW))
    for _ in range(2):
        O.fold_outcomes(spark, scratch_dir, f"{scratch_dir}/run", sent)
        rows = {r["id"]: r for r in table.read().collect()}
        assert (rows[0]["submission_status"], rows[0]["previous_hash"], rows[0]["api_response"]) == ("sent", "h0", "a")
        assert (rows[1]["submission_status"], rows[1]["previous_hash"], rows[1]["api_response"]) == ("pending", "h1", "b")
    assert table.versions() == [1, 2, 3, 4]
