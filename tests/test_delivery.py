"""Batching, reply reconciliation and delivery cycles against an in-process service."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from pyspark.sql import functions as F

from carefeed.operators import delivery as D
from carefeed.plans.delivery import pending_frame, run_tables, submission_cycle
from carefeed.sources.schemas import RESPONSE_LOG_SCHEMA, STATE_SCHEMA

NOW = dt.datetime(2026, 9, 30, 3, 0, 0)


def _ready(spark, n):
    return spark.range(1, n + 1).select(F.col("id"), F.col("id").cast("string").alias("person_id"),
                                        F.concat(F.lit('{"n":'), F.col("id").cast("string"), F.lit("}")).alias("payload")) \
        .repartition(5)


def test_batches_of_201_in_one_shard(spark):
    b = D.make_batches(_ready(spark, 201), size=100, shards=1).collect()
    sizes = sorted(len(r["record_ids"]) for r in b)
    assert sizes == [1, 100, 100]
    ids = [i for r in b for i in r["record_ids"]]
    assert sorted(ids) == list(range(1, 202))
    for r in b:
        assert [x["n"] for x in json.loads(r["body"])] == r["record_ids"]


def test_batches_per_shard_only_last_short(spark):
    b = D.make_batches(_ready(spark, 1000), size=64, shards=3).collect()
    assert sorted(i for r in b for i in r["record_ids"]) == list(range(1, 1001))
    assert max(len(r["record_ids"]) for r in b) <= 64
    assert len({r["batch_id"] for r in b}) == len(b)
    short = [r for r in b if len(r["record_ids"]) < 64]
    assert len(short) <= 3


def _log(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_LOG_SCHEMA)


def test_receipts_pair_by_position(spark):
    t = dt.datetime(2026, 9, 30, 2, 0)
    log = _log(spark, [
        (1, 1, ["a", "b", "c"], 200, json.dumps(["2026-01-02_03:04:05.12_abc.json", "bad_token",
                                                 "2026-01-02_03:04:05_x"]), t),
        (2, 1, ["c"], 200, '{"x": 1}', t),
        (3, 1, ["d", "e"], 200, '["only-one"]', t),
        (4, 1, ["f"], 200, "<html>", t),
    ])
    got = {(r["batch_id"], r["position"]): r for r in D.receipt_outcomes(log, NOW).collect()}
    assert got[(1, 0)]["receipt"] == "abc.json"
    assert got[(1, 0)]["received_at"] == dt.datetime(2026, 1, 2, 3, 4, 5, 120000)
    assert got[(1, 1)]["receipt"] == "token" and got[(1, 1)]["received_at"] == NOW
    assert got[(1, 2)]["receipt"] == "x" and got[(1, 2)]["received_at"] == NOW
    assert got[(2, 0)]["status"] == "error" and got[(2, 0)]["message"] == "Invalid JSON structure from API"
    assert got[(3, 0)]["message"] == "Response count mismatch"
    assert got[(4, 0)]["message"] == "Invalid JSON response: <html>"


def test_errors_name_only_listed_positions(spark):
    t = dt.datetime(2026, 9, 30, 2, 0)
    log = _log(spark, [(7, 1, ["a", "b", "c"], 500, "x", t), (7, 2, ["a", "b", "c"], 400, '{"errors":["[1] bad"]}', t),
                       (7, 2, ["a", "b", "c"], 400, '{"errors":["[1] bad"]}', t)])
    rows = sorted(D.error_rows(log).collect(), key=lambda r: r["position"])
    assert [r["named"] for r in rows] == [False, True, False]
    assert rows[0]["message"] == "API error (400): Malformed Payload — Record valid but batch failed"
    assert rows[1]["message"].endswith('{"errors":["[1] bad"]}')
    profile = D.attempt_profile(log).first()
    assert (profile["attempts"], profile["final_status"], profile["records"]) == (2, 400, 3)


def _state(spark, n):
    rows = [(i, f"p{i}", None, None, json.dumps({"la_child_id": f"p{i}", "v": i}), None, f"h{i}", None,
             "Pending" if i % 3 else "error", None, None, "new", None) for i in range(1, n + 1)]
    rows.append((n + 1, " ", None, None, "{}", None, "h", None, "pending", None, None, "new", None))
    rows.append((n + 2, "q", None, None, "[1]", None, "h", None, "pending", None, None, "new", None))
    return spark.createDataFrame(rows, STATE_SCHEMA)


def _service(fail_first_records=()):
    """A made-up receiving service: fails batches holding any listed record, acknowledges the rest."""
    bad = set(fail_first_records)

    def post(body):
        items = json.loads(body)
        if any(x.get("la_child_id") in bad for x in items):
            return 400, "[0] rejected"
        return 200, json.dumps([f"2026-09-30_02:00:00.5_r-{x['la_child_id']}" for x in items])
    return post


def test_reasons_for_rejects(spark):
    p = {r["id"]: r["reason"] for r in pending_frame(_state(spark, 3), "full").collect()}
    assert p[4] == "blank_id" and p[5] == "invalid_json" and p[1] is None


def test_failed_batch_resent_next_cycle_acknowledged_not(spark, scratch_dir):
    def clock():
        return NOW
    state = _state(spark, 250)
    s1, log1 = submission_cycle(spark, state, _service({"p1"}), f"{scratch_dir}/c1", size=100, now=NOW, clock=clock,
                                policy=D.DeliveryPolicy(attempts=1, per_second=None))
    st1 = {r["person_id"]: r for r in s1.collect()}
    statuses = {r["submission_status"] for r in st1.values()}
    assert "sent" in statuses and "error" in statuses
    assert st1["p1"]["submission_status"] == "error"
    sent_before = {p for p, r in st1.items() if r["submission_status"] == "sent"}
    assert all(st1[p]["previous_hash"] == st1[p]["current_hash"] for p in sent_before)
    s2, log2 = submission_cycle(spark, s1, _service(), f"{scratch_dir}/c2", size=100, now=NOW, clock=clock)
    resent = {p for r in log2.collect() for p in r["person_ids"]}
    assert "p1" in resent and not (resent & sent_before)
    st2 = {r["person_id"]: r["submission_status"] for r in s2.collect()}
    assert st2["p1"] == "sent"


def _posting_service(folder, dies_at=None):
    """A made-up service that notes every post in ``folder``; a post with record ``dies_at`` kills its task."""
    def post(body):
        items = json.loads(body)
        if dies_at and any(x.get("la_child_id") == dies_at for x in items):
            raise KeyboardInterrupt("the sender was stopped")
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write(",".join(x["la_child_id"] for x in items))
        return 200, json.dumps([f"2026-09-30_02:00:00.5_r-{x['la_child_id']}" for x in items])
    return post


def _posted(folder):
    return [frozenset(open(os.path.join(folder, f)).read().split(",")) for f in os.listdir(folder)]


def test_stopped_run_goes_on_where_it_stopped(spark, scratch_dir):
    posts = os.path.join(scratch_dir, "posts")
    os.makedirs(posts)
    state = _state(spark, 95)
    run = dict(work_dir=f"{scratch_dir}/run", size=10, wave=2, now=NOW, clock=lambda: NOW, tasks=1,
               policy=D.DeliveryPolicy(per_second=None))
    for person in ("p55", "p75"):  # stops twice, further on each time
        with pytest.raises(Exception, match="stopped"):
            submission_cycle(spark, state, _posting_service(posts, dies_at=person), **run)
        batches, responses = run_tables(spark, run["work_dir"])
        acknowledged = {r["batch_id"] for r in responses.read_all().collect()}
        assert 0 < len(acknowledged) < batches.read().count()
    new_state, log = submission_cycle(spark, state, _posting_service(posts), **run)
    assert {r["person_id"]: r["submission_status"] for r in new_state.collect() if r["id"] <= 95} == \
        {f"p{i}": "sent" for i in range(1, 96)}
    again = [b for b in set(_posted(posts)) if _posted(posts).count(b) > 1]
    assert len(again) <= 2  # of each unfinished wave of two batches, what was posted before the stop
    before = len(_posted(posts))
    submission_cycle(spark, state, _posting_service(posts), **run)
    assert len(_posted(posts)) == before


def test_resumed_attempts_are_numbered_on(spark, scratch_dir):
    run = dict(work_dir=f"{scratch_dir}/run", now=NOW, clock=lambda: NOW)
    state = _state(spark, 5)
    submission_cycle(spark, state, lambda body: (503, "busy"), policy=D.DeliveryPolicy(attempts=1, per_second=None), **run)
    new_state, log = submission_cycle(spark, state, _service(), policy=D.DeliveryPolicy(per_second=None), **run)
    assert sorted((r["attempt"], r["http_status"]) for r in log.collect()) == [(1, 503), (2, 200)]
    assert {r["submission_status"] for r in new_state.filter("id <= 5").collect()} == {"sent"}


def test_outcomes_go_to_the_rows_that_were_sent(spark, scratch_dir):
    # One person on two state rows with different documents, and one whose document changes while it is sent.
    rows = [(1, "p", None, None, '{"la_child_id":"p","v":1}', None, "h1", None, "pending", None, None, "new", None),
            (2, "p", None, None, '{"la_child_id":"p","v":2}', None, "h2", None, "error", None, None, "new", None),
            (3, "q", None, None, '{"la_child_id":"q"}', None, "h3", None, "pending", None, None, "new", None)]
    state = spark.createDataFrame(rows, STATE_SCHEMA)
    new_state, log = submission_cycle(spark, state, _service(), f"{scratch_dir}/run", now=NOW, clock=lambda: NOW)
    assert {r["id"]: r["submission_status"] for r in new_state.collect()} == {1: "sent", 2: "sent", 3: "sent"}
    later = state.withColumn("current_hash", F.when(F.col("id") == 3, "newer").otherwise(F.col("current_hash")))
    batches, responses = run_tables(spark, f"{scratch_dir}/run")
    got = D.apply_outcomes(later, D.row_outcomes(log, batches.read(), NOW), "id").collect()
    assert {r["id"]: r["submission_status"] for r in got} == {1: "sent", 2: "sent", 3: "pending"}


def _bodies(spark, folder):
    return [x for r in run_tables(spark, folder)[0].read().collect() for x in json.loads(r["body"])]


def test_deletions_are_sent_as_deletions(spark, scratch_dir):
    live = '{"la_child_id":"d","mis_child_id":"m","child_details":{"sex":"F"}}'
    rows = [(1, "d", None, live, live, None, "h", "h", "pending", None, None, "Deleted", None),
            (2, "e", None, None, live, None, "h", None, "error", None, None, " deleted", None)]
    for mode in ("delta", "full"):
        state = spark.createDataFrame(rows, STATE_SCHEMA)
        new_state, _ = submission_cycle(spark, state, _service(), f"{scratch_dir}/{mode}", mode=mode, now=NOW, clock=lambda: NOW)
        assert _bodies(spark, f"{scratch_dir}/{mode}") == [{"la_child_id": "d", "mis_child_id": "m", "purge": True}] * 2
        assert {r["submission_status"] for r in new_state.collect()} == {"sent"}
        assert {r["json_payload"] for r in new_state.collect()} == {live}


def test_deletions_that_name_nobody_are_not_sent(spark, scratch_dir):
    rows = [(1, "d", None, "{cut", '{"child_details":{}}', None, "h", "h", "pending", None, None, "deleted", None)]
    for mode in ("delta", "full"):
        state = spark.createDataFrame(rows, STATE_SCHEMA)
        new_state, log = submission_cycle(spark, state, _service(), f"{scratch_dir}/{mode}", mode=mode, now=NOW, clock=lambda: NOW)
        assert log.count() == 0 and new_state.first()["submission_status"] == "pending"


def test_delta_run_sends_every_readable_document(spark, sf_dir, scratch_dir):
    from carefeed.functions import docjson as J
    from carefeed.sources.tables import read_table
    state = read_table(spark, sf_dir, "api_data_staging")
    policy = D.DeliveryPolicy(per_second=None)
    submission_cycle(spark, state, _service(), f"{scratch_dir}/run", mode="delta", now=NOW, clock=lambda: NOW, policy=policy)
    sent = {i for r in run_tables(spark, f"{scratch_dir}/run")[0].read().collect() for i in r["record_ids"]}
    queued = [r for r in state.collect() if (r["submission_status"] or "").strip(" ").lower() in ("pending", "error")
              and (r["person_id"] or "").strip(" ")]
    sendable = {r["id"] for r in queued if J.parse_object(r["json_payload"])}
    assert sendable and sendable <= sent


def test_rate_is_shared_by_all_posters(spark):
    batches = spark.range(40).selectExpr("id AS batch_id", "array(id) AS record_ids", "array('p') AS person_ids",
                                         "array('h') AS hashes", "'[]' AS body")
    times = D.deliver(batches, lambda body: (200, "[]"), D.DeliveryPolicy(per_second=20.0)).collect()
    at = sorted(r["sent_at"] for r in times)
    assert (at[-1] - at[0]).total_seconds() > 1.0


def test_reconciliation_options(spark):
    t = dt.datetime(2026, 9, 30, 2, 0)
    log = _log(spark, [(1, 1, ["a"], 200, json.dumps(["2026-01-02_03:04:05.12_abc.json"]), t),
                       (2, 1, ["b", "c"], 200, '["only-one"]', t)])
    got = {r["person_id"]: r for r in D.receipt_outcomes(log, NOW, strip_json_suffix=True,
                                                         count_mismatch="ignore").collect()}
    assert got["a"]["receipt"] == "abc" and set(got) == {"a"}


def test_policy_waits():
    assert D.DEFAULT_POLICY.wait(1) == 5.0 and D.DEFAULT_POLICY.wait(2) == 10.0 and D.DEFAULT_POLICY.wait(4) == 30.0
    assert D.CAUTIOUS_POLICY.wait(1, 429, retry_after=7) == 7.0
    assert D.CAUTIOUS_POLICY.wait(5, 403, retry_after=500) == 120.0
    assert D.DEFAULT_POLICY.should_retry(429) and not D.DEFAULT_POLICY.should_retry(500)
    assert D.CAUTIOUS_POLICY.should_retry(500) and not D.CAUTIOUS_POLICY.should_retry(413)


def test_retry_after_is_honoured(spark):
    waits = []

    def service(body):
        # A made-up service that always asks to retry after 2 seconds.
        return 429, "slow down", 2

    batches = spark.createDataFrame([(1, [1], ["p"], ["h"], '[{"a":1}]')],
                                    "batch_id bigint, record_ids array<bigint>, person_ids array<string>, "
                                    "hashes array<string>, body string")
    log = D.deliver(batches, service, D.DeliveryPolicy(attempts=3), clock=lambda: NOW,
                    sleep=waits.append).collect()
    assert [r["attempt"] for r in log] == [1, 2, 3] and all(r["http_status"] == 429 for r in log)


def _particular_service(bad, names):
    """A made-up receiving service that refuses batches with a bad record, naming the first one or none."""
    def post(body, ids):
        found = [i for i, n in enumerate(ids) if n in bad]
        if found:
            return 400, f"[{found[0]}] invalid" if names else "Bad Request"
        return 200, json.dumps([f"2026-09-30_02:00:00.5_r-{x['la_child_id']}" for x in json.loads(body)])
    return post


@pytest.mark.parametrize("names", [True, False])
@pytest.mark.parametrize("size", [1, 7, 100])
def test_refused_records_do_not_hold_up_their_batch(spark, scratch_dir, names, size):
    bad = {3, 4, 5, 20}
    state = _state(spark, 30)
    new_state, log = submission_cycle(spark, state, _particular_service(bad, names), scratch_dir, now=NOW, clock=lambda: NOW, size=size,
                                      policy=D.DeliveryPolicy(per_second=None), isolate=True, with_ids=True)
    rows = {r["id"]: r for r in new_state.collect()}
    for i in range(1, 31):
        if i in bad:
            assert rows[i]["submission_status"] == "error" and rows[i]["api_response"].startswith("API error (400): Malformed Payload")
        else:
            assert (rows[i]["submission_status"], rows[i]["api_response"]) == ("sent", f"r-p{i}")
    accepted = [p for r in log.collect() if r["http_status"] == 200 for p in r["person_ids"]]
    assert len(accepted) == len(set(accepted)) == 26
    # Everything is settled, so the run has nothing to resume.
    posts = log.count()
    submission_cycle(spark, state, None, scratch_dir, now=NOW, isolate=True)
    assert run_tables(spark, scratch_dir)[1].read_all().count() == posts


def test_a_stopped_isolating_run_posts_open_records_only(spark, scratch_dir):
    state = _state(spark, 9)
    calls = []

    def failing(body, ids):
        """Refuses record 2, then is out of order."""
        calls.append(ids)
        return (400, "[1] invalid") if len(calls) == 1 else (503, "down")

    options = dict(now=NOW, clock=lambda: NOW, policy=D.DeliveryPolicy(per_second=None), isolate=True, with_ids=True)
    submission_cycle(spark, state, failing, scratch_dir, **options)
    new_state, log = submission_cycle(spark, state, _particular_service({2}, True), scratch_dir, **options)
    last = log.orderBy(F.desc("attempt")).first()
    assert last["http_status"] == 200 and last["person_ids"] == [f"p{i}" for i in (1, 3, 4, 5, 6, 7, 8, 9)]
    assert {r["id"] for r in new_state.where("submission_status = 'error'").collect()} == {2}


def test_array_items_keep_their_text():
    items = ['{"a": "], [\\" ,"}', "{}", '{"b":[1, 2]}']
    assert D.array_items(f"[{items[0]} , {items[1]},{items[2]}]") == items and D.array_items("[]") == []
