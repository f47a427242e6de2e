"""Document comparison queries over a small state table, with results worked out by hand.  All people are made up."""

from __future__ import annotations

import json

import pytest

from carefeed.plans import checks, deltas, pseudonymise
from carefeed.sources.schemas import STATE_SCHEMA

BEFORE = {
    "la_child_id": "c1", "mis_child_id": "m1", "child_details": {"first_name": "Ann", "sex": "F", "postcode": "AB1 2CD"},
    "social_care_episodes": [
        {"social_care_episode_id": "e1", "closure_date": None,
         "child_in_need_plans": [{"child_in_need_plan_id": "p1", "end_date": None}, {"child_in_need_plan_id": "p2"}],
         "child_and_family_assessments": [{"factors": ["1A"]}]},
        {"social_care_episode_id": "e2", "child_looked_after_placements": []},
        {"social_care_episode_id": "e1", "closure_date": "2020-01-01"},
    ],
}
AFTER = {
    "la_child_id": "c1", "mis_child_id": "m1", "child_details": {"first_name": "Anna", "sex": "F", "postcode": "AB1 2CD"},
    "social_care_episodes": [
        {"social_care_episode_id": "e1", "closure_date": "2026-01-02",
         "child_in_need_plans": [{"child_in_need_plan_id": "p1", "end_date": "2026-01-01"}],
         "child_and_family_assessments": [{"factors": ["1A", "2B"]}]},
        {"social_care_episode_id": "e3"},
    ],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    texts = [(json.dumps(AFTER), json.dumps(BEFORE)), (json.dumps(BEFORE), json.dumps(BEFORE)), ("[1]", json.dumps(BEFORE)),
             ('{"a":1,"b":true,"c":[1,2.0]}', '{"a":1.0,"b":1,"c":[1.0,2],"d":0}'),
             ('{"x":"\\ud83d"}', '{"x":1e400}'), ("[" * 9000, json.dumps(BEFORE))]
    rows = [(i, f"p{i}", None, old, new, None, None, None, "pending", None, None, "updated", None)
            for i, (new, old) in enumerate(texts)]
    spark.createDataFrame(rows, STATE_SCHEMA).write.parquet(f"{folder}/api_data_staging.parquet")
    return folder


def test_object_diff(spark, base):
    got = {r["id"]: json.loads(r["diff"]) for r in deltas.object_diff(spark, base).collect()}
    assert got == {0: {"child_details": {"first_name": "Anna"}, "social_care_episodes": AFTER["social_care_episodes"]},
                   1: {}, 3: {"b": True}}


def test_keyed_array_diff(spark, base):
    got = {r["id"]: json.loads(r["episodes"]) for r in deltas.keyed_array_diff(spark, base).collect()}
    assert got == {0: [
        {"social_care_episode_id": "e1", "closure_date": "2026-01-02", "purge": False,
         "child_in_need_plans": [{"child_in_need_plan_id": "p1", "end_date": "2026-01-01", "purge": False}],
         "child_and_family_assessments": [{"factors": ["1A", "2B"]}]},
        {"social_care_episode_id": "e3"}]}


def test_purge_removed_items(spark, base):
    got = sorted(map(tuple, deltas.purge_removed_items(spark, base).collect()), key=str)
    assert got == [(0, "child_in_need_plans", "e1", "child_in_need_plan_id", "p2"),
                   (0, "social_care_episodes", None, "social_care_episode_id", "e2")]


def test_unchanged_values(spark, base):
    got = {tuple(r) for r in pseudonymise.unchanged_values(spark, base).collect() if r["id"] == 0}
    assert got == {(0, "$.la_child_id", '"c1"'), (0, "$.mis_child_id", '"m1"'), (0, "$.child_details.postcode", '"AB1 2CD"')}


def test_delta_outcomes_count_bad_rows(spark, base):
    got = {r["id"]: r["outcome"] for r in deltas.prepare_deltas(spark, base).collect()}
    assert got == {0: "delta", 1: "identical", 2: "error", 3: "delta", 4: "error", 5: "error"}
    assert tuple(deltas.delta_stats(spark, base).first()) == (6, 1, 0, 2, 3)


def test_section_profile_counts_absent_sections_as_none(spark, base):
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert {r["sdq_count"] for r in deltas.section_profile(spark, base).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_document_rule_check(spark, tmp_path):
    doc = {"la_child_id": "a b", "child_details": {"unique_pupil_number": "A123456789012  ", "postcode": "AB12 3CDE"},
           "social_care_episodes": [{"care_worker_details": [{"worker_id": "w" * 13}], "referral_source": "1A ",
                                     "care_leavers": {"activity": "f1 ", "accommodation": "Z"}, "start_reason": 12}]}
    texts = [json.dumps(doc), '{"x_id":"fine_1-"}', '{"x_id":"line\\n","unique_pupil_number":"short"}', "[]"]
    rows = [(i, f"p{i}", None, None, t, None, None, None, "pending", None, None, "new", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, STATE_SCHEMA).write.parquet(f"{tmp_path}/api_data_staging.parquet")
    got = {r["id"]: (r["valid"], [tuple(v) for v in r["violations"]]) for r in checks.document_rule_check(spark, str(tmp_path)).collect()}
    leavers, worker = "$.social_care_episodes[0].care_leavers", "$.social_care_episodes[0].care_worker_details[0].worker_id"
    assert got == {
        0: (False, [("$.child_details.postcode", "length", "AB12 3CDE"), ("$.la_child_id", "pattern", "a b"),
                    (f"{leavers}.accommodation", "code", "Z"), (worker, "length", "w" * 13)]),
        1: (True, []),
        2: (False, [("$.unique_pupil_number", "format", "short"), ("$.x_id", "pattern", "line\n")])}
