"""The anonymised release: what changes, what stays, and what is held back."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from carefeed.functions import docjson as J
from carefeed.functions import pseudonyms as P
from carefeed.functions.jsontext import replace_strings
from carefeed.plans import release as R
from carefeed.sources.schemas import STATE_SCHEMA
from carefeed.sources.tables import read_table
from tests.conftest import data_root

SECRET = "made up for the test"


def _token(value):
    """The first characters of as many hashes as it takes."""
    hashes = [hashlib.sha256(f"{SECRET}:{value}:{i}".encode()).hexdigest() for i in range(len(value) // 64 + 1)]
    return "".join(hashes)[:len(value)]


def _shape(v):
    if isinstance(v, dict):
        return {k: _shape(x) for k, x in v.items()}
    return [_shape(x) for x in v] if isinstance(v, list) else type(v).__name__


def _leaves(v, key=""):
    if isinstance(v, (dict, list)):
        for k, x in v.items() if isinstance(v, dict) else ((key, x) for x in v):
            yield from _leaves(x, k)
    else:
        yield key, v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_of_the_staged_state(spark, scratch_dir, folder):
    state = read_table(spark, os.path.join(data_root(), folder), "api_data_staging")
    stored = {r["id"]: r for r in state.collect()}
    released = {r["id"]: r for r in R.publish_release(spark, state, scratch_dir, SECRET).collect()}
    held = {r["id"]: r["paths"] for r in R.release_tables(spark, scratch_dir)[1].read().collect()}
    documents = {i: J.parse_object(r["json_payload"]) for i, r in stored.items()}
    assert released.keys() | held.keys() == {i for i, d in documents.items() if d is not None}
    assert not released.keys() & held.keys() and len(released) > 10 * len(held)
    for i, r in released.items():
        old, new = documents[i], json.loads(r["json_payload"])
        assert _shape(old) == _shape(new) and J.surviving_values(old, new) == []
        assert r["current_hash"] == hashlib.sha256(r["json_payload"].encode()).hexdigest()
        for column in ("person_id", "legacy_id"):
            assert r[column] == (None if stored[i][column] is None else _token(stored[i][column]))
        shifts = set()
        for (key, a), (_, b) in zip(_leaves(old), _leaves(new)):
            if not isinstance(a, str):
                assert a == b
            elif key.endswith("_id") or key in P.PUPIL_NUMBER_KEYS:
                assert b == _token(a)
            elif key in P.CODE_LISTS:
                assert b in P.CODE_LISTS[key]
            elif re.fullmatch(r"\d{4}-\d\d-\d\d", a):
                shifts.add((dt.date.fromisoformat(b) - dt.date.fromisoformat(a)).days)
            elif key in ("first_name", "surname", "postcode"):
                assert a != b
            else:
                assert a == b
        assert len(shifts) <= 1 and all(0 < abs(s) <= 180 for s in shifts)


def _rows(spark, *documents):
    return spark.createDataFrame([(i, f"p{i}", None, "{}", d, None, "h", None, "sent", None, "r", "new", None)
                                  for i, d in enumerate(documents)], STATE_SCHEMA)


def test_survivors_are_held_back_and_a_failed_run_keeps_the_last_release(spark, scratch_dir):
    # A number in place of an id has no token, and an escaped key is not recognised: both are found by the comparison.
    state = _rows(spark, '{"la_child_id": 12345}', r'{"s\u0075rname": "Real"}', '{"la_child_id": "12345"}', "{", "{}")
    assert {r["id"] for r in R.publish_release(spark, state, scratch_dir, SECRET).collect()} == {2, 4}
    release, quarantine = R.release_tables(spark, scratch_dir)
    assert {r["id"]: r["paths"] for r in quarantine.read().collect()} == {0: ["$.la_child_id"], 1: ["$.surname"]}
    with pytest.raises(Exception):
        R.publish_release(spark, state.withColumn("json_payload", F.raise_error(F.lit("stopped"))), scratch_dir, SECRET)
    assert release.versions() == [1] and release.read().count() == 2
    again = R.publish_release(spark, state, scratch_dir, SECRET).collect()
    assert sorted(again) == sorted(release.read(1).collect()) and release.versions() == [1, 2]


def test_only_string_values_are_replaced(spark):
    text = r'{ "a" : "x\"y", "b":[ "1" , "é\n" ],"c": {"d":null,"e":[1,"z",true,{"a":""}]}, "f" : -1.5e3, "2020-01-01": {} }'
    shown = replace_strings(F.col("t"), lambda key, value: F.concat(key, F.lit("="), F.length(value)))
    got = spark.createDataFrame([(text,), ("{}",), (None,)], "t string").select(shown).collect()
    assert got[0][0] == r'{ "a" : "a=3", "b":[ "b=1" , "b=2" ],"c": {"d":null,"e":[1,"=1",true,{"a":"a=0"}]}, "f" : -1.5e3, "2020-01-01": {} }'
    assert (got[1][0], got[2][0]) == ("{}", None)


def test_a_documents_shift_is_worked_out_once(spark):
    """Worked out per value, it would hash the person and search the whole text for every date."""
    copy = spark.createDataFrame([("{}", "p")], "t string, p string").select(P.anonymised_text(F.col("t"), F.col("p"), SECRET).alias("t"))
    plan = copy._jdf.queryExecution().optimizedPlan().toString()
    # Dates are moved in two places: for single values and for those in lists.
    assert plan.count("d{3}-") == 1 and plan.count("date_add(") == 2


def _texts(spark, expression, *texts):
    return [json.loads(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(expression(F.col("t"))).collect()]


def test_rekeyed_identifiers_keep_length_and_equality(spark):
    doc = {"la_child_id": "12345", "child_details": {"unique_pupil_number": "A" * 130, "sex": "M"}, "old_id": ["12345", None, "é\\n"],
           "social_care_episodes": [{"social_care_episode_id": "12345", "n_id": 3, "empty_id": ""}]}
    got = _texts(spark, lambda t: P.rekeyed_text(t, SECRET), json.dumps(doc))[0]
    doc["la_child_id"] = doc["social_care_episodes"][0]["social_care_episode_id"] = _token("12345")
    doc["child_details"]["unique_pupil_number"] = _token("A" * 130)
    doc["old_id"] = [_token("12345"), None, _token("é\\n")]
    assert got == doc


def test_dates_of_a_document_move_together(spark):
    pairs = [("2020-02-29", "2020-03-10"), ("9999-12-31", "2020-01-01"), ("0001-01-01", "0001-02-01"), ("0001-01-01", "9999-12-31")]
    moved = _texts(spark, lambda t: P.scrambled_text(t, F.lit("p"), SECRET, 30),
                   *[json.dumps({"start": a, "end": b, "a_id": "2020-01-01", "note": "2020-13-01"}) for a, b in pairs])
    for new, (a, b) in zip(moved, pairs):
        shifts = [(dt.date.fromisoformat(new[k]) - dt.date.fromisoformat(old)).days for k, old in (("start", a), ("end", b))]
        assert 0 < abs(shifts[0]) <= 30 and (shifts[0] == shifts[1] or b == new["end"] == "9999-12-31")
        assert (new["a_id"], new["note"]) == ("2020-01-01", "2020-13-01")
