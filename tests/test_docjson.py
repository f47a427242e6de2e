"""Per-document JSON helpers: diffs, deltas, markers and pseudonymisation."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from carefeed.functions import docjson as J


def test_keyed_delta_keeps_stub_and_new_item():
    prev = [{"social_care_episode_id": "e1", "referral_date": "2025-05-01",
             "care_worker_details": [{"worker_id": "w1", "start_date": "2025-05-02"}], "purge": False}]
    curr = json.loads(json.dumps(prev))
    curr[0]["care_worker_details"].append({"worker_id": "w2", "start_date": "2025-09-01"})
    got = J.keyed_array_diff(curr, prev, "social_care_episodes")
    assert got == [{"social_care_episode_id": "e1", "purge": False,
                    "care_worker_details": [{"worker_id": "w1"}, {"worker_id": "w2", "start_date": "2025-09-01"}]}]


def test_removed_keys_are_not_reported_and_new_arrays_come_whole():
    assert J.object_diff({"a": 1}, {"a": 1, "b": 2}) == {}
    assert J.object_diff({"f": ["1A", "2B"]}, {"f": ["1A"]}, keyed_arrays=True) == {"f": ["1A", "2B"]}
    assert J.object_diff({"x": {"y": 1, "z": 2}}, {"x": {"y": 1, "z": 3}}) == {"x": {"z": 2}}


def test_booleans_are_not_numbers():
    assert not J.same(True, 1) and J.same(1, 1.0) and not J.same("1", 1)


def test_repeated_ids_match_the_first():
    prev = [{"worker_id": "w", "start_date": "a"}, {"worker_id": "w", "start_date": "b"}]
    curr = [{"worker_id": "w", "start_date": "b"}]
    assert J.keyed_array_diff(curr, prev, "care_worker_details") == [{"start_date": "b", "worker_id": "w"}]


def test_delta_outcomes():
    a = '{"la_child_id":"1","mis_child_id":"L","child_details":{"sex":"M"},"x":1}'
    b = '{"la_child_id":"1","mis_child_id":"L","child_details":{"sex":"M"},"x":2}'
    assert J.delta_outcome(a, a, "updated") == ("identical", None)
    assert J.delta_outcome(a, "[1]", "updated") == ("error", None)
    out, partial = J.delta_outcome(a, b, "Deleted")
    assert out == "tombstone" and json.loads(partial) == {"la_child_id": "1", "mis_child_id": "L", "purge": True}
    out, partial = J.delta_outcome(a, b, "updated")
    assert out == "delta" and json.loads(partial) == {"la_child_id": "1", "mis_child_id": "L",
                                                      "child_details": {"sex": "M"}, "x": 1}


def test_payload_reasons():
    assert J.payload_reason("  ") == "blank_payload"
    assert J.payload_reason('{"a":1} x') == "invalid_json"
    assert J.payload_reason("[1]") == "invalid_json"
    assert J.payload_reason(" {} ") == "empty_object"
    assert J.payload_reason(' {"a":1}\n') is None


def _model_keyed(curr, prev):
    """A direct restatement of the keyed-array rule, used as a brute-force check."""
    out = []
    for item in curr:
        key = next((k for k in item if k.endswith("_id")), None) if isinstance(item, dict) else None
        match = next((p for p in prev if key and isinstance(p, dict) and key in p and J.same(p[key], item[key])), None)
        if match is None:
            out.append(item)
        else:
            d = {k: v for k, v in item.items() if k not in match or not J.same(v, match[k])}
            d[key] = item[key]
            out.append(d)
    return out


flat_items = st.lists(st.fixed_dictionaries({"item_id": st.sampled_from(["a", "b", "c"]),
                                             "v": st.integers(0, 2)}), max_size=4)


@settings(max_examples=200, deadline=None)
@given(flat_items, flat_items)
def test_keyed_diff_matches_model_on_flat_items(curr, prev):
    assert J.keyed_array_diff(curr, prev, "other") == _model_keyed(curr, prev)


def test_removed_items_once_per_array():
    prev = {"social_care_episodes": [{"social_care_episode_id": "e1",
                                      "child_in_need_plans": [{"child_in_need_plan_id": "p1"},
                                                              {"child_in_need_plan_id": "p1"}]},
                                     {"social_care_episode_id": "e2"}]}
    curr = {"social_care_episodes": [{"social_care_episode_id": "e1", "child_in_need_plans": []}]}
    got = J.removed_items(curr, prev)
    assert ("social_care_episodes", None, "social_care_episode_id", "e2") in got
    assert got.count(("child_in_need_plans", "e1", "child_in_need_plan_id", "p1")) == 1


def test_surviving_values_paths():
    a = {"la_child_id": "1", "child_details": {"postcode": "AB1", "sex": "M"}, "xs": [{"surname": "S"}]}
    b = {"la_child_id": "2", "child_details": {"postcode": "AB1", "sex": "M"}, "xs": [{"surname": "S"}]}
    assert sorted(J.surviving_values(a, b)) == [("$.child_details.postcode", '"AB1"'), ("$.xs[0].surname", '"S"')]


def test_random_documents_diff_against_themselves_is_empty():
    rnd = random.Random(3)
    for _ in range(50):
        doc = {"k%d" % i: rnd.choice([1, "x", None, [1, 2], {"a": rnd.randint(0, 3)}]) for i in range(5)}
        assert J.object_diff(doc, json.loads(json.dumps(doc)), keyed_arrays=True) == {}


# Made-up documents that are valid JSON but hard to write or to walk.
HALF_EMOJI = '{"la_child_id":"\\ud83d","x_id":"\\ud83d","first_name":"\\ud83d"}'
DEEP = '{"a":' + "[" * 5000 + "]" * 5000 + "}"
HUGE = '{"a":1e400}'


def test_hard_documents_never_stop_a_job():
    for text in (HALF_EMOJI, DEEP, HUGE, "[" * 100_000):
        outcome, partial = J.delta_outcome(text, '{"a":0}', "updated")
        assert outcome == ("delta" if text is HALF_EMOJI else "error")
        assert partial is None or partial.encode() and json.loads(partial)
        assert J.payload_reason(text) in (None, "invalid_json")
    doc = J.parse_object(HALF_EMOJI)
    assert [v for _, v in J.surviving_values(doc, doc)] and J.dumps(J.tombstone(doc)).encode()
    gone = J.removed_items({"social_care_episodes": []}, {"social_care_episodes": [doc]})
    assert gone and all(x is None or x.encode() for row in gone for x in row)
