"""Per-document jobs over the stored state table, checked row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from carefeed.plans import deltas, delivery, pseudonymise
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _staging(folder):
    return pq.read_table(os.path.join(data_root(), folder, "api_data_staging.parquet")).to_pylist()


def _obj(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_section_profile(spark, folder):
    want = {}
    for r in _staging(folder):
        d = _obj(r["json_payload"])
        if d is None:
            continue
        hw = d.get("health_and_wellbeing") or {}
        sdq = hw.get("sdq_assessments") if isinstance(hw, dict) else None
        eps = d.get("social_care_episodes") or []
        s47 = [x for e in eps if isinstance(e, dict) for x in (e.get("section_47_assessments") or [])]
        first = eps[0] if eps else None
        want[r["id"]] = (len(sdq) if isinstance(sdq, list) else 0, len(s47),
                         any(isinstance(x, dict) and x.get("icpc_date") is not None for x in s47),
                         isinstance(first, dict) and first.get("adoption") is not None)
    got = {r["id"]: (r["sdq_count"], r["s47_count"], r["has_conference"], r["first_episode_adoption"])
           for r in deltas.section_profile(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("mode", ["full", "delta"])
def test_pending_reasons(spark, folder, mode):
    want = {}
    for r in _staging(folder):
        if (r["submission_status"] or "").strip().lower() not in ("pending", "error"):
            continue
        text = r["json_payload"] if mode == "full" else r["partial_json_payload"]
        if r["person_id"] is None or r["person_id"].strip(" ") == "":
            reason = "blank_id"
        elif text is None or text.strip() == "":
            reason = "blank_payload"
        elif _obj(text) is None:
            reason = "invalid_json"
        elif not _obj(text):
            reason = "empty_object"
        else:
            reason = None
        want[r["id"]] = (reason, reason is None, text.strip() if text is not None else None)
    got = {r["id"]: (r["reason"], r["ready"], r["payload"])
           for r in delivery.pending_ready_and_rejected(spark, os.path.join(data_root(), folder), mode).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tombstones(spark, folder):
    want = {}
    for r in _staging(folder):
        if (r["row_state"] or "").strip().lower() != "deleted":
            continue
        p = _obj(r["previous_json_payload"]) or {}
        want[r["id"]] = {"la_child_id": p.get("la_child_id"), "mis_child_id": p.get("mis_child_id"), "purge": True}
    got = {r["id"]: json.loads(r["tombstone"]) for r in deltas.tombstones(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_deltas_rows_and_outcomes(spark, folder):
    rows = [r for r in _staging(folder) if r["json_payload"] is not None and r["previous_json_payload"] is not None
            and r["row_state"] is not None and r["row_state"].lower() != "unchanged"]
    got = {r["id"]: r for r in deltas.prepare_deltas(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == {r["id"] for r in rows}
    for r in rows:
        g = got[r["id"]]
        if r["json_payload"] == r["previous_json_payload"]:
            assert g["outcome"] == "identical" and g["partial"] is None
        elif _obj(r["json_payload"]) is None or _obj(r["previous_json_payload"]) is None:
            assert g["outcome"] == "error"
        elif r["row_state"].lower() == "deleted":
            assert g["outcome"] == "tombstone" and json.loads(g["partial"])["purge"] is True
        else:
            cur = _obj(r["json_payload"])
            part = json.loads(g["partial"])
            assert g["outcome"] == "delta"
            for k in ("la_child_id", "mis_child_id", "child_details"):
                if k in cur:
                    assert part[k] == cur[k]
            assert set(part) <= set(cur)
    stats = deltas.delta_stats(spark, os.path.join(data_root(), folder)).first()
    assert stats["checked"] == stats["identical"] + stats["tombstones"] + stats["deltas"] + stats["errors"] == len(rows)


def _leaves(v, key=None, out=None):
    out = [] if out is None else out
    if isinstance(v, dict):
        for k, x in v.items():
            _leaves(x, k, out)
    elif isinstance(v, list):
        for x in v:
            _leaves(x, key, out)
    else:
        out.append((key, v))
    return out


def test_rekey_laws(spark):
    folder = os.path.join(data_root(), "sf0.01")
    src = {r["id"]: _obj(r["json_payload"]) for r in _staging("sf0.01")}
    got = {r["id"]: json.loads(r["json_payload"]) for r in pseudonymise.rekey_documents(spark, folder, "k").collect()}
    assert set(got) == {i for i, d in src.items() if d is not None}
    mapping = {}
    for i, doc in got.items():
        before, after = _leaves(src[i]), _leaves(doc)
        assert len(before) == len(after)
        for (k, a), (_, b) in zip(before, after):
            if isinstance(a, str) and k is not None and (k.endswith("_id") or k in ("unique_pupil_number",
                                                                                    "former_unique_pupil_number")):
                assert len(b) == len(a) and re.fullmatch(r"[0-9a-f]*", b)
                assert mapping.setdefault(a, b) == b
            else:
                assert a == b


def test_scramble_laws(spark):
    folder = os.path.join(data_root(), "sf0.01")
    src = {r["id"]: _obj(r["json_payload"]) for r in _staging("sf0.01")}
    first = {r["id"]: r["json_payload"] for r in pseudonymise.scramble_documents(spark, folder, "k", 90).collect()}
    again = {r["id"]: r["json_payload"] for r in pseudonymise.scramble_documents(spark, folder, "k", 90).collect()}
    assert first == again
    date = re.compile(r"^\d{4}-\d{2}-\d{2}$")
    for i, text in first.items():
        before, after = _leaves(src[i]), _leaves(json.loads(text))
        assert [k for k, _ in before] == [k for k, _ in after]
        shifts = {(dt.date.fromisoformat(b) - dt.date.fromisoformat(a)).days
                  for (k, a), (_, b) in zip(before, after)
                  if isinstance(a, str) and date.match(a) and not k.endswith("_id") and k not in ("sex", "ethnicity")}
        assert len(shifts) <= 1 and all(0 < abs(s) <= 90 for s in shifts)
        for (k, a), (_, b) in zip(before, after):
            if k in ("first_name", "surname") and isinstance(a, str):
                assert a != b
            if k is not None and k.endswith("_id") or isinstance(a, bool):
                assert a == b


def test_pseudonymising_needs_a_secret(spark):
    with pytest.raises(ValueError):
        pseudonymise.rekey_documents(spark, os.path.join(data_root(), "sf0.001"))


def test_rejected_summary_counts_reasons(spark):
    base = os.path.join(data_root(), "odd")
    rows = delivery.pending_ready_and_rejected(spark, base).collect()
    want = {}
    for r in rows:
        if r["reason"] is not None:
            want[r["reason"]] = want.get(r["reason"], 0) + 1
    got = {r["reason"]: r["rows"] for r in delivery.rejected_summary(spark, base).collect()}
    assert got == want and want
