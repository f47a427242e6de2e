"""Queries without a SQL statement, checked against plain-Python restatements of their rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from carefeed.plans import delivery, state
from tests.conftest import data_root

NOW = dt.datetime(2026, 9, 30, 0, 0, 0)


def _rows(folder, table):
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()


def _last_attempts(folder):
    seen, last = set(), {}
    for r in _rows(folder, "api_response_log"):
        k = (r["batch_id"], r["attempt"], tuple(r["person_ids"]), r["http_status"], r["response_body"], r["sent_at"])
        if k in seen:
            continue
        seen.add(k)
        cur = last.get(r["batch_id"])
        if cur is None or (r["attempt"], r["sent_at"]) > (cur["attempt"], cur["sent_at"]):
            last[r["batch_id"]] = r
    return last


def _receipt(token):
    parts = token.split("_")
    if len(parts) == 3:
        try:
            d = dt.date.fromisoformat(parts[0])
            hh, mm, rest = parts[1].split(":")
            sec, _, frac = rest.partition(".")
            if len(parts[0]) == 10 and len(hh) == 2 and len(mm) == 2 and len(sec) == 2 and \
                    frac.isdigit() and 1 <= len(frac) <= 6:
                t = dt.datetime(d.year, d.month, d.day, int(hh), int(mm), int(sec), int(frac.ljust(6, "0")))
                return parts[2], t
        except ValueError:
            pass
    return parts[-1], NOW


def _expected_receipts(folder):
    out = {}
    for b, r in _last_attempts(folder).items():
        if r["http_status"] != 200:
            continue
        try:
            v = json.loads(r["response_body"])
            good = isinstance(v, list) and all(isinstance(x, str) for x in v) and len(v) == len(r["person_ids"])
        except (ValueError, TypeError):
            good = False
        for i, p in enumerate(r["person_ids"]):
            if good:
                rec, t = _receipt(v[i])
                out[(b, i)] = (p, "sent", rec, t)
            else:
                out[(b, i)] = (p, "error", None, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_receipt_matching(spark, folder):
    got = {(r["batch_id"], r["position"]): (r["person_id"], r["status"], r["receipt"], r["received_at"])
           for r in delivery.receipt_matching(spark, os.path.join(data_root(), folder), now=NOW).collect()}
    assert got == _expected_receipts(folder)


def test_apply_delivery_outcomes(spark):
    folder = "sf0.1"
    last = _last_attempts(folder)
    outcome = {}
    for (b, i), (p, status, rec, t) in _expected_receipts(folder).items():
        outcome.setdefault(p, []).append((last[b]["sent_at"], b, i, status, rec, t))
    for b, r in last.items():
        if r["http_status"] != 200:
            for i, p in enumerate(r["person_ids"]):
                outcome.setdefault(p, []).append((r["sent_at"], b, i, "error", None, None))
    best = {p: max(v, key=lambda x: (x[0], x[1], x[2])) for p, v in outcome.items()}
    got = {r["id"]: r for r in delivery.apply_delivery_outcomes(spark, os.path.join(data_root(), folder), now=NOW).collect()}
    for row in _rows(folder, "api_data_staging"):
        g = got[row["id"]]
        o = best.get(row["person_id"])
        if o is None:
            assert g["submission_status"] == row["submission_status"]
        elif o[3] == "sent":
            assert (g["submission_status"], g["api_response"], g["submission_timestamp"]) == ("sent", o[4], o[5])
            assert g["previous_hash"] == row["current_hash"]
        else:
            assert g["submission_status"] == "error" and len(g["api_response"]) <= 500
        assert g["row_state"] == row["row_state"]


def _snapshot(folder):
    snap = {}
    for p in _rows(folder, "person"):
        legacy = (p["pers_legacy_id"] or "").strip(" ") or None
        h = hashlib.sha256(f"{p['pers_person_id']}|{legacy or ''}".encode("utf-8")).hexdigest()
        snap[p["pers_person_id"]] = (legacy, h)
    return snap


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_state(spark, folder):
    snap = _snapshot(folder)
    got = state.merge_state(spark, os.path.join(data_root(), folder), now=NOW).collect()
    staged = _rows(folder, "api_data_staging")
    by_id = {r["id"]: r for r in got}
    assert len(by_id) == len(got)
    staged_people = set()
    for s in staged:
        g = by_id[s["id"]]
        staged_people.add(s["person_id"])
        if s["person_id"] not in snap:
            assert (g["row_state"], g["last_updated"]) == ("deleted", NOW)
            continue
        legacy, h = snap[s["person_id"]]
        if s["current_hash"] is None or s["current_hash"].lower() != h:
            assert (g["row_state"], g["submission_status"], g["current_hash"], g["previous_hash"]) == \
                ("updated", "pending", h, s["current_hash"])
            assert g["previous_json_payload"] == s["json_payload"] and g["partial_json_payload"] is None
            assert json.loads(g["json_payload"]) == \
                {"la_child_id": s["person_id"]} | ({"mis_child_id": legacy} if legacy else {})
            assert g["legacy_id"] == s["legacy_id"]
        else:
            assert g == type(g)(**s) or g.asDict() == s
    new = [r for r in got if r["id"] not in {s["id"] for s in staged}]
    assert {r["person_id"] for r in new} == set(snap) - staged_people
    assert all(r["row_state"] == "new" and r["submission_status"] == "pending" for r in new)


def test_append_versions(spark):
    folder = "sf0.01"
    snap = _snapshot(folder)
    latest = {}
    for s in _rows(folder, "api_data_staging"):
        k = (s["last_updated"] is not None, s["last_updated"], s["id"])
        if s["person_id"] is not None and (s["person_id"] not in latest or k > latest[s["person_id"]][0]):
            latest[s["person_id"]] = (k, s["current_hash"])
    want = {p for p, (_, h) in snap.items()
            if p not in latest or latest[p][1] is None or latest[p][1].lower() != h}
    got = state.append_versions(spark, os.path.join(data_root(), folder), now=NOW).collect()
    assert {r["person_id"] for r in got} == want
    assert all(r["version_at"] == NOW for r in got)


def _clean(v, n=None):
    if v is None:
        return None
    t = v.strip(" ")
    if t == "":
        return None
    return t[:n] if n else t


def _unknown_reason(reason, upn):
    r = _clean(reason)
    if r is None and upn is not None:
        u = upn.strip(" ").upper()
        r = u if u in {f"UN{i}" for i in range(1, 11)} else None
    return r[:4] if r else None


def test_minimal_documents(spark):
    import duckdb

    from carefeed.plans.cohort import AGE_ELIGIBLE_PEOPLE_SQL
    from carefeed.plans.documents import minimal_documents
    folder = os.path.join(data_root(), "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW person AS SELECT * FROM read_parquet('{folder}/person.parquet')")
    eligible = {r[0] for r in con.execute(AGE_ELIGIBLE_PEOPLE_SQL).fetchall()}
    codes, post = {}, {}
    for d in _rows("odd", "disability"):
        c = _clean(d["disa_disability_code"])
        if c is not None:
            codes.setdefault(d["disa_person_id"], set()).add(c.upper()[:4])
    for a in _rows("odd", "address"):
        k = (a["addr_address_start_date"] is not None, a["addr_address_start_date"] or dt.datetime.min,
             a["addr_address_postcode"] is not None, a["addr_address_postcode"] or "")
        if a["addr_person_id"] not in post or k > post[a["addr_person_id"]][0]:
            post[a["addr_person_id"]] = (k, a["addr_address_postcode"])
    want = {}
    for p in _rows("odd", "person"):
        pid = p["pers_person_id"]
        if pid not in eligible:
            continue
        sex = p["pers_sex"] if p["pers_sex"] is not None and p["pers_sex"].rstrip(" ").upper() in ("M", "F") else "U"
        want[pid] = {
            "la_child_id": pid[:36], "mis_child_id": _clean(p["pers_legacy_id"], 36), "purge": False,
            "child_details": {
                "unique_pupil_number": p["pers_upn"], "former_unique_pupil_number": None,
                "unique_pupil_number_unknown_reason": _unknown_reason(p["pers_upn_unknown"], p["pers_upn"]),
                "first_name": p["pers_forename"], "surname": p["pers_surname"],
                "date_of_birth": p["pers_dob"].date().isoformat() if p["pers_dob"] else None,
                "expected_date_of_birth": p["pers_expected_dob"].date().isoformat() if p["pers_expected_dob"] else None,
                "sex": sex, "ethnicity": _clean(p["pers_ethnicity"], 4),
                "disabilities": sorted(codes[pid])[:12] if codes.get(pid) else ["NONE"],
                "postcode": post[pid][1] if pid in post else None,
                "uasc_flag": False, "uasc_end_date": None, "purge": False}}
    got = {r["person_id"]: json.loads(r["json_payload"]) for r in minimal_documents(spark, folder).collect()}
    assert got == want
