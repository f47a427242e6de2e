"""Boundary rows (invented for the test) for eligibility, former pupil numbers and validation."""

from __future__ import annotations

import datetime as dt

from carefeed.functions.window import reporting_window
from carefeed.operators.validation import code_rule, evaluate
from carefeed.plans import blocks as B
from carefeed.plans import cohort as C
from carefeed.sources.schemas import SCHEMAS
from carefeed.sources.tables import empty_table

W = reporting_window("2026-09-30")
T = dt.datetime


def _person(spark, rows):
    return spark.createDataFrame([(pid, None, None, None, None, None, "F", None, dob, exp) for pid, dob, exp in rows],
                                 SCHEMAS["person"])


def test_26th_birthday_on_window_start(spark):
    # Born 1998-04-01: the 26th birthday falls exactly on the window start, 2024-04-01.
    p = _person(spark, [("edge", T(1998, 4, 1), None), ("inside", T(1998, 4, 2), None),
                        ("unborn", None, T(2026, 10, 1)), ("late", None, T(2026, 10, 1, 0, 0, 1))])
    got = {r[0] for r in C.eligible_people(p, W).collect()}
    assert got == {"inside", "unborn"}
    leavers = spark.createDataFrame([("edge", "F1", "B", T(2025, 1, 1))], SCHEMAS["care_leavers"])
    eps = spark.createDataFrame([("r", "edge", None, None, None, T(2025, 1, 1), None)], SCHEMAS["cin_episodes"])
    assert {r[0] for r in C.care_leaver_members(p, leavers, eps, W).collect()} == {"edge"}


def test_former_pupil_number_latest_then_length_checked(spark):
    ids = spark.createDataFrame([
        ("a", "Former Unique Pupil Number", "A12345678901", T(2024, 1, 1)),
        ("a", "Former Unique Pupil Number", "A123456789012", T(2020, 1, 1)),
        ("b", "Former Unique Pupil Number", "B123456789012", T(2020, 1, 1)),
        ("b", "Other", "XXXXXXXXXXXXX", T(2025, 1, 1)),
    ], SCHEMAS["linked_identifiers"])
    got = {r["person_id"]: r["former_upn"] for r in B.former_upn(ids).collect()}
    assert got == {"a": None, "b": "B123456789012"}


def test_uasc_open_status_first(spark):
    imm = spark.createDataFrame([("a", " u ", None, T(2025, 1, 1)), ("a", "U", None, None),
                                 ("b", "U", None, T(2020, 1, 1)), ("c", "Asylum (UASC)", None, None)],
                                SCHEMAS["immigration_status"])
    got = {r["person_id"]: r["uasc_end_date"] for r in B.uasc_status(imm, W).collect()}
    assert got == {"a": None}
    assert {r["person_id"] for r in B.uasc_status(imm, W, "contains").collect()} == {"c"}


def test_validation_counts_distinct_values(spark):
    rows = [("p", "X9", "Z", T(2025, 1, 1))] * 10 + [("q", None, "", None)]
    cl = spark.createDataFrame(rows, SCHEMAS["care_leavers"])
    rules = [code_rule("clea_care_leaver_activity", ["F1"]), code_rule("clea_care_leaver_accommodation", ["B"])]
    got = {r["rule"]: (r["violations"], r["example_value"]) for r in evaluate(spark, cl, rules).collect()}
    assert got == {"clea_care_leaver_activity": (1, "X9"), "clea_care_leaver_accommodation": (2, "Z")}
    empty = {r["rule"]: r["violations"] for r in evaluate(spark, empty_table(spark, SCHEMAS["care_leavers"]),
                                                          rules).collect()}
    assert empty == {"clea_care_leaver_activity": None, "clea_care_leaver_accommodation": None}
