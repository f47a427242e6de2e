"""Made-up values in place of real ones, as Spark expressions over a document's text.

A value's replacement follows from the value and a secret, so equal ids stay equal
everywhere and a second run gives the same copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carefeed.functions.jsontext import once, replace_strings

# Keys of identifiers, besides those that end in _id.
PUPIL_NUMBER_KEYS = ("unique_pupil_number", "former_unique_pupil_number")

# Code lists a scrambled document draws replacement values from.
SEX_CODES = ["M", "F", "U"]
ETHNICITY_CODES = ["WBRI", "WIRI", "WIRT", "WOTH", "WROM", "MWBC", "MWBA", "MWAS", "MOTH", "AIND", "APKN",
                   "ABAN", "AOTH", "BCRB", "BAFR", "BOTH", "CHNE", "OOTH", "REFU", "NOBT"]
REFERRAL_SOURCE_CODES = ["1A", "1B", "1C", "1D", "1E", "1F", "2A", "2B", "3A", "3B", "3C", "3D", "3E", "3F",
                         "4", "5A", "5B", "5C", "5D", "6", "7", "8", "9", "10"]
CLOSURE_REASON_CODES = ["RC1", "RC2", "RC3", "RC4", "RC5", "RC6", "RC7", "RC8", "RC9"]
START_REASON_CODES = ["B", "E", "G", "J", "L", "S", "T", "U", "V"]
PLACEMENT_TYPE_CODES = ["K1", "K2", "P1", "P2", "P3", "R1", "R2", "R3", "R5", "S1", "T0", "T1", "T2", "T3",
                        "T4", "U1", "U2", "U3", "U4", "U5", "U6", "Z1"]
DISABILITY_CODES = ["NONE", "MOB", "HAND", "PC", "INC", "COMM", "LD", "HEAR", "VIS", "BEH", "CON", "AUT", "DDA"]
CODE_LISTS = {
    "sex": SEX_CODES, "ethnicity": ETHNICITY_CODES, "referral_source": REFERRAL_SOURCE_CODES,
    "closure_reason": CLOSURE_REASON_CODES, "start_reason": START_REASON_CODES,
    "placement_type": PLACEMENT_TYPE_CODES, "disabilities": DISABILITY_CODES,
}


def is_identifier(key: Column) -> Column:
    return key.endswith("_id") | key.isin(*PUPIL_NUMBER_KEYS)


def token(value: Column, secret: str) -> Column:
    """A keyed lower-case hex token as long as ``value``; null stays null."""
    blocks = F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int"))
    hashes = F.transform(blocks, lambda i: F.sha2(F.concat(F.lit(f"{secret}:"), value, F.lit(":"), i.cast("string")), 256))
    return F.substring(F.array_join(hashes, ""), F.lit(1), F.length(value))


def _number(below: int, secret: str, *parts: Column) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(secret), *parts), 256)
    return F.conv(F.substring(digest, 1, 7), 16, 10).cast("int") % below


def rekeyed_text(text: Column, secret: str) -> Column:
    """A document with a token for every identifier and pupil number."""
    return replace_strings(text, lambda key, value: F.when(is_identifier(key), token(value, secret)))


def scrambled_text(text: Column, person: Column, secret: str, max_shift_days: int = 180,
                   also: Callable[[Column, Column], Column] = lambda key, value: F.lit(None).cast("string")) -> Column:
    """A document with placeholder names, codes redrawn from their lists and moved dates.

    All dates of a person move back by the same number of days.  Where that would
    leave the calendar, in documents with a date before the year 1000, they move
    forward.  ``also(key, value)`` replaces further values; null leaves them.
    """
    days = 1 + _number(max(1, int(max_shift_days)), secret, F.lit("shift"), F.coalesce(person, F.lit("")))
    shift = F.when(text.rlike(r'"0\d{3}-\d\d-\d\d"'), days).otherwise(-days)

    def replaced(key: Column, value: Column, shift: Column) -> Column:
        def name(prefix: str) -> Column:
            new = F.concat(F.lit(prefix), _number(100_000, secret, key, value).cast("string"))
            return F.when(new == value, F.concat(new, F.lit("X"))).otherwise(new)

        out = F.when(key == "first_name", name("Name")).when(key == "surname", name("Family"))
        for listed, codes in CODE_LISTS.items():
            drawn = F.element_at(F.array(*map(F.lit, codes)), _number(len(codes), secret, person, key, value) + 1)
            out = out.when(key == listed, drawn)
        date = F.when(value.rlike(r"\A\d{4}-\d\d-\d\d\z"), value.try_cast("date"))
        # An open end that would leave the calendar stays.
        moved = once(F.date_add(date, shift), lambda day: F.when(day <= "9999-12-31", day.cast("string")))
        out = out.when(~key.endswith("_id"), moved)
        return F.coalesce(also(key, value), out)

    return once(shift, lambda days: replace_strings(text, lambda key, value: replaced(key, value, days)))


def anonymised_text(text: Column, person: Column, secret: str, max_shift_days: int = 180) -> Column:
    """A scrambled document whose identifiers and postcodes are replaced too."""
    def also(key: Column, value: Column) -> Column:
        place = F.lpad(_number(1000, secret, key, value).cast("string"), 3, "0")
        return F.when(is_identifier(key), token(value, secret)) \
            .when(key == "postcode", F.concat(F.lit("ZZ"), F.substring(place, 1, 2), F.lit(" "), F.substring(place, 3, 1), F.lit("ZZ")))

    return scrambled_text(text, person, secret, max_shift_days, also)
