"""Cleaning rules for source columns, as native Column expressions.

Codes arrive with case, space, tab, long-form and unknown variants.  These
rules coerce them the way the document specification expects.  ``trim``
removes spaces only (tabs survive), matching the source system's trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a pupil number is unknown, also accepted in place of the number itself.
UPN_UNKNOWN_CODES = ["UN1", "UN2", "UN3", "UN4", "UN5", "UN6", "UN7", "UN8", "UN9", "UN10"]
# Truthy and falsy spellings of a yes/no flag.
TRUE_WORDS = ["Y", "T", "1", "TRUE"]
FALSE_WORDS = ["N", "F", "0", "FALSE"]
# Referral source codes: 10, 1A-3F, 5A-5D, or a single 4, 6, 7, 8 or 9, tried in that order.
REFERRAL_SOURCE_PATTERN = r"^(?i)(10|[1-3][A-F]|5[A-D]|[46789])"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c != "", c)


def clean_code(c, width: int | None = None, upper: bool = False, default: str | None = None) -> Column:
    """Trim spaces, blank to NULL, optionally upper-case, cut to ``width``, default."""
    out = blank_to_null(F.trim(col(c)))
    if upper:
        out = F.upper(out)
    if width is not None:
        out = F.substring(out, 1, width)
    if default is not None:
        out = F.coalesce(out, F.lit(default))
    return out


def compact_code(c, width: int) -> Column:
    """Cut to ``width`` first, then drop spaces, tabs, CR and LF; blank to NULL."""
    out = F.translate(F.substring(col(c), 1, width), " \t\r\n", "")
    return F.when(out != "", out)


def sex_code(c) -> Column:
    """The stored value when it is M or F (ignoring case and trailing spaces), else U."""
    c = col(c)
    return F.when(F.upper(F.rtrim(c)).isin("M", "F"), c).otherwise(F.lit("U"))


def referral_source(c) -> Column:
    """Leading referral source code of the trimmed value, as stored; else NULL."""
    found = F.regexp_extract(F.trim(col(c)), REFERRAL_SOURCE_PATTERN, 1)
    return F.when(col(c).isNotNull() & (found != ""), found)


def tri_bool(c) -> Column:
    """Yes/no text to boolean; other whole numbers are true when non-zero; else NULL."""
    t = F.upper(F.trim(col(c)))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .when(t.rlike(r"\A[+-]?0+\z"), F.lit(False))
        .when(t.rlike(r"\A[+-]?[0-9]+\z"), F.lit(True))
    )


def unknown_reason(reason, upn) -> Column:
    """The trimmed reason; failing that the pupil number when it is UN1..UN10; cut to 4."""
    r = blank_to_null(F.trim(col(reason)))
    u = F.upper(F.trim(col(upn)))
    return F.substring(F.coalesce(r, F.when(u.isin(*UPN_UNKNOWN_CODES), u)), 1, 4)


def if_length(c, n: int) -> Column:
    """The value when its length without trailing spaces is exactly ``n``, else NULL."""
    c = col(c)
    return F.when(F.length(F.rtrim(c)) == n, c)


def iso_date(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def valid_end(start, end) -> Column:
    """An end before its start becomes NULL."""
    s, e = col(start), col(end)
    return F.when(e.isNull() | (e >= s), e)


def whole_number(c) -> Column:
    """Trimmed text read as an int (optional sign, digits only), else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def json_flag(c, path: str = "$.CP_CONFERENCE_FLAG") -> Column:
    """Yes/no flag read from embedded JSON text."""
    v = F.upper(F.get_json_object(col(c), path))
    return (
        F.when(v.isin(*TRUE_WORDS), F.lit(True))
        .when(v.isin(*FALSE_WORDS), F.lit(False))
    )


def json_codes(c) -> Column:
    """An embedded JSON array of codes; NULL, blank, 'null' or bad text give []."""
    t = F.trim(col(c))
    parsed = F.from_json(col(c), "array<string>")
    return F.when(t.isNull() | t.isin("", "null"), F.array().cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array().cast("array<string>"))
    )


def lower_trim(c) -> Column:
    return F.lower(F.trim(col(c)))


def age_years(dob, at, exact: bool = True) -> Column:
    """Age at ``at``: completed years, or the plain difference of calendar years.

    Completed years subtract one before the birthday; a 29 February birthday
    counts as reached on 28 February in other years.
    """
    d, a = col(dob).cast("date"), col(at).cast("date")
    years = F.year(a) - F.year(d)
    if not exact:
        return years
    return F.when(F.add_months(d, years * 12) > a, years - 1).otherwise(years)
