"""Rewrite string values in JSON text with Spark expressions.

Text is cut at its strings, and only those change: keys, nesting, numbers and
white space stay as they are written, whatever the document's shape.  The text
must be valid JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
STRING = f'"{INSIDE}"'
LIST = rf'\[[^\[\]{{}}"]*+(?:{STRING}[^\[\]{{}}"]*+)++\]'
#: What stands before a value, with its key if it has one; then a string, a list of plain values, or nothing.
PIECE = rf'([^"]*+(?:"({INSIDE})"\s*+:\s*+)?+)({STRING}|{LIST}|)'
ITEM = f'([^"]*+)({STRING}|)'


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _groups(text: Column, pattern: str, **groups: int) -> Column:
    """The named groups of every match of ``pattern``, as an array of structs."""
    return F.arrays_zip(*[F.regexp_extract_all(text, F.lit(pattern), F.lit(i)).alias(name) for name, i in groups.items()])


def replace_strings(text: Column, new: Callable[[Column, Column], Column]) -> Column:
    """``text`` with every string value replaced by ``new(key, value)``.

    A string in a list of plain values has the list's key; others in lists have the empty key.
    ``new`` returns plain text without quotes or backslashes, or null to keep
    the value as it is.
    """
    def string(key: Column, written: Column) -> Column:
        inside = F.substring(written, F.lit(2), F.length(written) - 2)
        value = F.when(inside.contains("\\"), F.get_json_object(F.concat(F.lit('{"v":'), written, F.lit("}")), "$.v")).otherwise(inside)
        return F.coalesce(F.concat(F.lit('"'), once(value, lambda v: new(key, v)), F.lit('"')), written)

    def item(key: Column, i: Column) -> Column:
        return F.concat(i["before"], F.when(i["written"] == "", "").otherwise(string(key, i["written"])))

    def piece(p: Column) -> Column:
        items = F.transform(_groups(p["written"], ITEM, before=1, written=2), lambda i: item(p["key"], i))
        return F.concat(p["before"], F.when(p["written"] == "", "").when(p["written"].startswith("["), F.array_join(items, ""))
                        .otherwise(string(p["key"], p["written"])))

    return F.array_join(F.transform(_groups(text, PIECE, before=1, key=2, written=3), piece), "")
