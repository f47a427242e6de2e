"""Arrow-batched wrappers that run the per-document helpers inside Spark tasks.

Each wrapper is a vectorised pandas UDF: Spark ships column batches through
Arrow, the helper walks one document at a time, and the result returns as a
column, so the work spreads over every partition with no shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from carefeed.functions import docjson as J

# Return types are declared as objects: a DDL string would need a live session
# wherever the module is imported, including inside Python workers.
_S = StringType()
_DELTA = StructType([StructField("outcome", _S), StructField("partial", _S)])
_LEAVES = ArrayType(StructType([StructField("path", _S), StructField("value", _S)]))
_REMOVED = ArrayType(StructType([StructField("array_name", _S), StructField("episode_id", _S),
                                 StructField("item_key", _S), StructField("item_id", _S)]))


def _run_once(helper):
    """Keeps Spark from running a helper again, in workers of its own, for a later filter on its result."""
    return helper.asNondeterministic()


@_run_once
@pandas_udf(_S)
def _payload_reason(text: pd.Series) -> pd.Series:
    return text.map(lambda t: J.payload_reason(None if pd.isna(t) else t))


def payload_reason(c) -> Column:
    """NULL for a sendable JSON object, else blank_payload, invalid_json or empty_object."""
    return _payload_reason(F.col(c) if isinstance(c, str) else c)


@pandas_udf(BooleanType())
def _is_object(text: pd.Series) -> pd.Series:
    return text.map(lambda t: J.parse_object(None if pd.isna(t) else t) is not None)


def is_json_object(c) -> Column:
    """True when the text is exactly one JSON object (surrounding whitespace allowed)."""
    return _is_object(F.col(c) if isinstance(c, str) else c)


def _none(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) else x


@_run_once
@pandas_udf(_S)
def _object_diff(curr: pd.Series, prev: pd.Series) -> pd.Series:
    def one(c, p):
        c, p = J.parse_object(_none(c)), J.parse_object(_none(p))
        if c is None or p is None:
            return None
        return J.dumps(J.object_diff(c, p))
    return pd.Series([one(c, p) for c, p in zip(curr, prev)], dtype=object)


def object_diff(curr, prev) -> Column:
    return _object_diff(F.col(curr), F.col(prev))


@_run_once
@pandas_udf(_S)
def _episodes_diff(curr: pd.Series, prev: pd.Series) -> pd.Series:
    def one(c, p):
        c, p = J.parse_object(_none(c)), J.parse_object(_none(p))
        if c is None or p is None:
            return None
        ce, pe = c.get("social_care_episodes"), p.get("social_care_episodes")
        if not isinstance(ce, list) or not isinstance(pe, list) or J.same(ce, pe):
            return None
        return J.dumps(J.keyed_array_diff(ce, pe, "social_care_episodes"))
    return pd.Series([one(c, p) for c, p in zip(curr, prev)], dtype=object)


def episodes_diff(curr, prev) -> Column:
    return _episodes_diff(F.col(curr), F.col(prev))


@_run_once
@pandas_udf(_DELTA)
def _delta(curr: pd.Series, prev: pd.Series, state: pd.Series) -> pd.DataFrame:
    rows = [J.delta_outcome(_none(c), _none(p), _none(s)) for c, p, s in zip(curr, prev, state)]
    return pd.DataFrame(rows, columns=["outcome", "partial"])


def delta(curr, prev, row_state) -> Column:
    """Struct (outcome, partial) per changed row."""
    return _delta(F.col(curr), F.col(prev), F.col(row_state))


@pandas_udf(_S)
def _tombstone(prev: pd.Series) -> pd.Series:
    return prev.map(lambda p: J.dumps(J.tombstone(J.parse_object(_none(p)))))


def tombstone(prev) -> Column:
    return _tombstone(F.col(prev))


@pandas_udf(_S)
def _outgoing(payload: pd.Series, current: pd.Series, previous: pd.Series, deleted: pd.Series) -> pd.Series:
    rows = zip(payload, current, previous, deleted)
    return pd.Series([J.outgoing(_none(a), _none(b), _none(c), bool(d)) for a, b, c, d in rows], dtype=object)


def outgoing(payload, current, previous, deleted) -> Column:
    """What a queued state row sends; see :func:`carefeed.functions.docjson.outgoing`."""
    return _outgoing(payload, current, previous, deleted)


@pandas_udf(_LEAVES)
def _survivors(orig: pd.Series, other: pd.Series) -> pd.Series:
    def one(o, x):
        o, x = J.parse_object(_none(o)), J.parse_object(_none(x))
        if o is None or x is None:
            return []
        return [{"path": p, "value": v} for p, v in J.surviving_values(o, x)]
    return pd.Series([one(o, x) for o, x in zip(orig, other)], dtype=object)


def surviving_values(orig, other) -> Column:
    return _survivors(F.col(orig), F.col(other))


_VIOLATIONS = ArrayType(StructType([StructField("path", _S), StructField("rule", _S), StructField("value", _S)]))


def field_violations(c, codes: dict[str, list[str]]) -> Column:
    """Text values of a document that break a field rule; none for text that is no JSON object."""
    @pandas_udf(_VIOLATIONS)
    def _violations(text: pd.Series) -> pd.Series:
        found = [J.field_violations(J.parse_object(_none(t)) or {}, codes) for t in text]
        return pd.Series([[{"path": p, "rule": r, "value": v} for p, r, v in f] for f in found], dtype=object)
    return _violations(F.col(c))


@pandas_udf(_REMOVED)
def _removed(curr: pd.Series, prev: pd.Series) -> pd.Series:
    def one(c, p):
        c, p = J.parse_object(_none(c)), J.parse_object(_none(p))
        if c is None or p is None:
            return []
        return [{"array_name": a, "episode_id": e, "item_key": k, "item_id": v} for a, e, k, v in J.removed_items(c, p)]
    return pd.Series([one(c, p) for c, p in zip(curr, prev)], dtype=object)


def removed_items(curr, prev) -> Column:
    return _removed(F.col(curr), F.col(prev))
