"""Per-document JSON helpers.

These are the small pure-Python pieces that work inside one stored document
(whose keys are not known to a typed schema): strict object parsing, the
recursive and keyed-array diffs, deletion markers, field rules and leaf
comparison.  They hold no state and see one document pair at a time; ``carefeed.functions.docudf`` runs them over Arrow
batches inside Spark tasks.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any

# Arrays whose matched items say in a delta that they are not to be removed.
KEPT_ITEM_ARRAYS = ("social_care_episodes", "child_in_need_plans", "child_protection_plans")
# Fields every partial document carries whole, from the current document.
REQUIRED_FIELDS = ("la_child_id", "mis_child_id", "child_details")
# Levels of nesting beyond which a document counts as unreadable.
DEEPEST = 200


def _reject_constant(name):
    raise ValueError(name)


def _finite(text: str) -> float:
    number = float(text)
    if math.isinf(number):
        raise ValueError(f"number out of range: {text}")
    return number


def _too_deep(v: Any) -> bool:
    level = [v]
    for _ in range(DEEPEST):
        level = [x for c in level if isinstance(c, (dict, list)) for x in (c.values() if isinstance(c, dict) else c)]
        if not level:
            return False
    return True


def parse(text: str | None) -> Any:
    """Parse strict JSON text; raise ValueError on failure.

    NaN, infinities, numbers beyond a double's range, trailing text and more
    than ``DEEPEST`` levels of nesting all count as failures.
    """
    if text is None:
        raise ValueError("null")
    try:
        v = json.loads(text, parse_constant=_reject_constant, parse_float=_finite)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    if text.count("[") + text.count("{") > DEEPEST and _too_deep(v):
        raise ValueError("nested too deeply")
    return v


def parse_object(text: str | None) -> dict | None:
    """The parsed object, or None when the text is not exactly one JSON object."""
    try:
        v = parse(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _writable(text: str) -> bool:
    try:
        text.encode()
    except UnicodeEncodeError:
        return False
    return True


def dumps(v: Any) -> str:
    """JSON text; a half of a surrogate pair, which no text column can hold, stays an escape."""
    text = json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return text if _writable(text) else json.dumps(v, separators=(",", ":"))


def plain(v: Any) -> str:
    """A string value as it is (stray surrogates escaped), any other value as JSON."""
    if not isinstance(v, str):
        return dumps(v)
    return v if _writable(v) else v.encode("utf-8", "backslashreplace").decode()


def frozen(v: Any) -> Any:
    """A hashable stand-in that is equal exactly for equal JSON values.

    Booleans are not numbers, numbers compare by value, and an object's keys
    have no order.
    """
    if isinstance(v, dict):
        return "object", frozenset((k, frozen(x)) for k, x in v.items())
    if isinstance(v, list):
        return "array", tuple(map(frozen, v))
    if isinstance(v, bool):
        return "flag", v
    return v


def same(a: Any, b: Any) -> bool:
    """Equality as parsed JSON."""
    return frozen(a) == frozen(b)


def id_key(item: Any) -> str | None:
    """An item's key: its first field whose name ends in ``_id``."""
    return next((k for k in item if k.endswith("_id")), None) if isinstance(item, dict) else None


def by_id(items: list) -> dict:
    """Items by each of their id fields and its value; of items with equal ids, the first."""
    found: dict = {}
    for item in items:
        for k in item if isinstance(item, dict) else ():
            if k.endswith("_id"):
                found.setdefault((k, frozen(item[k])), item)
    return found


_UNCHANGED = object()


def _change(name: str, new: Any, old: Any, keyed_arrays: bool) -> Any:
    """What a delta says about one field: its changes, the whole value, or ``_UNCHANGED``."""
    if same(new, old):
        return _UNCHANGED
    if isinstance(new, dict) and isinstance(old, dict):
        return object_diff(new, old, keyed_arrays) or _UNCHANGED
    if keyed_arrays and isinstance(new, list) and isinstance(old, list):
        return keyed_array_diff(new, old, name)
    return new


def object_diff(curr: dict, prev: dict, keyed_arrays: bool = False) -> dict:
    """Fields of ``curr`` that are new or changed relative to ``prev``.

    Objects are reduced to their own changed fields.  Changed arrays come whole
    or, with ``keyed_arrays``, item by item.  Fields only in ``prev`` are never
    reported.
    """
    found = {k: _change(k, v, prev[k], keyed_arrays) if k in prev else v for k, v in curr.items()}
    return {k: v for k, v in found.items() if v is not _UNCHANGED}


def keyed_array_diff(curr: list, prev: list, name: str | None = None) -> list:
    """Each current item whole, or as its changes plus its key if a previous item has the same key.

    An unchanged item leaves a stub of its key.  In arrays whose items can be
    withdrawn, matched items also say ``purge: false``.
    """
    before = by_id(prev)
    kept = {"purge": False} if name in KEPT_ITEM_ARRAYS else {}

    def reduced(item: Any) -> Any:
        key = id_key(item)
        old = before.get((key, frozen(item[key]))) if key else None
        return item if old is None else {**object_diff(item, old, keyed_arrays=True), key: item[key], **kept}

    return [reduced(item) for item in curr]


def partial_document(curr: dict, prev: dict) -> dict:
    """Required fields from the current document, then every other changed field."""
    changed = object_diff(curr, prev, keyed_arrays=True)
    return {k: curr[k] for k in REQUIRED_FIELDS if k in curr} | \
        {k: v for k, v in changed.items() if k not in REQUIRED_FIELDS}


def tombstone(prev: dict | None) -> dict:
    """A deletion marker: the previous ids (null when absent) and ``purge: true``."""
    p = prev if isinstance(prev, dict) else {}
    return {"la_child_id": p.get("la_child_id"), "mis_child_id": p.get("mis_child_id"), "purge": True}


def delta_outcome(curr_text: str | None, prev_text: str | None, row_state: str | None) -> tuple[str, str | None]:
    """(outcome, partial JSON) for one changed state row."""
    if curr_text == prev_text:
        return "identical", None
    curr, prev = parse_object(curr_text), parse_object(prev_text)
    if curr is None or prev is None:
        return "error", None
    if (row_state or "").lower() == "deleted":
        return "tombstone", dumps(tombstone(prev))
    return "delta", dumps(partial_document(curr, prev))


def outgoing(payload: str | None, current: str | None, previous: str | None, deleted: bool) -> str | None:
    """What a state row sends: its deletion marker, or ``payload``, or the current document if that is unreadable.

    A deleted row that was never acknowledged is named by its current document.
    A deletion that names nobody is not sent.
    """
    if deleted:
        marker = tombstone(parse_object(previous) or parse_object(current))
        return dumps(marker) if marker["la_child_id"] or marker["mis_child_id"] else None
    return payload if parse_object(payload) else current


def payload_reason(text: str | None) -> str | None:
    """Why a payload cannot be sent: blank_payload, invalid_json, empty_object; None when ready."""
    if text is None or text.strip() == "":
        return "blank_payload"
    try:
        v = parse(text)
    except (ValueError, TypeError):
        return "invalid_json"
    if not isinstance(v, dict):
        return "invalid_json"
    if not v:
        return "empty_object"
    return None


# ------------------------------------------------------- checks of documents
SENSITIVE_KEYS = ("la_child_id", "mis_child_id", "unique_pupil_number", "first_name", "surname",
                  "date_of_birth", "postcode")
_MISSING = object()


def _at(v: Any, steps: list) -> Any:
    for s in steps:
        if isinstance(s, int):
            if not isinstance(v, list) or s >= len(v):
                return _MISSING
            v = v[s]
        else:
            if not isinstance(v, dict) or s not in v:
                return _MISSING
            v = v[s]
    return v


def surviving_values(orig: dict, other: dict) -> list[tuple[str, str]]:
    """(path, value) of sensitive leaves of ``orig`` whose value is equal at the same path of ``other``."""
    out: list[tuple[str, str]] = []

    def walk(v, steps, path, key):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, steps + [k], f"{path}.{k}", k)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(x, steps + [i], f"{path}[{i}]", key)
        elif key in SENSITIVE_KEYS and v is not None:
            o = _at(other, steps)
            if o is not _MISSING and same(v, o):
                out.append((plain(path), dumps(v)))

    walk(orig, [], "$", "")
    return out


EPISODES = "social_care_episodes"
# Arrays within an episode whose removed items are reported.
EPISODE_ARRAYS = ("child_in_need_plans", "child_looked_after_placements", "child_and_family_assessments")


# Widths that the receiving service accepts, by key; other keys ending in _id take ID_WIDTH.
ID_WIDTH = 36
FIELD_WIDTHS = {"worker_id": 12, "referral_source": 2, "placement_type": 2, "start_reason": 1, "end_reason": 3,
                "postcode": 8, "change_reason": 6}
_ID_CHARS = re.compile(r"[A-Za-z0-9_-]*\Z")
_PUPIL_NUMBER = re.compile(r"[A-Za-z0-9]{13}\Z")


def field_violations(doc: dict, codes: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(path, rule, value) of each text value that the receiving service would refuse, by path, then rule.

    ``codes`` lists the codes allowed for some keys; they compare in upper case.
    Trailing spaces count for characters only.
    """
    def broken(key: str, v: str) -> Iterator[str]:
        text = v.rstrip(" ")
        if key in codes and text.upper() not in codes[key]:
            yield "code"
        if key == "unique_pupil_number" and not _PUPIL_NUMBER.match(text):
            yield "format"
        if len(text) > FIELD_WIDTHS.get(key, ID_WIDTH if key.endswith("_id") else len(text)):
            yield "length"
        if key.endswith("_id") and not _ID_CHARS.match(v):
            yield "pattern"

    def walk(v: Any, path: str, key: str) -> Iterator[tuple[str, str, str]]:
        if isinstance(v, dict):
            for k, x in v.items():
                yield from walk(x, f"{path}.{k}", k)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                yield from walk(x, f"{path}[{i}]", key)
        elif isinstance(v, str):
            yield from ((plain(path), rule, plain(v)) for rule in broken(key, v))

    return sorted(walk(doc, "$", ""))


def removed_items(curr: dict, prev: dict) -> list[tuple[str, str | None, str, str]]:
    """(array, episode id, id field, id value) for items of ``prev`` gone from ``curr``.

    Episodes are compared with each other, and the arrays within episodes that
    both documents have.  A removed id is reported once per array.
    """
    def items(holder: dict, name: str) -> list:
        found = holder.get(name)
        return found if isinstance(found, list) else []

    def gone(name: str, episode: str | None, now: list, before: list) -> dict:
        left = by_id(now)
        keys = [(id_key(i), i) for i in before]
        return {(name, episode, k, plain(i[k])): None for k, i in keys
                if k and i[k] is not None and (k, frozen(i[k])) not in left}

    now, before = items(curr, EPISODES), items(prev, EPISODES)
    out = gone(EPISODES, None, now, before)
    current, previous = by_id(now), by_id(before)
    for key, episode in previous.items():
        if key[0] == "social_care_episode_id" and key[1] is not None and key in current:
            for name in EPISODE_ARRAYS:
                out |= gone(name, plain(episode[key[0]]), items(current[key], name), items(episode, name))
    return list(out)
