"""Personal data: exact forms by rule, and looser ones by a character tagger.

E-mail addresses, IP addresses, card and phone numbers in their usual form are
found by rules.  Their spans also teach a character-level tagger (bidirectional
LSTM with CRF transitions), which then finds spellings that the rules miss, such
as phone numbers without a plus sign.  A text is read in overlapping windows;
spans cut by a window's edge give way to whole ones from the next window, and
the surest spans win where they overlap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from carefeed.llm.tagger import Tagger
from carefeed.llm.text import map_texts, read, some_rows, text_of, thinned
from carefeed.session import checkpoint_dir

#: Kinds in report order.
KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind's number, end


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign; linear in the text, however long its words are."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _is_local(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))


def _is_local(c: str) -> bool:
    return c.isascii() and (c.isalnum() or c in "._%+-")


def rule_spans(text: str) -> list[Span]:
    """Spans of the four kinds in their exact forms, sorted; each kind's spans do not overlap each other."""
    if not _DIGIT.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


#: Characters per window, and how far the next window starts from the last.
WINDOW, STEP = 96, 48
#: Printable ASCII characters have a symbol each; 0 pads, 1 is white space, 2 any other letter, 3 the rest.
_SYMBOLS = 4 + 95


def symbols(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    out = np.where((code > 32) & (code < 127), code - 32 + 4 - 1, np.where(code >= 0xC0, 2, 3))
    out[(code == 32) | ((code >= 9) & (code <= 13))] = 1
    return out


def windows(text: str) -> list[int]:
    """Starts of the windows that hold a digit or an at sign; nothing else can hold one of the kinds."""
    last = max(0, len(text) - WINDOW + STEP - 1) // STEP
    held = {w for m in _DIGIT.finditer(text) for w in (m.start() // STEP - 1, m.start() // STEP)}
    return [w * STEP for w in sorted(held) if 0 <= w <= last]


def _padded(numbers: np.ndarray, start: int) -> np.ndarray:
    out = np.zeros(WINDOW, np.int64)
    part = numbers[start:start + WINDOW]
    out[:len(part)] = part
    return out


def tag(spans: list[Span], length: int) -> np.ndarray:
    """Tags of characters: 0 outside, then for each kind one for a span's first character and one for the others."""
    out = np.zeros(length, np.int64)
    for start, kind, end in spans:
        if not out[start:end].any():
            out[start], out[start + 1:end] = 1 + 2 * kind, 2 + 2 * kind
    return out


def learn(docs: DataFrame, most_windows: int = 3000) -> Tagger | None:
    """Train the tagger on windows with the spans that the rules mark in them.

    At most ``most_windows`` windows are used, chosen by hash from all of
    ``docs``; only those reach the driver.  In every third window phone numbers
    lose their plus sign, so that the tagger learns their build.  Returns None
    if no window holds a digit or an at sign.
    """
    checkpoint_dir(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                tags = tag(rule_spans(text), len(text))
                rows += [(text[s:s + WINDOW], tags[s:s + WINDOW].tolist()) for s in windows(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["text", "tags"])

    texts = docs.select("doc_id", text_of(docs).alias("text")).where(F.regexp_like("text", F.lit("[0-9@]")))
    texts = thinned(texts, most_windows, "doc_id", "text")  # each has at least one window
    chosen = some_rows(texts.mapInArrow(cut, "text string, tags array<long>").checkpoint(), most_windows, "text").collect()
    if not chosen:
        return None
    x, y = np.zeros((len(chosen), WINDOW), np.int64), np.zeros((len(chosen), WINDOW), np.int64)
    for i, (text, tags) in enumerate(chosen):
        code, tags = symbols(text), np.array(tags)
        if i % 3 == 0:
            sign = np.array([c == "+" for c in text]) & (tags == 7)
            following = np.roll(sign, 1)
            following[0] = False
            tags = np.where(following, 7, tags)[~sign]
            code = code[~sign]
        x[i, :len(code)], y[i, :len(tags)] = code, tags
    return Tagger(_SYMBOLS, 1 + 2 * len(KINDS)).train(x, y)


def _tagged_spans(path: np.ndarray, chance: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(start, kind, end, least probability) of the spans in one window's tags."""
    at = 0
    while at < len(path):
        if path[at] % 2:
            kind, end = (path[at] - 1) // 2, at + 1
            while end < len(path) and path[end] == path[at] + 1:
                end += 1
            yield at, int(kind), end, float(chance[at:end].min())
            at = end
        else:
            at += 1


def _well_formed(text: str, kind: int) -> bool:
    """Whether a tagged span can be what it is tagged as."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]*[^\s@.,;:!?]", text))
    if kind == 3:
        return 10 <= len(digits) <= 15 and len(digits) < len(text) and bool(re.fullmatch(r"[(0-9][\x20().0-9/-]+[0-9]", text))
    return any((a, b) == (0, len(text)) and k == kind for a, k, b in rule_spans(text))


def tagger_spans(model: Tagger, texts: list[str], known: list[list[Span]], sure: float = 0.9, batch: int = 256) -> list[list[Span]]:
    """Spans that the tagger adds to ``known`` ones, per text.

    Windows are decoded in batches across texts and reconciled per text: spans
    that touch an inner edge of their window are left to the next window, less
    sure ones yield to surer ones, and all yield to known spans.
    """
    places = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
    coded = {i: symbols(texts[i]) for i in dict.fromkeys(i for i, _ in places)}
    found: dict[int, list[tuple[float, int, int, int]]] = {}
    for at in range(0, len(places), batch):
        part = places[at:at + batch]
        paths, chances = model.decode(np.stack([_padded(coded[i], s) for i, s in part]))
        for (i, s), path, chance in zip(part, paths, chances):
            if not path.any():
                continue
            for a, kind, b, p in _tagged_spans(path, chance):
                cut = (a == 0 and s > 0) or (b == WINDOW and s + WINDOW < len(texts[i]))
                if p >= sure and not cut and _well_formed(texts[i][s + a:s + b], kind):
                    found.setdefault(i, []).append((-p, s + a, kind, s + b))
    out: list[list[Span]] = [[] for _ in texts]
    for i, spans in found.items():
        for _, a, kind, b in sorted(spans):
            if all(b <= c or d <= a for c, _, d in [*known[i], *out[i]]):
                out[i].append((a, kind, b))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def find_personal_data(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, counts of exact forms; ``base_sha256``, a digest
    of their spans; and ``spans``, these and the tagger's, written as
    ``kind:start:end`` by start (code points, end exclusive).  Without ``model``
    one is trained on ``docs``.  Null and empty texts have no spans.
    """
    model = model or learn(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [*[StructField(f"n_{k}", LongType()) for k in KINDS],
              StructField("base_sha256", StringType()), StructField("spans", StringType())]

    def find(texts: list[str]) -> list:
        base = [rule_spans(t) for t in texts]
        more = tagger_spans(shared.value, texts, base) if shared.value else [[] for _ in texts]
        counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(len(KINDS))]
        return [*counts, pa.array([hashlib.sha256(_listed(s).encode()).hexdigest() for s in base], pa.string()),
                pa.array([_listed(s + m) for s, m in zip(base, more)], pa.string())]

    return map_texts(docs, fields, find)


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read(spark, folder, "documents"))
