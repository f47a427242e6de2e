"""Secret scans with an incremental ledger of scanned blobs.

Every version of a text is addressed by the SHA-256 of its content.  A ledger
holds what each rule set version found in each blob, so that a scan reads only
blobs that the ledger does not know under the current version, and each blob
once however many documents carry it.  Findings are then joined back to all
documents with that content.  A ledger can be a table at hand or a folder that
keeps it from run to run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefeed.llm.text import let, read, text_of

_LABEL = r"[A-Z0-9\x20]{0,40}PRIVATE KEY-----"
#: A private key up to its last line, whatever stands between; without a last line, the key's headers and long lines only.
PRIVATE_KEY = (rf"-----BEGIN {_LABEL}(?:(?:[^-]++|-{{1,4}}+[^-])*+-----END {_LABEL}"
               r"|(?:[\r\n]++[A-Za-z-]++:\x20[^\r\n]*+)*+(?:\s*+[A-Za-z0-9+/=]{32,}+)*+)")

#: Kinds in report order: pattern, the group whose length counts, least length.
#: None of the patterns looks at what surrounds a match, and groups repeat
#: without going back, so matching takes linear time and constant stack on texts
#: of any length.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "private": (PRIVATE_KEY, 0, 0),
}

#: Raise this when a rule changes, so that known blobs are scanned again.
RULES_VERSION = 2

#: The setting that names the ledger folder of regular runs, on shared storage.
LEDGER = "spark.carefeed.secrets.ledger"
_ENTRIES = "blob string, rules_version int, spans array<struct<start:int,order:int,kind:string,end:int>>"


def _matches(text: Column, kind: str, order: int) -> Column:
    """Matches of one kind: their order, the text between them, and their lengths, in code points.

    Splitting by the pattern gives the text between matches, so running sums of
    gaps and matches give each match's place.
    """
    pattern, group, _ = RULES[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.length).alias("gap"),
                         F.transform(found, F.length).alias("length"), F.transform(counted, F.length).alias("counted"))
    placed = F.transform(parts, lambda p, i: F.struct(
        F.lit(order).alias("order"), i.alias("place"), p["gap"].alias("gap"), p["length"].alias("length"), p["counted"].alias("counted")))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(
        F.array().cast("array<struct<order:int,place:int,gap:int,length:int,counted:int>>"))


def scan(blobs: DataFrame) -> DataFrame:
    """What the current rules find in each blob: ``blob, rules_version, spans``.

    ``spans`` is an array of (start, order, kind, end), sorted; places count
    code points from 0, the end is exclusive.  Matches are summed up as rows, so
    the time grows with their number and no faster.
    """
    matches = F.concat(*[_matches(F.col("text"), kind, i) for i, kind in enumerate(RULES)])
    rows = blobs.select("blob", F.explode_outer(matches).alias("m")).select("blob", "m.*")
    so_far = Window.partitionBy("blob", "order").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    kinds, least = (F.array(*map(F.lit, values)) for values in (list(RULES), [r[2] for r in RULES.values()]))
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "order", F.get(kinds, F.col("order")).alias("kind"), "end")
    found = F.when(F.col("counted") >= F.get(least, F.col("order")), span)
    return rows.withColumn("end", end).groupBy("blob").agg(F.array_sort(F.collect_list(found)).alias("spans")) \
        .select("blob", F.lit(RULES_VERSION).alias("rules_version"), "spans")


def address(text: Column) -> Column:
    """The content address of a text; null is the empty text."""
    return F.sha2(text, 256)


def update_ledger(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger entries that ``docs`` add: one per blob unknown under the current rules.

    ``ledger`` holds earlier entries in the same columns; append the result to
    it.  Copies of a text are reduced to one before the shuffle and scanned once.
    """
    text = text_of(docs)
    blobs = docs.select(address(text).alias("blob"), text.alias("text"))
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")
    return scan(blobs.groupBy("blob").agg(F.first("text").alias("text")))


def ledger_folder(spark: SparkSession) -> str | None:
    """The folder that keeps the ledger of regular runs; without the setting, every text is scanned in each run."""
    return spark.conf.get(LEDGER, None)


def stored_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The entries kept in ``folder``, which is created if absent."""
    spark.createDataFrame([], _ENTRIES).write.mode("ignore").parquet(folder)
    return spark.read.schema(_ENTRIES).option("recursiveFileLookup", "true").parquet(folder)


def _found(docs: DataFrame, ledger: DataFrame | str | None) -> DataFrame:
    """``blob, spans`` of the blobs with secrets, among them all of ``docs``."""
    if ledger is None:
        return update_ledger(docs).where(F.size("spans") > 0).select("blob", "spans")
    if isinstance(ledger, str):
        # A folder of its own for each run: runs at the same time do not disturb each other.
        new = update_ledger(docs, stored_ledger(docs.sparkSession, ledger))
        new.write.parquet(f"{ledger.rstrip('/')}/{uuid.uuid4().hex}")
        entries = stored_ledger(docs.sparkSession, ledger)
    else:
        new = update_ledger(docs, ledger)
        entries = new.unionByName(ledger.select(new.columns))
    known = entries.where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0))
    return known.dropDuplicates(["blob"]).select("blob", "spans")


def find_secrets(docs: DataFrame, ledger: DataFrame | str | None = None) -> DataFrame:
    """Secrets of every document: ``doc_id, blob, spans``, one row per input row.

    Only blobs missing from ``ledger`` are scanned; if it is a folder, their
    entries are added to it.  Null and empty texts have no spans; repeated rows
    and repeated ids each keep their row.
    """
    found = _found(docs, ledger)
    paths = docs.select("doc_id", address(text_of(docs)).alias("blob"))
    none = F.array().cast(found.schema["spans"].dataType)
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]", ledger: DataFrame | str | None = None) -> DataFrame:
    """Documents with each secret replaced by ``mark``; columns as in ``docs``.

    Overlapping spans are replaced together.  ``n_chars``, where present,
    follows the new text.  All documents stay; those without secrets are
    unchanged.  ``ledger`` is used as in :func:`find_secrets`.
    """
    text = text_of(docs)
    spans = _found(docs, ledger).select("blob", F.inline("spans"))
    before = Window.partitionBy("blob").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    clear = F.when(F.col("start") >= F.col("first"), F.struct(F.col("first"), F.col("start").alias("end")))
    kept = spans.withColumn("first", F.coalesce(F.max("end").over(before), F.lit(0))).groupBy("blob").agg(
        F.array_sort(F.collect_list(clear)).alias("kept"), F.max("end").alias("rest"))
    rows = docs.select(address(text).alias("blob"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))

    def without(blocks: Column) -> Column:
        end = F.struct(F.col("rest").alias("first"), F.length("row.text").alias("end"))
        return F.array_join(F.transform(F.concat("kept", F.array(end)), lambda k: _cut(blocks, k["first"], k["end"])), mark)

    blocks = F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    out = rows.join(kept, "blob", "left").withColumn("clean", F.when(F.col("kept").isNotNull(), let(blocks, without)))
    changed = {"text": F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.col("clean")),
               "n_chars": F.when(F.col("kept").isNull(), F.col("row.n_chars"))
               .otherwise(F.length("clean").cast("long")) if "n_chars" in docs.columns else None}
    return out.select([changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


#: Code points in a block, for cutting pieces out of long texts without reading them from the beginning each time.
BLOCK = 1024


def _cut(blocks: Column, first: Column, end: Column) -> Column:
    """The text from code point ``first`` to ``end`` of a text given in blocks."""
    block = F.floor(first / BLOCK).cast("int")
    held = F.array_join(F.slice(blocks, block + 1, F.ceil(end / BLOCK).cast("int") - block), "")
    return F.when(end > first, F.substring(held, first % BLOCK + 1, end - first)).otherwise("")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts per kind, all spans, and a digest of the three basic kinds' spans."""
    found = find_secrets(read(spark, folder, "documents"), ledger_folder(spark))
    basic = ("assign", "access", "hex")
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in basic]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), "blob")
