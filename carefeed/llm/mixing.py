"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents that is served in proportion to
its target.  A document's virtual finish time is the number of words its source
has emitted up to and including it, divided by the source's target, so every
source reaches its target at virtual time 1.  Sorting all documents by finish
time interleaves the sources at the wanted rates from the first document to the
last, and cutting the queue where the budget is spent ends every source near
its target.  A source whose target exceeds its size is read again from its
start, up to ``max_copies`` times.

No step gathers a source: running totals are taken within hash slices of a
source on top of the slices' own totals, and the cut is searched only in the
slice of virtual time in which the budget runs out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefeed.llm.text import read, word_count
from carefeed.session import checkpoint_dir

#: Hash slices per source and slices per unit of virtual time.  At ten billion
#: documents in one source a slice still sorts only a few million short rows.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    ``sizes`` has one row per source with its ``source_size``.  Sources in code
    point order (null last) take ``weights`` in turn, starting again when they
    run out, and share ``budget`` times all words by weight.  A target stops at
    ``max_copies`` times its source; what it leaves is shared by weight among
    the others.  The level at which the shares settle is found from running
    sums over the sources, sorted by when they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    fills = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sizes
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(budget)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def row_key(docs: DataFrame, seed: int) -> Column:
    """The shuffle order: a hash of the row's id, source and text, equal on every run."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["source"], docs["text"])


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_copies: int = 2,
             seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per input row: ``doc_id, source, key, size, source_size,
    target, finish, copies``.  ``size`` is the number of words (null text: 0),
    ``finish`` the virtual finish time of the first copy (null if the source
    has no words), ``copies`` how often the document is taken: 0 to
    ``max_copies``.  Null sources form a source of their own.  Rows that agree
    in id, source and text are queued together and get the same number of
    copies.  Documents without words cost nothing and follow their neighbours.
    An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    part = F.pmod(F.col("key"), F.lit(SLICES))
    items = (docs.select("doc_id", "source", row_key(docs, seed).alias("key"), word_count(docs["text"]).alias("size"))
             .withColumn("slice", part).checkpoint())
    slices = items.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, budget, max_copies)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")) \
        .select("s.source", "s.slice", "s.start", "t.source_size", "t.target")
    # The default frame counts rows with an equal key together.
    within = Window.partitionBy("i.source", "i.slice").orderBy("i.key")
    copies = range(max_copies)
    queued = (items.alias("i").join(starts.alias("s"), F.expr("i.source <=> s.source AND i.slice = s.slice"))
              .withColumn("served", F.col("start") + F.sum("i.size").over(within))
              .select("i.doc_id", "i.source", "i.key", "i.size", "source_size", "target",
                      *[F.when(F.col("target") > 0, (F.col("served") + c * F.col("source_size")) / F.col("target"))
                        .alias(f"finish{c}") for c in copies]).checkpoint())
    cut = _cut(queued, budget, max_copies)
    if cut is None:
        taken = F.lit(0)
    else:
        paid = [F.col(f"finish{c}").isNotNull() & (F.struct(F.col(f"finish{c}"), F.col("key")) <= cut) for c in copies]
        taken = sum(F.when(p, 1).otherwise(0) for p in paid)
    return queued.select("doc_id", "source", "key", "size", "source_size", "target",
                         F.col("finish0").alias("finish"), taken.cast("int").alias("copies"))


def _cut(queued: DataFrame, budget: float, max_copies: int) -> Column | None:
    """The last (finish time, key) that the budget pays for, as a literal struct.

    Only per-slice totals and one slice's running total are sorted; two single
    rows reach the driver.
    """
    turns = queued.select("key", "size", F.explode(F.array(*[F.col(f"finish{c}") for c in range(max_copies)]))
                          .alias("finish")).where("finish IS NOT NULL")
    # Past virtual time 2 the budget is long spent; one slice holds all of that.
    turns = turns.withColumn("at", F.floor(F.least(F.col("finish"), F.lit(2.0)) * SLICES))
    words = queued.agg(F.sum("size")).first()[0]
    if not words:
        return None
    budget_words = float(words) * budget
    so_far = Window.orderBy("at")
    crossing = (turns.groupBy("at").agg(F.sum("size").alias("size"))
                .select("at", "size", F.sum("size").over(so_far).alias("total"))
                .where(F.col("total") > budget_words).orderBy("at").first())
    if crossing is None:
        return F.struct(F.lit(float("inf")), F.lit(0).cast("long"))
    spent = crossing["total"] - crossing["size"]
    paid = (turns.where(F.col("at") == crossing["at"])
            .withColumn("total", spent + F.sum("size").over(Window.orderBy("finish", "key")))
            .where(F.col("total") <= budget_words)
            .agg(F.max(F.struct("finish", "key")).alias("last")).first()["last"])
    if paid is None:
        return F.struct(F.lit(crossing["at"] / SLICES), F.lit(-2 ** 63).cast("long"))
    return F.struct(F.lit(paid["finish"]), F.lit(paid["key"]).cast("long"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_copies: int = 2,
                  seed: int = 17) -> DataFrame:
    """The mixed corpus in training order, with the columns of ``docs``.

    Documents left out by the plan are absent and repeated ones appear once per
    copy, each copy at its own finish time.  The result is range-sorted by
    finish time, so its files read in order interleave the sources.
    """
    plan = mix_plan(docs, weights, budget, max_copies, seed)
    again = F.col("source_size") / F.col("target")
    turns = (plan.where("copies > 0").dropDuplicates(["key"])
             .select("key", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy"), "finish", again.alias("again"))
             .select("key", (F.col("finish") + F.col("copy") * F.col("again")).alias("finish")))
    rows = docs.select(row_key(docs, seed).alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return (rows.join(turns, "key").repartitionByRange(F.col("finish"), F.col("key"))
            .sortWithinPartitions("finish", "key").select("row.*"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken of each document, beside its source's size and target."""
    plan = mix_plan(read(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies", "finish")
