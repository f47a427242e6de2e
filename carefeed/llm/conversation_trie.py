"""Shared beginnings of conversations, as a trie with totals per node.

A node stands for one sequence of first turns; its key is a 128-bit hash chained
along the turns, so equal beginnings meet by grouping on the key.  Subtree totals
are rolled up in bands of fixed height.  A node adds its values to its ancestors
in its own band only.  The totals of the bands' roots then form a trie of their
own, with one level for each band, which is rolled up in the same way; what comes
out flows down into the band above each root.  No node is copied more often than
a band is high, and the number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.llm.text import read
from carefeed.session import checkpoint_dir

#: Conversations whose ids agree up to their last two digits begin alike.
FAMILY = 100
#: At most this many turns, less one, come from the first conversation of a family.
MOST_SHARED = 6

ROOT = bytes(16)

_STEPS = "conv_id long, key binary, depth long, chars long, up array<array<binary>>, last boolean"


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, family, shared, mark, chars``, partitioned by family and sorted.

    ``mark`` is a hash of role and text and stands for the turn from here on;
    ``chars`` counts the text's code points.  Families' first conversations
    lead, and turns follow in their order, null first; equal ones by their marks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    conv = F.col("conv_id")
    shared = F.crc32(conv.cast("string").cast("binary")) % MOST_SHARED
    rows = conversations.where(conv.isNotNull()).select(
        conv.cast("long").alias("conv_id"), (conv - conv % FAMILY).cast("long").alias("family"), shared.alias("shared"), "turn",
        mark.alias("mark"), F.length(text).cast("long").alias("chars"))
    return rows.repartition("family").sortWithinPartitions(
        "family", F.col("conv_id") != F.col("family"), "conv_id", "turn", "mark").drop("turn")


class Path:
    """The nodes on the way to the current turn, as far as later ones need them.

    For every level of bands only the nodes of the current band are kept.
    """

    def __init__(self, height: int):
        self.height, self.depth, self.key = height, 0, ROOT
        self.bands = [[ROOT]]

    def step(self, mark: bytes) -> list[list[bytes]]:
        """Go one turn down.  Returns the new node's ancestors in the band above it, for each level that it is on.

        The node's parent comes last in the first list.
        """
        self.depth += 1
        self.key = hashlib.sha256(self.key + mark).digest()[:16]
        up, place = [], self.depth
        for level in range(64):
            if level == len(self.bands):
                self.bands.append([ROOT])
            up.append(list(self.bands[level]))
            if place % self.height:
                self.bands[level].append(self.key)
                break
            self.bands[level] = [self.key]  # the root of a new band, and a node of the level above
            place //= self.height
        return up


def walk_turns(turns: DataFrame, height: int) -> DataFrame:
    """One row per conversation and node on its way: ``conv_id, key, depth, chars, up, last``.

    Each conversation gets its family's first turns in place of as many of its
    own.  Rows are read in order and only the current path is kept, so the
    length of a conversation does not matter.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = conv = path = held = None
        first: list[tuple[bytes, int]] = []
        for batch in batches:
            out = []

            def take(mark: bytes, chars: int) -> None:
                nonlocal held
                out.append(held)
                up = path.step(mark)
                held = (conv, path.key, path.depth, chars, up, False)

            for c, f, shared, mark, chars in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if f != family:
                    family, first = f, []
                if c != conv:
                    if held:
                        out.append((*held[:-1], True))
                    conv, path, own = c, Path(height), 0
                    held = (conv, ROOT, 0, 0, [], False)
                    for turn in first[:shared]:
                        take(*turn)
                own += 1
                if c == f and own < MOST_SHARED:
                    first.append((mark, chars))
                if own > shared or c == f:
                    take(mark, chars)
            yield _batch(out)
        if held:
            yield _batch([(*held[:-1], True)])

    return turns.select("conv_id", "family", "shared", "mark", "chars").mapInArrow(walk, _STEPS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "key": pa.binary(), "depth": pa.int64(), "chars": pa.int64(),
             "up": pa.list_(pa.list_(pa.binary())), "last": pa.bool_()}
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def subtree_totals(nodes: DataFrame, values: list[str], level: int = 0) -> DataFrame:
    """``key`` and the sums of ``values`` over each node's subtree.

    ``nodes`` has ``key, up`` and the values; ``up[level]`` lists a node's
    ancestors in the band above it, and a node with a longer ``up`` is the root
    of a band on this level.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(*[F.sum(v).alias(v) for v in values])

    top = (F.size("up") > level + 1) | (F.size("up") == 0)
    above = F.get("up", F.lit(level))
    inside = summed(nodes.select(F.explode(F.when(top, F.array("key")).otherwise(
        F.concat(F.array("key"), above))).alias("key"), *values))
    tops = nodes.where(top).select("key", "up")
    if tops.where(F.size("up") > 0).isEmpty():
        return inside
    inside = inside.checkpoint()
    done = subtree_totals(tops.join(inside, "key").checkpoint(), values, level + 1)
    # A band's root has its full total now; the nodes between it and the next root above still lack it.
    lower = done.join(tops.where(F.size("up") > 0), "key")
    down = lower.select(F.explode(F.slice(above, F.lit(2), F.greatest(F.size(above) - 1, F.lit(0)))).alias("key"), *values)
    rest = inside.join(tops.select("key"), "key", "left_anti")
    return summed(rest.unionByName(down)).unionByName(done)


def member_hashes(ends: DataFrame, run: int = 10_000) -> DataFrame:
    """``key, ends_sha256``: the SHA-256 of each node's ids (``key, conv_id``), ascending and joined by commas.

    Ids are sorted and joined in runs by many tasks.  A node's runs then pass one
    after another through one hash, which holds nothing but its state.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            out = []
            for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (key != node or len(ids) == run):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = key
                ids.append(conv)
            yield runs(out)
        if ids:
            yield runs([(node, ids[0], ",".join(map(str, ids)))])

    def runs(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))],
                                          names=["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield hashes(done)
        if state:
            yield hashes([(node, state.hexdigest())])

    def hashes(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 2
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())],
                                          names=["key", "ends_sha256"])

    joined = ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(join, "key binary, first long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").select("key", "ids") \
        .mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame, height: int = 8) -> DataFrame:
    """One row for every distinct beginning of the conversations.

    A conversation takes its first turns from the first one of its family, the
    id rounded down to hundreds: as many as the id's crc32 modulo 6 says, in
    place of as many of its own.  Returns ``conv_id`` (the least id among the
    node's conversations), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (characters that need no second pass if shared
    turns are processed once, over the subtree) and ``ends_sha256`` (of the ids
    that end at the node).

    A null role or text counts as empty.  Turns with equal numbers are ordered
    by content, and repeated rows are turns of their own.  Rows without a
    ``conv_id`` belong to no conversation.  An empty table has no nodes.
    ``height`` is that of a band.
    """
    checkpoint_dir(conversations.sparkSession)
    steps = walk_turns(turns_in_order(conversations), height).checkpoint()
    # Ancestors follow from the key, so grouping by them too changes nothing and keeps the aggregation in hash tables.
    nodes = steps.groupBy("key", "depth", "chars", "up").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = nodes.withColumn("parent", F.element_at(F.get("up", F.lit(0)), -1)).checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "key", "left").fillna(0, ["n_children"])
    valued = nodes.select("key", "up", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(subtree_totals(valued, ["n_leaves", "saved_tokens"]), "key") \
        .join(member_hashes(steps.where("last")), "key", "left").join(parents, "parent", "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations."""
    return conversation_trie(read(spark, folder, "conversations"))
