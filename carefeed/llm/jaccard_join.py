"""N-gram Jaccard join with signature trees.

Two texts are linked when their sets of word shingles are similar enough.  The
join finds the linked groups in three steps:

* Texts with equal sets become one item.  Items are dealt into blocks by equal
  groups of minimum hashes; with the standard settings a pair that is just
  similar enough shares no block with a chance of about one in thirty million.
* Within a block, items carry small bitmaps of their shingles.  A signature
  tree holds the combined bitmap and the range of set sizes of ever larger
  groups; walking it against itself drops pairs of whole groups whose greatest
  possible overlap is too small.  What remains ties items into clusters.
* Each cluster's texts are gathered once, and the same tree, now with exact set
  comparison at its end, decides the links.

Large blocks and clusters are split into chunks that meet pairwise, so no task
holds more than two chunks and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carefeed.llm.components import components
from carefeed.llm.text import read, text_of
from carefeed.session import checkpoint_dir

#: Words per shingle, and the least similarity of a link as a fraction.
WORDS, SIMILAR = 5, (75, 100)
#: Blocks per item and minimum hashes per block.
BANDS, ROWS = 32, 3
#: Bits of an item's bitmap, in 64-bit numbers: small ones travel with the blocks,
#: large ones are made where the sets are at hand.
BITMAP, LARGE_BITMAP = 8, 64
#: Items per chunk of a large block or cluster.
CHUNK = 4096


class _WordHashes(dict):
    """Hashes of words, remembered per worker up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_known = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Letters A to Z are lowered and words are split at ASCII white space.  A text
    of fewer words than a shingle is one shingle; without words there is none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    n = len(words) - width + 1
    rolled = np.full(n, width, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    return np.unique(_mixed(rolled))


def bitmap(hashes: np.ndarray, size: int = BITMAP) -> np.ndarray:
    """One bit per shingle in a bitmap; different shingles may share a bit."""
    bits = np.zeros(64 * size, np.uint8)
    bits[(hashes % np.uint64(64 * size)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


_rng = np.random.default_rng(3)
_FACTORS = _rng.integers(0, 2 ** 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2 ** 32, (BANDS * ROWS, 1), np.uint32)


def block_keys(hashes: np.ndarray) -> np.ndarray:
    """The blocks of a set, one per band."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (short[at:at + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


class SignatureTree:
    """Items in nodes of ever larger groups, each with a combined bitmap and a range of set sizes.

    Items are ordered by ``part`` and size, so that nodes hold alike items.
    """

    FANOUT, BATCH = 16, 1 << 16

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, part: np.ndarray):
        self.order = np.lexsort((sizes, part))
        bits, sizes, part = bits[self.order], sizes[self.order], part[self.order]
        count = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        # Per level: combined bits, fewest bits of an item, least and greatest size, least and greatest part.
        self.levels = [(bits, count, sizes, sizes, part, part)]
        while len(bits) > 1:
            at = np.arange(0, len(bits), self.FANOUT)
            bits, count, low, high, first, last = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, at, axis=0)
            self.levels.append((bits, np.minimum.reduceat(count, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether items of two nodes may be linked: their greatest overlap against the least one needed."""
        bits, count, low, high, first, last = self.levels[level]
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        # Every bit of an item outside the common ones is a shingle that the other side lacks.
        overlap = np.minimum(high[a] - np.maximum(count[a] - common, 0), high[b] - np.maximum(count[b] - common, 0))
        part, whole = SIMILAR
        joined = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
        return ~joined & (overlap * (part + whole) >= part * (low[a] + low[b]))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of item pairs of different parts that may be linked."""
        root = np.zeros(1, np.int64)
        waiting = [(len(self.levels) - 1, root, root)]
        while waiting:
            level, a, b = waiting.pop()
            keep = self._possible(level, a, b)
            if level == 0:
                keep &= a != b
                if keep.any():
                    yield self.order[a[keep]], self.order[b[keep]]
                continue
            a, b = a[keep], b[keep]
            size, child = len(self.levels[level - 1][0]), np.arange(self.FANOUT)
            step = self.BATCH // self.FANOUT ** 2
            for at in range(0, len(a), step):
                left = a[at:at + step, None, None] * self.FANOUT + child[:, None]
                right = b[at:at + step, None, None] * self.FANOUT + child[None, :]
                left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
                inside = (left <= right) & (right < size) & (left < size)
                waiting.append((level - 1, left[inside], right[inside]))


def _exact(sets: list[np.ndarray], a: int, b: int) -> bool:
    x, y = sets[a], sets[b]
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    common = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return SIMILAR[1] * common >= SIMILAR[0] * (len(x) + len(y) - common)


def linked_groups(bits: np.ndarray, sizes: np.ndarray, linked: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """The group of each item, named by one of its members.

    Items that may be linked by their bitmaps share a group; with ``linked``,
    only items that it confirms.  A first pass compares items with the first
    ungrouped one, which settles groups of near copies in linear time; the tree
    finds what ties the resulting groups together.
    """
    n = len(sizes)
    root = np.arange(n)

    def top(i: np.ndarray) -> np.ndarray:
        above = root[i]
        while (root[above] != above).any():
            above = root[above]
        return above

    alone, count = np.arange(n), np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    part, whole = SIMILAR
    for _ in range(8):
        if len(alone) < 2:
            break
        head, rest = alone[0], alone[1:]
        common = np.bitwise_count(bits[rest] & bits[head]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(sizes[rest] - count[rest] + common, sizes[head] - count[head] + common)
        near = overlap * (part + whole) >= part * (sizes[rest] + sizes[head])
        if linked is not None:
            near[near] = [linked(int(i), int(head)) for i in rest[near]]
        root[rest[near]] = head
        alone = rest[~near]
    while not (root == root[0]).all():
        before = groups = len(np.unique(root))
        for a, b in SignatureTree(bits, sizes, root.copy()).pairs():
            while len(a):
                ra, rb = top(a), top(b)
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                # One pair of each two groups at a time: a confirmed link settles the others.
                _, first = np.unique(np.minimum(ra, rb) * n + np.maximum(ra, rb), return_index=True)
                for i in first:
                    above, below = top(a[i:i + 1]), top(b[i:i + 1])
                    if above != below and (linked is None or linked(int(a[i]), int(b[i]))):
                        root[above] = below
                        groups -= 1
                rest = np.ones(len(a), bool)
                rest[first] = False
                a, b = a[rest], b[rest]
            if 2 * groups <= before:  # a tree of the merged groups has far fewer pairs left
                break
        root = top(np.arange(n))
        if 2 * groups > before:
            break
    return root


def _in_chunks(size: Column, item: Column) -> Column:
    """The chunk pairs in which an item of a group of ``size`` takes part."""
    return F.expr(f"""
        explode(transform(sequence(0L, ({size}) div {CHUNK}L),
                          j -> struct(least(j, pmod(xxhash64({item}), ({size}) div {CHUNK}L + 1)) AS i,
                                      greatest(j, pmod(xxhash64({item}), ({size}) div {CHUNK}L + 1)) AS j)))""")


def _group_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; the last group of a batch waits for its rest."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is None or any(c[0] != v for c, v in zip(columns, last))
        last = [c[-1] for c in columns]
        starts = np.flatnonzero(new)
        if len(starts):
            at = int(starts[-1])
            if held or at:
                yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = [batch.slice(at)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = [table[k].to_numpy() for k in keys]
    new = np.ones(table.num_rows, bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.append(np.flatnonzero(new), table.num_rows)


_EDGES = StructType([StructField("a", LongType()), StructField("b", LongType())])


def _edges(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, np.int64) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _tie_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that tie the items of each block that may be linked."""
    keys = ["key", "i", "j"]
    for table in _group_runs(batches, keys):
        starts = _starts(table, keys)
        node, sizes = table["node"].to_numpy(), table["size"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, BITMAP)
        pairs = []
        for at, end in zip(starts[:-1], starts[1:]):
            if end - at > 1:
                group = linked_groups(bits[at:end], sizes[at:end])
                tied = np.flatnonzero(group != np.arange(end - at))
                pairs.append((node[at:end][tied], node[at:end][group[tied]]))
        yield _edges(pairs)


def _once_per_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose node did not occur before in the same task: repeated rows stay out of the shuffle that follows."""
    seen: set[int] = set()
    for batch in batches:
        new = []
        for node in batch.column("node").to_pylist():
            new.append(node not in seen)
            seen.add(node)
        yield batch.filter(pa.array(new, pa.bool_()))


def _link_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between the items of each cluster that are linked, by exact comparison of their sets."""
    last, nodes, sets = None, [], []

    def links() -> pa.RecordBatch:
        if len(nodes) < 2:
            return _edges([])
        group = linked_groups(np.array([bitmap(s, LARGE_BITMAP) for s in sets]), np.array([len(s) for s in sets]),
                              lambda a, b: _exact(sets, a, b))
        tied = np.flatnonzero(group != np.arange(len(nodes)))
        names = np.array(nodes, np.int64)
        return _edges([(names[tied], names[group[tied]])])

    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("root", "i", "j", "node", "text")))
        for root, i, j, node, text in rows:
            if (root, i, j) != last:
                yield links()
                last, nodes, sets = (root, i, j), [], []
            if nodes and nodes[-1] == node:  # the same row, from another task
                continue
            nodes.append(node)
            sets.append(shingles(text))
    yield links()


def _signatures(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, text_key, n_shingles, set_key, keys, bits``; a set without shingles has no keys."""
    rows = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_key", F.xxhash64("text"))
    schema = "text_key long, n_shingles long, set_key binary, keys array<long>, bits binary"
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(schema).fields])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([block_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                pa.array([bitmap(s).tobytes() for s in sets], pa.binary())], names=schema.names)

    return rows.mapInArrow(sign, schema)


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of :func:`jaccard_groups` and ``group``, a number that no two groups share.

    Texts without words have no number.
    """
    checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs).checkpoint()
    filled = signed.where("n_shingles > 0")
    # One item per set, with one row that still has its text.
    items = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.max(F.struct("doc_id", "text_key")).alias("row"),
        F.first("n_shingles").alias("size"), F.first("keys").alias("keys"), F.first("bits").alias("bits")).checkpoint()
    items = items.withColumn("node", F.monotonically_increasing_id())

    keyed = items.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = (keyed.join(shared, "key").select("node", "key", _in_chunks("n", "node").alias("c"))
              .join(items.select("node", "size", "bits"), "node").select("key", "c.i", "c.j", "node", "size", "bits"))
    ties = blocks.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_tie_blocks, _EDGES)
    clusters = components(ties)

    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    members = (clusters.join(sizes, "root").join(items.select("node", "row"), "node")
               .select("node", "root", "n", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")))
    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("text_key", F.xxhash64("text"))
    gathered = (texts.join(members, texts["doc_id"].eqNullSafe(members["id"]) & (texts["text_key"] == members["key"]))
                .select("root", "n", "node", "text").mapInArrow(_once_per_node, "root long, n long, node long, text string")
                .select("root", _in_chunks("n", "node").alias("c"), "node", "text").select("root", "c.i", "c.j", "node", "text"))
    links = gathered.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "node").mapInArrow(_link_clusters, _EDGES)
    groups = components(links)

    named = groups.join(items.select("node", "least_id"), "node")
    named = named.join(named.groupBy("root").agg(F.min("least_id").alias("name")), "root").select("node", "root", "name")
    names = items.join(named, "node", "left").select(
        "set_key", F.coalesce("name", "least_id").alias("name"), F.coalesce("root", "node").alias("group"))
    return signed.join(names, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"), "group")


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are linked, directly or through others.

    Returns one row per input row: ``doc_id, text_key, n_shingles,
    component_id``.  ``component_id`` is the smallest id in the group; a text
    without words is alone.  Rows with equal sets are always in one group.  Null
    ids take part but never name a group unless it has no other id.  Where ids
    repeat or are null, groups may carry the same name.  An empty table gives no
    rows.
    """
    return _grouped(docs).drop("group")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with the columns of ``docs``.

    The document with the smallest id stays; one without an id stays if its
    group has no other.  Texts without words are kept.
    """
    stay = (_grouped(docs).where("n_shingles > 0").groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("row"))
            .select(F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")))
    key = F.xxhash64(text_of(docs))
    wordless = ~F.regexp_like(text_of(docs), F.lit(r"[^\x20\x09-\x0D]"))
    rows = docs.select(docs["doc_id"].alias("id"), key.alias("key"), wordless.alias("wordless"),
                       F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    kept = rows.where("NOT wordless").alias("r").join(stay.alias("s"), F.expr("r.id <=> s.id AND r.key = s.key"), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*").unionByName(rows.where("wordless").select("row.*"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, over whole texts."""
    return jaccard_groups(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
