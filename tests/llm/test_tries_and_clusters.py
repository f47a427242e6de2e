"""Conversation tries, exact clusters and token files against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carefeed.llm import centroids, conversation_trie, token_files
from tests.llm.tables import documents, odd_documents, words

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def plain_trie(rows):
    """Expected nodes of (conv_id, turn, role, text) rows."""
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items() if c is not None}
    members = collections.defaultdict(list)
    ends = collections.defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        path = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, inside in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(inside) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


# Invented chat turns.
def chats(seed, conversations, longest, vocabulary=2):
    rng = random.Random(seed)
    rows = [(100 * rng.randrange(4) + c % 40, t, rng.choice(["user", None]), f"é{rng.randrange(vocabulary)}" * rng.randrange(3))
            for c in range(conversations) for t in range(rng.randrange(1, longest))]
    rows += [(7, None, "user", "no turn"), (7, 3, None, None), (None, 1, "user", "no conversation"), (850, 0, "user", "alone")]
    return rows + rows[:5]


@pytest.mark.parametrize("height, longest", [(2, 30), (3, 9), (8, 20)])
def test_trie_matches_a_plain_one(spark, height, longest):
    # Equal turn numbers are ordered by a hash, so turns are numbered apart here.
    rows = [(c, None if t is None else i, role, text) for i, (c, t, role, text) in enumerate(chats(height, 60, longest))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'kept' AS key", "1 AS up")
    got = conversation_trie.conversation_trie(table.repartition(5), height).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == plain_trie(rows)
    assert conversation_trie.conversation_trie(table.limit(0)).count() == 0


def test_repeated_turns_do_not_depend_on_row_order(spark):
    table = spark.createDataFrame(chats(1, 40, 6), "conv_id long, turn long, role string, text string")
    runs = [sorted(map(str, conversation_trie.conversation_trie(table.repartition(n)).collect())) for n in (2, 7)]
    assert runs[0] == runs[1]


def test_member_ids_are_hashed_across_runs(spark):
    ids = random.Random(3).sample(range(10 ** 6), 500)
    ends = spark.createDataFrame([(bytes([i % 3 == 0]), i) for i in ids], "key binary, conv_id long").repartition(4)
    got = {bytes(r["key"]): r["ends_sha256"] for r in conversation_trie.member_hashes(ends, run=7).collect()}
    assert got == {bytes([k]): hashlib.sha256(",".join(str(i) for i in sorted(ids) if (i % 3 == 0) == k).encode()).hexdigest()
                   for k in (False, True)}


def plain_clusters(ids, vectors, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest())
    means = vectors[order[:clusters]]
    for r in range(rounds + 1):
        apart = ((vectors[:, None] - means[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if r < rounds:
            means = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else m
                              for c, m in enumerate(means)])
    return nearest, apart.min(axis=1), means


EMBEDDINGS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("checkpoint", [2, 20])
def test_clusters_match_plain_ones(spark, monkeypatch, checkpoint):
    monkeypatch.setattr(centroids, "ROUNDS_PER_CHECKPOINT", checkpoint)
    rng = np.random.default_rng(4)
    usable = [(i if i % 50 else None, rng.normal(i % 5, 0.5, 4).astype(np.float32).tolist(), i) for i in range(1, 260)]
    usable[50:60] = [(1000 + i, usable[3][1], 0) for i in range(10)]
    odd = [(1, None, 0), (2, [], 0), (3, [1.0] * 3, 0), (4, [1.0, None, 1.0, 1.0], 0), (5, [float("nan")] * 4, 0),
           (6, [float("-inf"), 0.0, 0.0, 0.0], 0)]
    table = spark.createDataFrame(usable + odd, EMBEDDINGS).selectExpr("*", "1 AS cluster", "2 AS vector").repartition(3)
    rows = centroids.cluster_embeddings(table, clusters=6, rounds=5, dimensions=4).collect()
    vectors = np.floor(np.array([u[1] for u in usable], np.float64) * 1024).astype(int)
    nearest, apart, means = plain_clusters([u[0] for u in usable], vectors, 6, 5)
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    expected = [(u[0], c, d, apart[nearest == c].sum(), apart.sum(), names[c]) for u, c, d in zip(usable, nearest, apart)]
    assert sorted(map(tuple, rows), key=str) == sorted([tuple(x.item() if hasattr(x, "item") else x for x in e) for e in expected], key=str)


def test_few_and_unfit_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [5.0, 2.0], 0)], EMBEDDINGS)
    assert {r["vec_id"]: r["distance"] for r in centroids.cluster_embeddings(table, dimensions=2).collect()} == {1: 0, 2: 0}
    assert centroids.cluster_embeddings(table.limit(0), dimensions=2).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_embeddings(spark.createDataFrame([(1, [1e30, 2.0], 0)], EMBEDDINGS), dimensions=2)


def test_token_files_hold_every_id_in_order(spark, scratch_dir):
    texts = {i * 7 % 90: words(i, 20 * i) for i in range(90)} | {91: None, 92: "", 93: "a" + " " * 5000}
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents(spark, list(texts.items())), TOKENIZER, folder)
    encode = Tokenizer.from_file(TOKENIZER).encode
    stream, expected = [], []
    for i in sorted(texts):
        ids = encode(texts[i] or "", add_special_tokens=False).ids + [0]
        expected.append((i, len(stream), len(ids), ids))
        stream += ids
    files = token_files.read_token_files(spark, folder)
    assert [tuple(r) for r in files.orderBy("start").collect()] == expected
    sums = token_files.checksums(files).collect()
    assert sorted(map(tuple, sums)) == [(i, a, n, zlib.crc32(np.array(t, "<u4").tobytes())) for i, a, n, t in expected]
    for first, last in [(0, 1), (3000, 9000), (len(stream) - 5, len(stream) + 99), (10 ** 9, 10 ** 9 + 1)]:
        span = token_files.read_span(spark, folder, first, last).orderBy("start").collect()
        assert [t for r in span for t in r["tokens"]] == stream[first:last]


def test_token_files_allow_selective_reads(spark, scratch_dir):
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents(spark, [(i, words(i, 300)) for i in range(400)]), TOKENIZER, folder)
    part = next(f for f in sorted(os.listdir(folder)) if f.endswith(".parquet"))
    group = pq.ParquetFile(f"{folder}/{part}").metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert columns["start"].encodings == ("DELTA_BINARY_PACKED",)


def test_token_files_of_odd_documents(spark, scratch_dir):
    docs = odd_documents(spark)
    token_files.write_token_files(docs, TOKENIZER, f"{scratch_dir}/odd")
    files = token_files.read_token_files(spark, f"{scratch_dir}/odd").orderBy("start").collect()
    ids = sorted([r["doc_id"] for r in docs.collect()], key=lambda i: (i is not None, i or 0))
    assert [r["doc_id"] for r in files] == ids
    assert [r["start"] for r in files] == np.cumsum([0] + [r["n_tokens"] for r in files])[:-1].tolist()
    token_files.write_token_files(docs.limit(0), TOKENIZER, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
