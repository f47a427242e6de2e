"""Token counts under a unigram model, by dynamic programming over a trie of pre-tokens.

A pre-token's best split into vocabulary pieces is found from the best splits of
its beginnings.  Words share beginnings, so distinct pre-tokens are put in a trie
and each prefix is scored once, however many words go through it; the node where
a pre-token ends holds its number of tokens.  A document's count is the sum over
its words.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from carefeed.llm.text import map_texts, read

#: How byte-level vocabularies split text before looking for pieces.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def piece_scores(path: str) -> dict[bytes, float]:
    """Log probabilities of a vocabulary's pieces, from a file of ``piece rank`` lines (pieces in base64).

    Ranks order pieces by how often they occur, so probabilities follow the
    Zipf-Mandelbrot law.  Single bytes come first in such files whatever their
    frequency; they are the fallback for what no longer piece covers and take
    the last rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    last = max(ranks.values())
    weights = {p: 1 / ((last if len(p) == 1 else r) + 2.7) for p, r in ranks.items()}
    total = sum(weights.values())
    return {p: math.log(w / total) for p, w in weights.items()}


class PieceTrie:
    """Counts tokens of pre-tokens; every byte must be a piece."""

    def __init__(self, scores: dict[bytes, float]):
        # Endings of pieces that are no pieces themselves lead on to longer ones; what is absent ends the search.
        self.endings: dict[bytes, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.endings |= scores

    def count(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """Number of tokens in the likeliest split of each word.

        Sorted words visit their trie depth first, so the path from the root to
        the current node is all that has to be kept: a word starts where it
        leaves the last one, with the scores of the shared prefix in place.
        """
        find, absent = self.endings.get, 0
        best, tokens = [0.0], [0]  # by depth
        before, out = b"", {}
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, number = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = find(word[start:end], absent)
                    if score is absent:
                        break
                    if score is not None and best[start] + score > top:
                        top, number = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(number)
            out[word] = tokens[-1]
            before = word
        return out


class TokenCounter:
    """Token counts of texts, with the counts of words remembered up to a bound."""

    MOST, LONGEST = 500_000, 64

    def __init__(self, path: str):
        self.trie = PieceTrie(piece_scores(path))
        self.known: dict[str, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}

    def _measure(self, chunks: Iterable[str]) -> dict[str, tuple[int, int]]:
        """(pre-tokens, tokens) of each chunk of text."""
        # A space and letters are one pre-token; only other chunks need the pattern.
        parts = {c: [c] if c[1:].isalpha() and c[0] == " " else PRE_TOKEN.findall(c) for c in chunks}
        counted = self.trie.count({p.encode() for ps in parts.values() for p in ps})
        found = {c: (len(ps), sum([counted[p.encode()] for p in ps])) for c, ps in parts.items()}
        return {c: self.pairs.setdefault(pair, pair) for c, pair in found.items()}

    def measure(self, texts: list[str]) -> list[tuple[int, int]]:
        """The same of whole texts.  The new words of all of them enter the trie together."""
        bags = [_chunks(t) for t in texts]
        every = set().union(*bags)
        if len(self.known) + len(every) > self.MOST:
            self.known = {c: self.known[c] for c in every & self.known.keys()}
        known = self.known
        known.update(self._measure(every - known.keys()))
        out = []
        for bag in bags:
            rows = [known[c] for c in bag]
            out.append((sum([r[0] for r in rows]), sum([r[1] for r in rows])))
        for c in [c for c in every if len(c) > self.LONGEST]:
            del known[c]
        return out


_RUNS = re.compile(r"\s\s")


def _chunks(text: str) -> list[str]:
    """A text as chunks whose pre-tokens are those of the text.

    No pre-token spans a single space from its left, so text splits there; text
    with runs of white space is split into its pre-tokens themselves.
    """
    if _RUNS.search(text):
        return PRE_TOKEN.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_tokens, n_pretokens``.

    ``vocabulary`` is the path of a rank file that every executor can read.
    Null and empty texts count 0; each input row has its row.
    """
    def measure(texts: list[str]) -> list:
        rows = _counter(vocabulary).measure(texts)
        return [pa.array([r[i] for r in rows], pa.int64()) for i in (1, 0)]

    fields = [StructField("n_tokens", LongType()), StructField("n_pretokens", LongType())]
    return map_texts(docs, fields, measure)


def tokens_by_document(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Token counts of all documents.

    ``vocabularies`` is the folder of vocabulary files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read(spark, folder, "documents"), path)
