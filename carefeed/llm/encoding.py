"""Token ids of texts under a public byte-level vocabulary."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Id that closes every document.
END = 0

#: How byte-level vocabularies split text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary's tokens by their bytes.

    Such files write printable Latin-1 bytes as themselves and number the other
    bytes on from code point 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte for c in token)}


class Encoder:
    """Token ids of texts, as a tokenizer file defines them.

    The file's vocabulary is handed to a faster encoder, which gives the same
    ids.  Texts that contain special tokens go to the tokenizer itself, and so
    do texts that the faster encoder refuses, such as a million spaces in a row.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = byte_ranks({t: i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in special})
        self.merges = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(self, text: str) -> np.ndarray:
        if not self.special.search(text):
            try:
                return self.merges.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern ran out of stack
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def document(self, text: str) -> np.ndarray:
        """A whole document's ids as little-endian unsigned 32-bit numbers, closed by :data:`END`."""
        return np.append(self.encode(text), np.uint32(END)).astype("<u4", copy=False)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(path)
