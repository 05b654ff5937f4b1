"""Whole batches of texts as word hashes, and hashes of every run of k words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def plain_texts(texts: pa.Array) -> pa.Array:
    """The texts in memory of their own, with null as empty.

    Arrow's string functions can damage slices of longer arrays.
    """
    return pc.fill_null(texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts)))), "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """``(offsets, words)``: words are runs of anything but space and the controls 9 to 13.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(plain_texts(texts))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
    return offsets, words.filter(pa.array(full)).dictionary_encode()


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of every word; each distinct word is hashed once."""
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes of runs of words, from one pass over the words' hashes."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, BASE)
        powers[0] = 1
        self.back = np.full(n + 1, BASE_INVERSE)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * np.cumprod(powers)[:n], out=self.sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` to ``end`` (exclusive), wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, k: int) -> np.ndarray:
        """The hash of every ``k`` consecutive words."""
        n = max(0, len(self.sums) - k)
        return mix((self.sums[k:] - self.sums[:n]) * self.back[:n] + np.uint64(k))
