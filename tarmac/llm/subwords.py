"""Hashed pieces of words as model inputs, and labelled samples to fit models on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import NO_LETTER, find_words, mixed, span_hashes, window_starts


@dataclass
class Vocabulary:
    """The distinct lower-case words of some texts and their hashed pieces.

    Row i of the texts has words ids[first[i]:first[i + 1]]. Word w has the
    hash hashes[w] and the pieces pieces[bounds[w]:bounds[w + 1]].
    """

    first: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each word, the sum of its pieces' rows in `table`."""
        if not len(self.pieces):
            return np.zeros((len(self.hashes), table.shape[1]), table.dtype)
        return np.add.reduceat(table[self.pieces], self.bounds[:-1])  # every word has a piece


def read_vocabulary(texts: pa.Array, sizes: tuple[int, ...], buckets: int) -> Vocabulary:
    """Cut texts into words and words into pieces of `sizes` bytes, their ends marked, hashed to `buckets`,
    a power of two.

    The whole word is a piece too.
    """
    words = find_words(pc.utf8_lower(pc.fill_null(texts, "")), NO_LETTER)
    hashes, at, ids = np.unique(
        span_hashes(words.data, words.start, words.end), return_index=True, return_inverse=True)
    start, length = words.start[at], words.end[at] - words.start[at]
    # The distinct words side by side, each between two marks of value 0.
    first = np.concatenate(([0], np.cumsum(length + 2)))
    spelled = np.zeros(first[-1], np.uint64)
    inner = np.repeat(first[:-1] + 1 - (np.cumsum(length) - length), length) + np.arange(length.sum())
    source = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    spelled[inner] = words.data[source]
    # Each word's pieces lie together: the whole word, then those of each size.
    counts = np.stack([np.ones_like(length), *(np.maximum(length + 3 - size, 0) for size in sizes)])
    bounds = np.concatenate(([0], np.cumsum(counts.sum(axis=0))))
    place = bounds[:-1] + np.cumsum(counts, axis=0) - counts
    pieces = np.empty(bounds[-1], np.int64)
    pieces[place[0]] = hashes & np.uint64(buckets - 1)
    for count, at, size in zip(counts[1:], place[1:], sizes):
        begin = window_starts(first, size)
        value = np.full(len(begin), size, np.uint64)
        for k in range(size):
            value = value * np.uint64(0x100000001B3) + spelled[begin + k]
        pieces[np.repeat(at - (np.cumsum(count) - count), count) + np.arange(len(begin))] = mixed(value) & np.uint64(buckets - 1)
    return Vocabulary(words.first, ids, hashes, pieces, bounds)


def balanced_sample(df: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About per_class rows of each value of a label, chosen by a hash of the key.

    Rows with a null label are left out. Only the count of each value comes to
    the driver.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) / F.lit(float(1 << 53))
    chosen = [(F.col(label) == value) & (draw < per_class / n) for value, n in counts]
    return df.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
