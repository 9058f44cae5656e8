"""Short test items inside long documents, by size-partitioned MinHash.

MinHash compares sets of like size; a short item inside a long document would
have hardly any similarity to it. So items are partitioned by size, and for
each partition documents are read in overlapping windows of twice its largest
item. An item then lies whole in a window and makes up at least a fifth of it,
which SIGNATURE minima miss about once in a million. Each pair found is
verified by the share of the item's shingles that the document contains.

Items too short for a shingle are looked up whole, among the document's
sequences of as many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.words import NO_LETTER, find_words, row_slices, shingle_hashes, span_hashes, text_bytes, window_starts

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
SIGNATURE = 64
BLOCK_BYTES = 16 << 20

_TABLE = 1 << 16
_DRAW = np.random.default_rng(7)
_FACTORS = _DRAW.integers(1 << 31, 1 << 32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
_TERMS = _DRAW.integers(0, 1 << 32, SIGNATURE, dtype=np.uint32)


# Lead bytes of characters in scripts that put no space between words, among others.
_UNSPACED_LEADS = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xF0])
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, and where those of each text begin.

    In scripts without spaces between words, each character is a word.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    if _UNSPACED_LEADS[text_bytes(lower)[0]].any():
        lower = pc.replace_substring_regex(lower, _UNSPACED, r" \1 ")
    words = find_words(lower, NO_LETTER)
    return span_hashes(words.data, words.start, words.end), words.first


def _shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of `size` words, and where those of each text begin."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    return shingle_hashes(words, size)[window_starts(first, size)], np.concatenate(([0], np.cumsum(count)))


def _steps(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's stretch into steps of `size`: where the steps begin, and where those of each row do."""
    count = -(-np.diff(first) // size)
    rows = np.concatenate(([0], np.cumsum(count)))
    return np.repeat(first[:-1] - rows[:-1] * size, count) + np.arange(rows[-1]) * size, rows


@dataclass
class Partition:
    """Items of up to `most` shingles: their numbers, and for each of the SIGNATURE functions their minima."""

    most: int
    items: np.ndarray
    minima: np.ndarray
    present: np.ndarray  # by function and the low bits of a minimum


class ItemIndex:
    """A block of test items, partitioned by size.

    Items below SHINGLE_WORDS words are kept apart by their number of words, as one hash each.
    """

    def __init__(self, items: list[tuple[object, str]]):
        words, ends = _word_hashes(pa.array([text for _, text in items], pa.string()))
        self.short = {}
        for n in range(1, SHINGLE_WORDS):
            mine = np.flatnonzero(np.diff(ends) == n)
            if len(mine):
                whole = shingle_hashes(words, n)[ends[mine]]
                order = np.argsort(whole, kind="stable")
                self.short[n] = whole[order], mine[order]
        hashes, first = _shingles(words, ends)
        self.ids = [key for key, _ in items]
        self.shingles = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        size = np.array([len(s) for s in self.shingles])
        level = np.ceil(np.log2(np.maximum(size, 4))).astype(int)
        self.partitions = []
        for k in np.unique(level[size > 0]):
            mine = np.flatnonzero((level == k) & (size > 0))
            minima = np.stack([
                (self.shingles[i].astype(np.uint32)[:, None] * _FACTORS + _TERMS).min(axis=0) for i in mine])
            present = np.zeros((SIGNATURE, _TABLE), bool)
            present[np.arange(SIGNATURE), minima % _TABLE] = True
            self.partitions.append(Partition(1 << int(k), mine, minima, present))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that share a minimum in some window."""
        found: set[tuple[int, int]] = set()
        if not len(hashes) or not self.partitions:
            return found
        low = hashes.astype(np.uint32)
        base = self.partitions[0].most
        begin, rows = _steps(first, base)
        steps = [_steps(rows, p.most // base) for p in self.partitions]
        owners = [np.repeat(np.arange(len(own) - 1), np.diff(own)) for _, own in steps]
        for f in range(SIGNATURE):
            least = np.minimum.reduceat(low * _FACTORS[f] + _TERMS[f], begin)
            for part, (at, _), owner in zip(self.partitions, steps, owners):
                # Minima of stretches as long as the largest item; a window is two of them.
                stretch = np.minimum.reduceat(least, at)
                window = stretch.copy()
                np.minimum(stretch[:-1], stretch[1:], out=window[:-1], where=owner[:-1] == owner[1:])
                for w in np.flatnonzero(part.present[f, window % _TABLE]):
                    found.update((int(owner[w]), int(i)) for i in part.items[part.minima[:, f] == window[w]])
        return found

    def contained(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item, containment) of every item found in a text."""
        words, ends = _word_hashes(texts)
        pairs = [(row, item, 1.0) for n in self.short for row, item in sorted(self.whole(words, ends, n))]
        hashes, first = _shingles(words, ends)
        for row, item in sorted(self.candidates(hashes, first)):
            share = float(np.isin(self.shingles[item], hashes[first[row]:first[row + 1]]).mean())
            if share >= LEAST_CONTAINMENT:
                pairs.append((row, item, share))
        return pairs

    def whole(self, words: np.ndarray, ends: np.ndarray, n: int) -> set[tuple[int, int]]:
        """(row, item) pairs where all n words of a short item stand in a row in the text."""
        wanted, items = self.short[n]
        hashes, first = _shingles(words, ends, n)
        low, high = (np.searchsorted(wanted, hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(low < high)
        rows = np.searchsorted(first, hit, side="right") - 1
        seen = set(zip(rows.tolist(), low[hit].tolist(), high[hit].tolist()))
        return {(row, int(item)) for row, a, b in seen for item in items[a:b]}


def find_items(
    df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and a test item it contains, as (key, item_key, containment).

    An item is contained when at least LEAST_CONTAINMENT of its distinct 5-word
    shingles occur in the document; case and punctuation do not count. An item
    of fewer than five words is contained when the document has its words in a
    row. In scripts that put no space between words, each character is a word.

    Null and empty texts contain nothing, and items without a word are in no
    document. The items are the query set: they are sent to the documents in
    blocks of about BLOCK_BYTES. Repeated rows on either side give repeated
    pairs.
    """
    schema = T.StructType([
        df.schema[key], T.StructField(item_key, items.schema[item_key].dataType), T.StructField("containment", T.DoubleType())])
    own_type = pa.string() if isinstance(schema[item_key].dataType, T.StringType) else pa.int64()

    def search(index: ItemIndex, part: pa.RecordBatch) -> pa.RecordBatch:
        pairs = index.contained(part[text])
        rows, found, share = (pa.array([p[k] for p in pairs], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64())))
        own = pa.array([index.ids[i] for i in found.to_pylist()], own_type)
        return pa.RecordBatch.from_arrays([part[key].take(rows), own, share], schema.names)

    documents = df.select(df[key], df[text])
    found = [_each_slice(documents, shared, text, search, schema) for shared in _item_blocks(items, item_key, item_text)]
    return reduce(lambda a, b: a.unionByName(b), found)


def _item_blocks(items: DataFrame, item_key: str, item_text: str) -> Iterator[Broadcast]:
    """The indexed items in blocks of about BLOCK_BYTES; at least one block."""
    blocks = items.agg(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0))).head()[0] // BLOCK_BYTES + 1
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks)) == block).select(item_key, item_text)
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in mine.collect()]))


def _each_slice(df: DataFrame, shared: Broadcast, text: str, work: Callable, schema: T.StructType) -> DataFrame:
    """Apply work(index, slice of rows) to the whole table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, text):
                yield work(shared.value, part)

    return df.mapInArrow(run, schema)


def drop_containing(
    df: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows, with all columns, whose text contains none of the test items, as `find_items` tells it.

    Rows with a null or empty text stay, and without items all do. Mind that an
    item of one common word rejects every document with that word; leave such
    items out of the table.
    """
    def keep(index: ItemIndex, part: pa.RecordBatch) -> pa.RecordBatch:
        clean = np.ones(len(part), bool)
        clean[[row for row, _, _ in index.contained(part[text])]] = False
        return part.filter(pa.array(clean))

    for shared in _item_blocks(items, item_key, item_text):
        df = _each_slice(df, shared, text, keep, df.schema)
    return df
