"""Words of whole texts as numpy arrays, for functions that run inside Arrow batches.

A word is a run of bytes other than space and the five ASCII controls 0x09 to
0x0D. Everything here works on the UTF-8 bytes of a slice of rows at once, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Every ASCII character that is neither a letter nor a digit.
NO_LETTER = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


@dataclass
class Words:
    """Word spans in `data`; the words of row i are first[i] up to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self, i: int, keep: np.ndarray | None = None) -> bytes:
        """The words of row i, or those that `keep` marks, joined by one space."""
        a, b = self.first[i], self.first[i + 1]
        spans = np.column_stack((self.start[a:b], self.end[a:b]))
        raw = self.data
        return b" ".join([raw[s:e].tobytes() for s, e in (spans if keep is None else spans[keep]).tolist()])


def row_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about `most` bytes; a longer text is a slice of its own."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    begin, held = 0, 0
    for i, n in enumerate(size.tolist()):
        if held and held + n > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += n
    if begin < batch.num_rows:
        yield batch.slice(begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins; a null is empty."""
    flat = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    held = flat.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, between: np.ndarray = SPACE) -> Words:
    """Every word of every row of a text column; `between` marks the bytes that part words."""
    data, offsets = text_bytes(column)
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]  # words end with their row, also where two rows touch
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _POWERS


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand. Spans come in order.

    Long data is read in stretches, so that memory does not follow its length.
    """
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        low = start[at]
        stop = max(at + 1, int(np.searchsorted(end, low + SLICE_BYTES, side="right")))
        begins, ends = start[at:stop] - low, end[at:stop] - low
        power, inverse = _powers(int(ends[-1]) + 1)
        sums = np.zeros(ends[-1] + 1, np.uint64)
        np.cumsum((data[low:low + ends[-1]].astype(np.uint64) + np.uint64(1)) * power[:ends[-1]], out=sums[1:])
        found[at:stop] = (sums[ends] - sums[begins]) * inverse[begins]
        at = stop
    return mixed(found)


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive word hashes, by the position of the first."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mixed(total)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions whose next n words belong to one row."""
    sizes = np.maximum(np.diff(first) - n + 1, 0)
    ahead = np.cumsum(sizes) - sizes
    return np.repeat(first[:-1] - ahead, sizes) + np.arange(sizes.sum())
