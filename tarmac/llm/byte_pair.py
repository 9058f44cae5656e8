"""Byte-pair encoding of whole texts by last tokens of prefixes, and decoding.

A byte string has one encoding, and so has each of its prefixes. The encoding
of a prefix is the encoding of a shorter prefix plus one last token; that last
token is unique. Storing it for every prefix length gives the encoding of the
whole string by walking back from its end, and stays valid when bytes are
appended. After an edit only the prefixes behind it are worked out again, and
only until they agree with the old ones for as long as the longest token.

Which last token is valid follows from the merge order alone: two neighbouring
tokens stand in an encoding if, while both were merged from their bytes in rank
order, the symbols on either side of their border never merged first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 62
# Pieces met lately, in two generations of this size, and pairs of tokens already compared.
_CACHED_PIECES = 300_000
_CACHED_PAIRS = 1_000_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file: one base64 token and its rank a line."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
    with open(path, "rb") as f:
        return f.read()


class BytePairs:
    """A vocabulary with its merge order."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pattern).findall
        self._borders: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two symbols whose merge makes a token of two or more bytes."""
        rank = self.ranks[token]
        for k in range(1, len(token)):
            left, right = token[:k], token[k:]
            if self.ranks.get(left, _NEVER) < rank and self.ranks.get(right, _NEVER) < rank \
                    and self._stay_apart(left, right, rank):
                return left, right
        raise ValueError(f"no merge makes token {token!r}")

    def _border(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """The symbols that stand at one end of a token while it is merged, each with the rank of its next merge."""
        found = self._borders.get((token, right))
        if found is None:
            if len(token) == 1:
                found = [(token, _NEVER)]
            else:
                inner = self._border(self._halves(token)[right], right)
                found = [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, _NEVER)]
            self._borders[token, right] = found
        return found

    def _stay_apart(self, left: bytes, right: bytes, until: int = _NEVER) -> bool:
        """Whether no merge below rank `until` crosses the border between two tokens."""
        a, b = self._border(left, True), self._border(right, False)
        i = j = 0
        while True:
            (x, next_x), (y, next_y) = a[i], b[j]
            across = self.ranks.get(x + y, _NEVER)
            # Of equal ranks the leftmost merges first.
            if across < until and across < next_x and across <= next_y:
                return False
            if next_x == next_y == _NEVER:
                return True
            if next_x <= next_y:
                i += 1
            else:
                j += 1

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether `right` can stand after `left` in an encoding."""
        known = self._follows.get((left, right))
        if known is None:
            known = self._follows[left, right] = self._stay_apart(left, right)
        return known

    def fill(self, data: bytes, last: list[bytes], upto: int) -> None:
        """Add to `last` the last token of each further prefix of `data`, up to length `upto`."""
        ranks, known, reach = self.ranks, self._follows, self.longest
        for end in range(len(last), upto + 1):
            for begin in range(end - reach if end > reach else 0, end):
                token = data[begin:end]
                if token in ranks:
                    if not begin:
                        break
                    fits = known.get((last[begin], token))
                    if fits or fits is None and self.follows(last[begin], token):
                        break
            else:
                raise ValueError(f"the vocabulary lacks byte {data[end - 1]}")
            last.append(token)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one match of the split pattern."""
        found = self._pieces.get(piece)
        if found is None:
            data = piece.encode()
            rank = self.ranks.get(data)
            found = (rank,) if rank is not None else self._older.get(piece) or tuple(Prefixes(self, data).ids())
            if len(self._pieces) >= _CACHED_PIECES:
                self._older, self._pieces = self._pieces, {}
            if len(self._follows) >= _CACHED_PAIRS:
                self._follows.clear()
            if len(data) <= 64:
                self._pieces[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, each match of the split pattern by itself."""
        known, encode = self._pieces.get, self.encode_piece
        ids: list[int] = []
        for piece in self.split(text):
            ids += known(piece) or encode(piece)
        return ids

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The encoding of one byte string, kept as the last token of every prefix."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what was stored stays valid."""
        self.data += more
        self.pairs.fill(self.data, self.last, len(self.data))

    def replace(self, begin: int, end: int, by: bytes) -> int:
        """Put `by` in place of data[begin:end]; returns how many prefixes were worked out again."""
        rest, shift = self.last[end + 1:], begin + len(by) - end
        self.data = self.data[:begin] + by + self.data[end:]
        del self.last[begin + 1:]
        agreed = 0
        for at in range(begin + 1, len(self.data) + 1):
            old = at - shift - end - 1
            self.pairs.fill(self.data, self.last, at)
            agreed = agreed + 1 if old >= 0 and rest[old] == self.last[at] else 0
            # A token reaches back at most this far, so from here on nothing differs.
            if agreed >= self.pairs.longest:
                self.last += rest[old + 1:]
                return at - begin
        return len(self.data) - begin

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.pairs.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


_LOADED: dict[str, BytePairs] = {}


def _loaded(rank_file: bytes, pattern: str) -> BytePairs:
    """The vocabulary of this Python process, so that later tasks find pieces it has met."""
    key = hashlib.sha256(rank_file + pattern.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairs(rank_file, pattern)
    return _LOADED[key]


def encode_texts(
    df: DataFrame, rank_path: str, text: str = "text", pattern: str = SPLIT_PATTERN, ids: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds n_tokens, token_ids (ids as little-endian unsigned 32-bit integers in
    one binary value; left out with ids=False), ids_sha256 and decoded_sha256
    (lowercase hex). All other columns but the text are kept; columns of the
    added names are replaced. A null text is read as empty, and an empty text
    has no tokens. Rows are independent, so repeated rows, null keys and empty
    tables need no care. The rank file is sent to the executors once; it is a
    vocabulary, whose size does not grow with the texts.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(read_ranks(spark, rank_path))
    added = [T.StructField("n_tokens", T.LongType())]
    added += [T.StructField("token_ids", T.BinaryType())] * ids
    added += [T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    names = {f.name for f in added}
    kept = [f for f in df.schema.fields if f.name != text and f.name not in names]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value, pattern)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                counts, raw, digests, decoded = [], [], [], []
                for value in part[text]:
                    found = pairs.encode(value.as_py() or "")
                    packed = np.array(found, "<u4").tobytes()
                    counts.append(len(found))
                    raw.append(packed)
                    digests.append(hashlib.sha256(packed).hexdigest())
                    decoded.append(hashlib.sha256(pairs.decode(found)).hexdigest())
                columns = [part[f.name] for f in kept] + [pa.array(counts, pa.int64())]
                columns += [pa.array(raw, pa.binary())] * ids + [pa.array(digests), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in [*kept, *added]])

    read = df.select(*[df[f.name] for f in kept], df[text])
    return read.mapInArrow(encode, T.StructType(kept + added))
