"""Passages that repeat earlier text, removed from every document but the first.

A window is a number of consecutive words. Grouping all windows of a corpus
exactly would shuffle far more than the corpus. A count-min sketch comes first:
every partition counts its windows in a sketch, the sketches are merged, and
the merged counts are never too low. Only windows estimated to repeat are then
grouped exactly, so none is lost; a fuller sketch only lets more through. The
sketch grows with the corpus, up to a size that every task can hold.

Neighbouring windows mostly share their smallest inner shingle. Such a run of
windows is a block. Equal windows have equal smallest shingles, so the sketch
counts those, once for each block. The exact grouping compares whole blocks
first, and single windows only where blocks with the same shingle differ, which
is where a repeated passage begins or ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import find_words, mixed, row_slices, shingle_hashes, span_hashes, window_starts
from tarmac.session import run_dir

WINDOW_WORDS = 20
SKETCH_ROWS = 2
# Cells of a sketch row, as powers of two; the merged sketch has one bit for each. There are four to eight cells
# for each block of a corpus, a block for 35 bytes of text, up to the largest size that every task can hold.
FEWEST_BITS, MOST_BITS = 20, 30
CELL_BYTES = 8
_PAGE_BITS = 20


@dataclass
class Blocks:
    """Runs of windows with the same smallest shingle. Block i has windows[begin[i]:begin[i + 1]]."""

    row: np.ndarray  # of the table
    start: np.ndarray  # the first window's first word, counted within its row
    key: np.ndarray
    begin: np.ndarray
    windows: np.ndarray


def find_blocks(texts: pa.Array, window: int) -> Blocks:
    words = find_words(texts)
    hashes = span_hashes(words.data, words.start, words.end)
    at = window_starts(words.first, window)
    inner = max(1, window * 3 // 10)
    low = shingle_hashes(hashes, inner)
    place = np.arange(len(low))
    size, wanted = 1, window - inner + 1
    while size < wanted and len(low):  # the smallest shingle of each window; of equal ones the first
        step = min(size, wanted - size)
        later = low[step:] < low[:-step]
        low = np.where(later, low[step:], low[:-step])
        place = np.where(later, place[step:], place[:-step])
        size += step
    chosen = place[at]
    heads = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])) if len(at) else np.zeros(0, np.int64)
    first = at[heads]
    row = np.searchsorted(words.first, first, side="right") - 1
    return Blocks(row, first - words.first[row], low[first], np.append(heads, len(at)), shingle_hashes(hashes, window)[at])


def sketch_bits(df: DataFrame, text: str) -> int:
    """The size of a sketch row for the texts of a table."""
    size = df.agg(F.sum(F.octet_length(df[text]))).head()[0] or 0
    return min(max((size // CELL_BYTES).bit_length(), FEWEST_BITS), MOST_BITS)


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each key in every sketch row, rows one after the other."""
    rows = [(mixed(keys + np.uint64(r)) >> np.uint64(64 - bits)) + np.uint64(r << bits)
            for r in range(SKETCH_ROWS)]
    return np.stack(rows).astype(np.int64)


def repeated_cells(df: DataFrame, text: str, window: int, bits: int) -> np.ndarray:
    """The merged sketch, as one bit for each cell: whether it counted two or more.

    A partition's sketch travels as its filled cells. The result depends in
    size on `bits` alone.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)]

        def counted() -> pa.RecordBatch:
            cell, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(np.minimum(n, 2).astype(np.int32))], ["cell", "n"])

        for batch in batches:
            for part in row_slices(batch, text):
                held.append(_cells(find_blocks(part[text], window).key, bits).ravel())
                if sum(map(len, held)) > 4_000_000:
                    yield counted()
                    held = [np.zeros(0, np.int64)]
        yield counted()

    def pack(page: pa.Table) -> pa.Table:
        filled = np.zeros(1 << _PAGE_BITS, bool)
        filled[page["cell"].to_numpy() & ((1 << _PAGE_BITS) - 1)] = True
        return pa.table({"page": page["page"][:1], "bits": pa.array([np.packbits(filled).tobytes()], pa.binary())})

    merged = df.select(df[text]).mapInArrow(sketch, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    pages = merged.where("n > 1").select(F.shiftright("cell", _PAGE_BITS).alias("page"), "cell") \
        .groupBy("page").applyInArrow(pack, "page int, bits binary")
    table = np.zeros((SKETCH_ROWS << (bits - _PAGE_BITS), 1 << (_PAGE_BITS - 3)), np.uint8)
    for page, packed in pages.toLocalIterator():
        table[page] = np.frombuffer(packed, np.uint8)
    return table.ravel()


def _repeated_blocks(df: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Blocks estimated to repeat: (doc, start, n, low, block, windows), with hashes for what they contain."""
    bits = sketch_bits(df, text)
    shared = df.sparkSession.sparkContext.broadcast(repeated_cells(df, text, window, bits))  # of bounded size

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in row_slices(batch, text):
                found = find_blocks(part[text], window)
                cells = _cells(found.key, bits)
                often = np.flatnonzero(((table[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=0))
                begin, n = found.begin[often], np.diff(found.begin)[often]
                ends = np.append(0, np.cumsum(n))
                windows = found.windows[np.repeat(begin - ends[:-1], n) + np.arange(ends[-1])]
                whole = mixed(mixed(found.windows[begin] + n.astype(np.uint64)) + found.windows[begin + n - 1])
                yield pa.RecordBatch.from_arrays([
                    part[key].take(pa.array(found.row[often])), pa.array(found.start[often].astype(np.int32)),
                    pa.array(n.astype(np.int32)), pa.array(found.key[often].view(np.int64)), pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(windows.view(np.int64))),
                ], ["doc", "start", "n", "low", "block", "windows"])

    schema = f"doc {df.schema[key].dataType.simpleString()}, start int, n int, low long, block long, windows array<long>"
    return df.select(df[key], df[text]).mapInArrow(choose, schema)


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that occur earlier, as (doc, start, n): n windows that start at word `start` and after it."""
    spark = df.sparkSession
    base = run_dir(spark, "repeats")

    def settle(name: str, rows: DataFrame) -> DataFrame:
        # Written tables are joined directly, which lets Spark split passages that very many documents share.
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    here = F.struct("doc", "start")
    blocks = settle("blocks", _repeated_blocks(df, key, text, window))
    contents = settle("contents", blocks.groupBy("low", "block").agg(
        F.min(here).alias("first"), F.count("*").alias("times"), F.first("windows").alias("windows")))
    copies = (
        blocks.select("doc", "start", "n", "low", "block")
        .join(contents.where("times > 1").select("low", "block", "first"), ["low", "block"])
        .where(~here.eqNullSafe(F.col("first"))).select("doc", "start", "n")
    )
    differing = contents.groupBy("low").agg(F.count("*").alias("kinds")).where("kinds > 1").select("low")
    windows = settle("windows", contents.join(differing, "low").select(
        "low", F.col("first.doc").alias("doc"), F.col("first.start").alias("at"), F.posexplode("windows").alias("i", "hash"),
    ).select("low", "hash", "doc", (F.col("at") + F.col("i")).alias("start")))
    earliest = settle("earliest", windows.groupBy("low", "hash").agg(
        F.min(here).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    edges = windows.join(earliest, ["low", "hash"]).where(~here.eqNullSafe(F.col("first"))) \
        .select("doc", "start", F.lit(1).alias("n"))
    return copies.unionByName(edges)


def remove_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, texts: bool = True
) -> DataFrame:
    """Remove every word covered by a window whose words also start earlier.

    Earlier means in a document with a smaller key, or before in the same one;
    windows are judged on the input. Returns (key, n_words, n_removed,
    kept_sha256, kept_text): the kept words joined by one space, and the
    lowercase hex digest of that; without `texts` the text is left out. A null
    text has no words. Rows with equal keys count as one document that says the
    same thing once, and a null key sorts first.
    """
    spans = repeated_spans(df, key, text, window).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = df.select(df[key], df[text]).join(spans, df[key].eqNullSafe(F.col("doc")), "left")
    names = [key, "n_words", "n_removed", "kept_sha256", "kept_text"][:4 + texts]
    kinds = [df.schema[key].dataType.simpleString(), "long", "long", "string", "string"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, text):
                words, kept, removed = find_words(part[text]), [], []
                size = np.diff(words.first)
                for i, found in enumerate(part["spans"]):
                    keep = None
                    if found.is_valid:
                        start, n = (found.values.field(f).to_numpy() for f in ("start", "n"))
                        change = np.bincount(start, minlength=size[i] + 1) - np.bincount(
                            start + n - 1 + window, minlength=size[i] + 1)
                        keep = np.cumsum(change)[:size[i]] == 0
                    removed.append(0 if keep is None else int(size[i] - keep.sum()))
                    kept.append(words.joined(i, keep))
                columns = [part[key], pa.array(size), pa.array(removed, pa.int64()),
                           pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
                columns += [pa.array([k.decode() for k in kept])] * texts
                yield pa.RecordBatch.from_arrays(columns, names)

    return joined.select(key, text, "spans").mapInArrow(
        remove, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
