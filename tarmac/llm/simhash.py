"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has eight bytes. Two that differ in at most d bits differ in at
most d bytes, so they share at least 8 - d bytes in the same positions. An
inverted index finds such pairs: the eight positions form d + 2 blocks, of which
a wanted pair shares at least two whole ones, so each distinct fingerprint is
posted under every two blocks and the bytes it has there. For each pair that
meets in a posting the shared positional bytes are tallied; pairs with 8 - d or
more are kept and compared bit by bit.

Large groups of near copies crowd some postings. A crowded posting is split by
further positions, until its members share 8 - d of them. All its pairs then
reach the tally, and it holds at most 2 ** (8 * d) fingerprints, whose few
possible changes are looked up instead of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.components import component_labels
from tarmac.session import run_dir

_SEED = 42
CROWD = 1024  # fingerprints of a posting whose pairs are all tallied


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), _SEED) for s in zip(*(words[k:] for k in range(n)))], "<u8")
    votes = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin:begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, simhash long) of every row, from its whole text."""
    schema = T.StructType([df.schema[key], T.StructField("simhash", T.LongType(), False)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch[text]]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(found, pa.int64())], [key, "simhash"])

    return df.select(df[key], df[text]).mapInArrow(compute, schema)


def _flips(max_bits: int, positions: tuple[int, ...]) -> np.ndarray:
    """Every change of one to max_bits bits within some byte positions."""
    bits = [1 << (8 * p + b) for p in positions for b in range(8)]
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], np.uint64)


def _posted(rows: DataFrame, choices: dict[int, tuple[int, ...]]) -> DataFrame:
    """Every row once for each choice of byte positions, with `posting`: the choice and the bytes there."""
    masks = {i: sum(0xFF << (8 * p) for p in chosen) for i, chosen in choices.items()}
    return rows.withColumn("posting", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("simhash").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("shared"))
        for i, m in masks.items()])))


def _tallied_pairs(values: np.ndarray, end: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked pairs within postings; end holds, for each place, where its posting ends."""
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at, apart = np.arange(len(values)), 1
    while len(at := at[at + apart < end[at]]):
        differing = values[at] ^ values[at + apart]
        tally = np.count_nonzero(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1)
        close = at[tally >= 8 - max_bits]
        close = close[np.bitwise_count(values[close] ^ values[close + apart]) <= max_bits]
        one.append(close)
        other.append(close + apart)
        apart += 1
    return np.concatenate(one), np.concatenate(other)


def _changed_pairs(values: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs that one of the changes turns into each other."""
    order = np.argsort(values)
    ranked, one, other = values[order], [], []
    for flip in flips:
        sought = ranked ^ flip
        at = np.minimum(np.searchsorted(ranked, sought), len(ranked) - 1)
        hit = (ranked[at] == sought) & (ranked < sought)
        one.append(order[hit])
        other.append(order[at[hit]])
    return np.concatenate(one), np.concatenate(other)


def similar_fingerprints(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links between distinct fingerprints that differ in at most max_bits bits, which may be 1 to 6.

    prints: (simhash, node), each simhash once. Returns (a, b) with a > b, the
    nodes of linked fingerprints. Postings of more than `crowd` fingerprints
    are split.
    """
    spark = prints.sparkSession
    blocks = np.array_split(np.arange(8), max_bits + 2)
    coarse = {i: tuple(int(p) for block in two for p in block) for i, two in enumerate(combinations(blocks, 2))}
    # A split posting keeps its positions and adds others.
    finer = [(i, tuple(sorted({*chosen, *more}))) for i, chosen in coarse.items() for more in combinations(
        sorted({*range(8)} - {*chosen}), max(0, 8 - max_bits - len(chosen)))]
    fine = {i: shared for i, (_, shared) in enumerate(finer, len(coarse))}

    posted = _posted(prints, coarse)
    path = f"{run_dir(spark, 'simhash')}/crowded"
    posted.groupBy("posting").count().where(F.col("count") > crowd).select("posting").write.parquet(path)
    crowded = spark.read.parquet(path)  # stored, so that Spark knows its size when it chooses the join
    whole = F.element_at(F.array(*[F.lit(i) for i, _ in finer]), F.col("posting.choice") - len(coarse) + 1)
    split = posted.join(crowded, "posting", "left_semi").select("simhash", "node", F.col("posting.choice").alias("coarse"))
    rows = posted.join(crowded, "posting", "left_anti").select("simhash", "node", "posting").unionByName(
        _posted(split, fine).where(whole == F.col("coarse")).drop("coarse"))
    postings = (
        rows.groupBy("posting").agg(F.collect_list(F.struct("simhash", "node")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("posting.choice").alias("choice"), F.col("members.simhash").alias("simhash"),
                F.col("members.node").alias("node"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["simhash"].flatten().to_numpy().view(np.uint64)
            nodes = batch["node"].flatten().to_numpy()
            sizes = batch["simhash"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            large = sizes > crowd
            pairs = [_tallied_pairs(values, np.repeat(np.where(large, 0, ends), sizes), max_bits)]
            for at in np.flatnonzero(large):
                begin, shared = ends[at] - sizes[at], fine[batch["choice"][int(at)].as_py()]
                flips = _flips(max_bits, tuple({*range(8)} - {*shared}))
                pairs.append(tuple(begin + p for p in _changed_pairs(values[begin:ends[at]], flips)))
            one, other = (nodes[np.concatenate(side)] for side in zip(*pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["a", "b"])

    return postings.mapInArrow(compare, "a long, b long").distinct()


def _groups(df: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(key, simhash) of every row, and (simhash, least, group) of every fingerprint.

    least is the smallest key with the fingerprint, group the smallest
    fingerprint that it is linked to. Keys take no part in the links, so rows
    that share one, or have none, are not taken for the same document.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'simhash')}/fingerprints"
    with_fingerprint(df, key, text, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("simhash").agg(F.min(key).cast("long").alias("least"))
    links = similar_fingerprints(distinct.select("simhash", F.col("simhash").alias("node")), max_bits)
    labels = component_labels(links).withColumnRenamed("node", "simhash")
    return prints, distinct.join(labels, "simhash", "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("group"))


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates.

    Returns (key, simhash, component_id): the smallest key that can be reached
    over links of at most max_bits differing bits, itself included. Texts are
    lower-cased in A-Z and cut at ASCII white space; documents without a word
    (also null texts) have fingerprint 0 and form one group. Rows with a null
    key take part with their text; component_id is null where no row of the
    group has a key. Repeated keys each keep their row, with the group of its
    own text. An empty table gives an empty result. Keys must be whole numbers.
    """
    prints, groups = _groups(df, key, text, shingle_words, max_bits)
    named = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(named, "group").select("simhash", "component_id"), "simhash").select(
        key, "simhash", "component_id")


def drop_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest key, with all its columns.

    A row without a key stays where no document with a key is in its group.
    """
    prints, groups = _groups(df, key, text, shingle_words, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.isnull("least"), "least", "simhash")).alias("first")).select(
        F.col("first.least").alias("stays"), F.col("first.simhash").alias("print"))
    times = prints.groupBy(F.col(key).alias("id")).agg(F.count("*").alias("rows"))
    first = first.join(times, first["stays"].eqNullSafe(times["id"])).select("stays", "print", "rows")

    def rows_of(keys: DataFrame) -> DataFrame:
        return df.join(keys, df[key].eqNullSafe(keys["stays"]), "left_semi")

    # Only rows whose key repeats are told apart by fingerprint; the others need no second look at their text.
    own = "simhash" + "_" * max(map(len, df.columns))  # longer than any other name
    schema = T.StructType([*df.schema.fields, T.StructField(own, T.LongType(), False)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch[text]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], schema.names)

    repeated = first.where("rows > 1")
    marked = rows_of(repeated).mapInArrow(compute, schema)
    chosen = marked.join(
        repeated, marked[key].eqNullSafe(repeated["stays"]) & (marked[own] == repeated["print"]), "left_semi")
    return rows_of(first.where("rows = 1")).unionByName(chosen.dropDuplicates([key, own]).drop(own))
