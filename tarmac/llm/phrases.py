"""Phrases whose words occur together more often than apart, found by dynamic itemset counting.

The corpus is cut into shards that are scanned in a cycle. Single words are
counted from the first scan on. As soon as both phrases that a longer one is
made of (all but its last word, all but its first) have reached the threshold,
the longer one joins the count with the next shard, whatever its length, and
leaves it after one full cycle. So all lengths are counted at once, every
phrase meets every shard exactly once, and all counts are exact.

Which phrases have reached the threshold is kept as bits of their hashes. Two
phrases that share a bit can only make a scan count a phrase that turns out to
be rare; membership never lapses, so each phrase still gets one full cycle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import find_words, mixed, row_slices, span_hashes
from tarmac.session import run_dir

LONGEST = 5
LEAST = 100
SHARDS = 2
# Characters that end a piece of text; phrases never reach across them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
SLICE_BYTES = 1 << 23
FEWEST_BITS, MOST_BITS = 24, 30  # of the membership table, as powers of two
_BUCKET = 1 << 15  # bits in one value of bitmap_construct_agg
# A place is one number: partition, row of the index within it, word within the row, and words in the phrase.
_ROW_BITS, _WORD_BITS, _SIZE_BITS = 13, 28, 3

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in PIECE_ENDS]] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[[0x20, 0x09]] = True


def _indexed(texts: pa.Array) -> tuple[int, list[int], list[int], list[bytes]]:
    """Number of words, index of each word into the distinct ones (-1 between pieces), their hashes and texts."""
    words = find_words(texts, _BETWEEN)
    if not len(words.start):
        return 0, [], [], []
    data = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8)
    hashes, first, index = np.unique(
        span_hashes(data, words.start, words.end), return_index=True, return_inverse=True)
    piece = np.cumsum(_ENDS[data], dtype=np.int64)[words.start] + words.row()
    breaks = np.flatnonzero(np.diff(piece)) + 1
    texts = [data[s:e].tobytes() for s, e in zip(words.start[first].tolist(), words.end[first].tolist())]
    return len(index), np.insert(index, breaks, -1).astype(np.int32), hashes.view(np.int64), texts


def index_words(df: DataFrame, text: str, lang: str, shards: int) -> DataFrame:
    """The texts as word indexes, one row for each language in a slice of a partition, dealt over `shards`."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = partition = TaskContext.get().partitionId()
        row = partition << _ROW_BITS
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                for name in pc.unique(part["lang"]).to_pylist():
                    n, ids, hashes, texts = _indexed(part["text"].filter(pc.equal(part["lang"], name)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([at % shards], pa.int32()), pa.array([row], pa.int64()), pa.array([name]), pa.array([n], pa.int64()),
                        pa.array([ids], pa.list_(pa.int32())), pa.array([hashes], pa.list_(pa.int64())),
                        pa.array([[t.decode() for t in texts]], pa.list_(pa.string())),
                    ], ["shard", "row", "lang", "n", "ids", "hashes", "words"])
                    row += 1
                at += 1

    chosen = df.select(df[text].alias("text"), F.coalesce(df[lang].cast("string"), F.lit("und")).alias("lang"))
    return chosen.mapInArrow(
        index, "shard int, row long, lang string, n long, ids array<int>, hashes array<long>, words array<string>")


def _first_hashes(lang: str, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases of one word, which differ between languages."""
    seed = hashlib.blake2b(lang.encode(), digest_size=8).digest()
    return mixed(words ^ np.uint64(int.from_bytes(seed, "little")))


def _longer(shorter: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases, from those of all but their last words and those of the last words."""
    return mixed(shorter * np.uint64(0x9E3779B97F4A7C15) + last)


def _keys(hashes: np.ndarray, longest: bool) -> np.ndarray:
    """Phrase hashes as whole numbers for Spark. The last bit marks phrases that no longer one grows from."""
    return (hashes & ~np.uint64(1) | np.uint64(longest)).view(np.int64)


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table has the bit of each hash, which its first bits number."""
    at = hashes >> np.uint64(65 - int(table.size * 8).bit_length())
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _membership(keys: DataFrame, bits: int) -> np.ndarray:
    """The phrases of a table (key) as a table of bits. Its size depends on `bits` alone."""
    at = F.shiftrightunsigned("key", 64 - bits)
    buckets = keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / _BUCKET).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.col("at") % _BUCKET).alias("bits"))
    table = np.zeros(((1 << bits) // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, found in buckets.toLocalIterator():
        table[bucket] = np.frombuffer(found, np.uint8)
    return table.ravel()


def _count_shard(indexed: DataFrame, active: np.ndarray, done: np.ndarray, singles: bool, longest: int) -> DataFrame:
    """Occurrences in one shard of every phrase that is being counted, and the place of one: (key, place, a).

    `active` marks phrases at the threshold; a phrase whose parts are both in
    it is counted, unless both were already in `done` a full cycle ago.
    """
    shared = indexed.sparkSession.sparkContext.broadcast((active, done))  # of bounded size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = shared.value
        for batch in batches:
            for row, lang, ids, hashes in zip(
                    batch["row"].to_pylist(), batch["lang"].to_pylist(), batch["ids"], batch["hashes"]):
                def rows(found: np.ndarray, at: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
                    place = ((row << _WORD_BITS) + at.astype(np.int64) << _SIZE_BITS) + size
                    return pa.RecordBatch.from_arrays(
                        [pa.array(_keys(found, size == longest)), pa.array(place), pa.array(n.astype(np.int64))], ["key", "place", "a"])

                ids, hashes = ids.values.to_numpy(), hashes.values.to_numpy().view(np.uint64)
                if not len(ids):
                    continue
                single = _first_hashes(lang, hashes)
                if singles:
                    yield rows(single, np.zeros(len(single)), 1, np.bincount(ids[ids >= 0], minlength=len(hashes)))
                words = np.append(hashes, np.uint64(0))[ids]
                # Where phrases at the threshold begin, their hashes, and whether they were there a cycle ago.
                start = np.flatnonzero(np.append(_marked(now, single), False)[ids])
                shorter = single[ids[start]]
                old = _marked(before, shorter)
                for size in range(2, longest + 1):
                    pair = np.flatnonzero(np.diff(start) == 1)  # two that overlap make a longer one
                    start, old = start[pair], old[pair] & old[pair + 1]
                    shorter = _longer(shorter[pair], words[start + size - 1])
                    found, first, n = np.unique(shorter[~old], return_index=True, return_counts=True)
                    if len(n):
                        yield rows(found, start[~old][first], size, n)
                    often = np.flatnonzero(_marked(now, shorter))
                    start, shorter, old = start[often], shorter[often], old[often]
                    old &= _marked(before, shorter)

    return indexed.select("row", "lang", "ids", "hashes").mapInArrow(count, "key long, place long, a long")


def _spell(indexed: DataFrame, often: DataFrame) -> DataFrame:
    """The words of each phrase of (key, place, a), and the keys of the parts it can be cut into.

    Returns (key, a, lang, phrase, lefts, rights) for phrases of two words or
    more: the parts before and after the first, second ... word. Each phrase is
    read once, at its place.
    """
    within = _WORD_BITS + _SIZE_BITS
    places = often.where(F.col("place") % (1 << _SIZE_BITS) > 1).groupBy(F.shiftright("place", within).alias("row")).agg(
        *[F.collect_list(c).alias(c) for c in ("key", "place", "a")])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, hashes, keys, places, counts = (
                    batch[c][i].values.to_numpy() for c in ("ids", "hashes", "key", "place", "a"))
                lang, texts = batch["lang"][i].as_py(), batch["words"][i].as_py()
                at, sizes = places % (1 << within) >> _SIZE_BITS, places % (1 << _SIZE_BITS)
                for size in np.unique(sizes).tolist():
                    mine = np.flatnonzero(sizes == size)
                    index = ids[at[mine][:, None] + np.arange(size)]
                    words = hashes[index].view(np.uint64)

                    def part(start: int, end: int) -> np.ndarray:
                        found = _first_hashes(lang, words[:, start])
                        for k in range(start + 1, end):
                            found = _longer(found, words[:, k])
                        return _keys(found, False)

                    lefts = np.stack([part(0, k) for k in range(1, size)], axis=1)
                    rights = np.stack([part(k, size) for k in range(1, size)], axis=1)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[mine]), pa.array(counts[mine]), pa.array([lang] * len(mine)),
                        pa.array([" ".join([texts[w] for w in row]) for row in index.tolist()]),
                        pa.array(list(lefts), pa.list_(pa.int64())), pa.array(list(rights), pa.list_(pa.int64())),
                    ], ["key", "a", "lang", "phrase", "lefts", "rights"])

    return indexed.select("row", "lang", "ids", "hashes", "words").join(places, "row").mapInArrow(
        spell, "key long, a long, lang string, phrase string, lefts array<long>, rights array<long>")


def count_phrases(
    df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to `longest` words with `least` or more occurrences.

    Returns three tables: (key, place, a) with the occurrences of each phrase;
    (key, a, lang, phrase, lefts, rights) with the words of those of two or
    more, and the keys of the parts before and after each of their cuts; and
    (lang, n) with the number of words. A key is a 64-bit hash of language and
    words.
    """
    spark, base = df.sparkSession, run_dir(df.sparkSession, "phrases")
    index_words(df, text, lang, shards).write.partitionBy("shard").parquet(f"{base}/words")
    indexed = spark.read.schema(
        "row long, lang string, n long, ids array<int>, hashes array<long>, words array<string>, shard int").parquet(f"{base}/words")
    total = indexed.agg(F.sum("n")).head()[0] or 0
    bits = min(max((total // 4).bit_length(), FEWEST_BITS), MOST_BITS)
    tables, step, last = [np.zeros((1 << bits) // 8, np.uint8)], 0, False
    # Occurrences in the latest scan, the one before it and so on: one full cycle.
    cycle = [f"n{i}" for i in range(shards)]
    in_cycle = sum((F.col(n) for n in cycle[1:]), F.col(cycle[0]))
    schema = "key long, place long, " + ", ".join(f"{n} long" for n in cycle)
    while not last:
        done = tables[0] if len(tables) > shards else np.zeros_like(tables[0])
        counts = _count_shard(indexed.where(F.col("shard") == step % shards), tables[-1], done, step < shards, longest) \
            .select("key", "place", F.col("a").alias("n0"), *[F.lit(0).cast("long").alias(n) for n in cycle[1:]])
        if step and shards > 1:
            before = spark.read.schema(schema).parquet(f"{base}/counts/step={step - 1}") \
                .select("key", "place", F.lit(0).cast("long").alias("n0"), *[F.col(old).alias(n) for old, n in zip(cycle, cycle[1:])])
            counts = counts.unionByName(before.where(in_cycle > 0))
        counts.groupBy("key").agg(F.max("place").alias("place"), *[F.sum(n).alias(n) for n in cycle]) \
            .write.parquet(f"{base}/counts/step={step}")
        grown = spark.read.schema(schema).parquet(f"{base}/counts/step={step}").where((in_cycle >= least) & (F.col("key") % 2 == 0))
        tables = tables[-shards:] + [tables[-1] | _membership(grown, bits)]
        step += 1
        last = step >= shards and bool((tables[0] == tables[-1]).all())  # nothing joined during a whole cycle
    # One of a phrase's sums covers its whole cycle, and none can be higher.
    spark.read.schema(schema + ", step int").parquet(f"{base}/counts").where(in_cycle >= least) \
        .groupBy("key").agg(F.max("place").alias("place"), F.max(in_cycle).alias("a")).write.parquet(f"{base}/often")
    often = spark.read.parquet(f"{base}/often")
    return often, _spell(indexed, often), indexed.groupBy("lang").agg(F.sum("n").alias("n"))


def find_collocations(
    df: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST, best: int = 2000,
    shards: int = SHARDS,
) -> DataFrame:
    """The phrases of each language that hold together best: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two words or more and occurs `a` >= `least` times. Cut in two
    at any place, with l and r occurrences of its parts among n words, it
    scores floor(1000 a n / (l r)): how many thousandths more often it occurs
    than its parts would meet by chance. Its weakest cut counts. A phrase that
    only ever occurs inside a longer one is left out. Only A-Z are lower-cased.

    A null text has no words, a null language counts as 'und', and repeated
    rows count as often as they occur. Without frequent phrases the result is
    empty. Ties rank by occurrences, then by the bytes of the phrase.
    """
    often, phrases, sizes = count_phrases(df, text, lang, longest, least, shards)
    path = run_dir(df.sparkSession, "phrases") + "/spelled"
    phrases.write.parquet(path)
    phrases = df.sparkSession.read.parquet(path)
    # What all but the last and all but the first word make up is as frequent as the whole only if it occurs nowhere else.
    inner = phrases.select("a", F.explode(F.array(F.element_at("lefts", -1), F.element_at("rights", 1))).alias("key"))
    cuts = phrases.join(inner, ["key", "a"], "left_anti") \
        .select("lang", "phrase", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("k", "cut")) \
        .join(often.select(F.col("key").alias("left"), F.col("a").alias("l")), F.col("cut.lefts") == F.col("left")) \
        .join(often.select(F.col("key").alias("right"), F.col("a").alias("r")), F.col("cut.rights") == F.col("right"))
    wide = lambda name: F.col(name).cast("decimal(18,0)")  # products may pass 64 bits
    scored = cuts.join(sizes, "lang").withColumn("top", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)")) \
        .withColumn("bottom", wide("l") * wide("r")).withColumn("score", F.expr("top div bottom"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase")))
    return weakest.withColumn("rank", place).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
