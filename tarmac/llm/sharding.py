"""Shards of near-equal size, cut along sampled splitters of a key range.

Keys are drawn with a probability in proportion to the size of their records,
so that equal steps through the sorted sample are equal shares of the bytes.
These splitters cut the key range into many small ranges. A range that holds
more than its share, because one key has many records, is subdivided by record
id. The measured sizes of the ranges then place every record at its offset in
the whole, and shards are equal stretches of it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.session import run_dir

RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20


def _unit(column) -> F.Column:
    """A hash as a double from 0 up to 1."""
    return F.shiftrightunsigned(column, 11) / F.lit(float(1 << 53))


def _splitters(records: DataFrame, ranges: int, total: int) -> list[float]:
    """Borders between ranges of near-equal size, from a size-weighted sample of keys."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = records.where(_unit(F.xxhash64("id", "key", F.lit("drawn"))) < chance)
    keys = sorted(row[0] for row in drawn.select("key").collect())
    step = max(1, len(keys) // ranges)
    return sorted({k for k in keys[step::step] if 0 < k < 1})


def assign_shards(records: DataFrame, shards: int) -> DataFrame:
    """Place records in shards of near-equal total size.

    records: id (whole number), key (double from 0 up to 1; records with equal
    keys stay together unless their range is overfull) and size (positive
    whole number); other columns are carried along. Adds shard (0 to shards -
    1) and slot (0, 1, 2, ... within each shard, in key order). Shards differ
    by less than the largest two records. Null ids and repeated rows each get
    their own slot; an empty table gives an empty result.
    """
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).head()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(rows / ROWS_PER_RANGE))
    borders = [-math.inf, *_splitters(records, ranges, total), math.inf]
    ranged = Bucketizer(splits=borders, inputCol="key", outputCol="range").transform(records) \
        if len(borders) > 2 else records.withColumn("range", F.lit(0.0))

    # Each range knows how many pieces of a fair size it makes.
    pieces = ranged.groupBy("range").agg(F.ceil(F.sum("size") * (ranges / max(total, 1)) / 2).alias("pieces"))
    cells = (
        ranged.join(F.broadcast(pieces), "range")  # at most one row for each range
        .withColumn("piece", F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("id"), F.col("pieces"))).otherwise(0))
    )
    ahead = W.orderBy("range", "piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        cells.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select("range", "piece", F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
                F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead"))
    )
    within = W.partitionBy("range", "piece").orderBy("key", "id").rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("bytes_ahead") + F.sum("size").over(within) - F.col("size") / 2
    placed = (
        cells.join(F.broadcast(offsets), ["range", "piece"])  # at most a few rows for each range
        .withColumn("shard", F.least(F.floor(middle * (shards / max(total, 1))), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_ahead") + F.row_number().over(
            W.partitionBy("range", "piece").orderBy("key", "id")))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (
        placed.join(F.broadcast(first), "shard")  # one row for each shard
        .withColumn("slot", F.col("place") - F.col("first"))
        .select(*records.columns, "shard", "slot")
    )


def shard_documents(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place documents in shards of near-equal bytes, equal texts side by side.

    Returns (key, size, text_crc32, shard, slot). A document's size is the
    UTF-8 bytes of its text plus 8; a null text has no bytes and the checksum
    of an empty one. See assign_shards for ties, nulls and repeated rows.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'shards')}/records"
    body = F.coalesce(df[text], F.lit(""))
    df.select(
        df[key].alias("id"), _unit(F.xxhash64(body)).alias("key"), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    ).write.parquet(path)
    placed = assign_shards(spark.read.parquet(path), shards)
    return placed.select(F.col("id").alias(key), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
