"""Weather lines as a stream: hourly means and hourly report counts kept up to date.

Lines may arrive days late and more than once, so no watermark drops them:
a repeated line is removed by streaming state keyed by its text, and the
aggregates keep one state row per (airport, hour), which grows with airports
times hours, not with lines. Each micro-batch emits the groups it changed
with their complete current values (update mode), and those rows replace the
same keys in the result table, so replaying a batch leaves the table as it
was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.plans import weather as wx
from tarmac.plans.airports import joinable_offsets
from tarmac.streaming.tables import keep_first, path_exists, upsert_partitions


def read_weather_lines(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files: int | None = None) -> DataFrame:
    """Stream of weather lines (column value) from files in `landing` (Parquet with value, or text)."""
    reader = spark.readStream
    if fmt == "parquet":
        reader = reader.schema("value string, received_at timestamp_ntz")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(fmt).load(landing).select("value")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line text once over the whole stream (state keyed by a 128-bit digest of the text)."""
    return lines.withColumn("__line", F.unhex(F.md5("value"))).dropDuplicates(["__line"]).drop("__line")


def _replace_keys(keys):
    """Merge rule for absolute updates: the newest row of each key wins."""
    def merge(rows: DataFrame) -> DataFrame:
        return keep_first(rows, keys, [F.col("__version").desc()])
    return merge


def _upsert_updates(spark: SparkSession, table: str, checkpoint: str, keys, time_col: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date(time_col)).withColumn("__version", F.lit(batch_id))
        upsert_partitions(spark, table, rows, "day", _replace_keys(keys),
                          f"{checkpoint}/staging/batch={batch_id}")
    return write


def run_streaming_hourly_weather(spark: SparkSession, landing: str, offsets: DataFrame, table: str,
                                 checkpoint: str, fmt: str = "parquet", max_files: int | None = None) -> None:
    """Maintain hourly means per airport and local hour in the table at `table`.

    `offsets` (airport, time_diff) is stored beside the checkpoint by the first
    run; every batch and every later run reads it from there, so a line gets
    the same local time whenever it arrives. It is joined by broadcast, bounded
    by the number of three-letter codes.
    """
    stored = f"{checkpoint}/offsets"
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        offsets.select("airport", "time_diff").write.mode("append").parquet(stored)
    # A first run stopped while storing may have left some of the same rows.
    offsets = spark.read.parquet(stored).groupBy("airport").agg(F.min("time_diff").alias("time_diff"))
    lines = distinct_lines(read_weather_lines(spark, landing, fmt, max_files))
    parsed = wx.parse_weather_lines(lines).join(joinable_offsets(offsets), "airport", "left").select(
        "airport", clocks.to_local_time("observed_at", "time_diff").alias("local_time"), *wx.MEASURES)
    hourly = (
        parsed.withColumn("rounded_hour", clocks.nearest_hour("local_time"))
        .groupBy("airport", "rounded_hour")
        .agg(*[F.avg(m).alias(m) for m in wx.MEASURES])
    )
    query = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/stream")
        .foreachBatch(_upsert_updates(spark, table, checkpoint, ["airport", "rounded_hour"], "rounded_hour"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_hourly_weather(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("airport", "rounded_hour", *wx.MEASURES)


def run_windowed_observation_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                    fmt: str = "parquet", max_files: int | None = None) -> None:
    """Count distinct line texts per airport and hourly window of observation time.

    Late lines update their window whenever they arrive.
    """
    lines = distinct_lines(read_weather_lines(spark, landing, fmt, max_files))
    parsed = wx.parse_weather_lines(lines).filter(
        (F.col("airport") != "") & F.col("observed_at").isNotNull())
    counts = (
        parsed.withColumn("window_start", clocks.hour_start("observed_at"))
        .groupBy("airport", "window_start").agg(F.count(F.lit(1)).alias("lines"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/stream")
        .foreachBatch(_upsert_updates(spark, table, checkpoint, ["airport", "window_start"], "window_start"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("airport", "window_start", "lines")
