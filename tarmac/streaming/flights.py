"""Flight files as streams: continuous cleaning and incremental upserting ingestion.

Both jobs read a folder of headerless flight CSV files with the declared
ten-column schema. The file source records every file it has taken in the
checkpoint, so a restarted run resumes after the last committed batch and
never reads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import flights as ff
from tarmac.plans import flights as fl
from tarmac.sources.files import FLIGHT_FEED_SCHEMA
from tarmac.streaming.tables import append_new_rows, keep_first, upsert_partitions


def read_flight_files(spark: SparkSession, landing: str, max_files: int | None = None,
                      src_file_column: bool = False, null_value: str | None = None) -> DataFrame:
    """Stream of raw flight rows from headerless CSV files in `landing`.

    Each delivered file holds the ten declared columns and its name is the
    row's src_file. Files that bundle several deliveries carry src_file as an
    eleventh column instead (`src_file_column=True`). Files that spell null
    with a marker such as \\N (so that empty text stays empty) pass it as
    `null_value`; spaces around values are kept.
    """
    schema = FLIGHT_FEED_SCHEMA
    if src_file_column:
        schema = T.StructType(schema.fields + [T.StructField("src_file", T.StringType(), True)])
    reader = (spark.readStream.schema(schema).option("header", False)
              .option("quote", "\"").option("escape", "\"")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.csv(landing)
    return df if src_file_column else df.withColumn("src_file", F.col("_metadata.file_name"))


def add_new_flights(spark: SparkSession, raw: DataFrame, table: str, checkpoint: str, year=fl.DEFAULT_YEAR) -> None:
    """Clean a stream of raw flight rows and append the flights that the Parquet table `table` lacks.

    The table itself tells which flights are known, so nothing has to stay in
    memory between batches or be restored after a restart. Takes what is there
    now (availableNow), then stops.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        typed = fl.typed_flights(batch.filter(ff.is_completed("status")), year).select(*fl.FLIGHT_COLUMNS)
        append_new_rows(spark, table, typed, "expected_time")

    query = (
        raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_streaming_clean_flights(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                max_files: int | None = None, year=fl.DEFAULT_YEAR,
                                src_file_column: bool = False, null_value: str | None = None) -> None:
    """Clean flight files as they arrive and append new distinct rows to the Parquet table `table`.

    Runs until the files present now are processed, then stops; run it again to
    take newer files.
    """
    add_new_flights(spark, read_flight_files(spark, landing, max_files, src_file_column, null_value),
                    table, checkpoint, year)


INGEST_KEY = ["airport", "flight_code", "type", "expected_time"]
INGEST_COLUMNS = INGEST_KEY + ["destination", "dest_city", "airline", "aircraft", "status", "actual_time",
                               "rounded_hour", "src_file"]


def ingest_rows(raw: DataFrame, year=fl.DEFAULT_YEAR) -> DataFrame:
    """Cleaned rows with a complete key, the fetch time of their file and the expected day."""
    typed = fl.typed_flights(raw.filter(ff.is_completed("status")), year)
    return (
        typed.filter(F.col("airport").isNotNull() & F.col("flight_code").isNotNull()
                     & F.col("type").isNotNull() & F.col("expected_time").isNotNull())
        .select(*INGEST_COLUMNS)
        .withColumn("fetched_at", ff.fetched_at("src_file"))
        .withColumn("day", F.to_date("expected_time"))
    )


# The state kept for a flight: latest fetch, then latest actual time, then the
# greatest texts; nulls rank lowest throughout. A total order, so merges commute.
_PREFERENCE = ["fetched_at", "actual_time", "status", "dest_city", "destination", "airline", "aircraft",
               "src_file"]


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per flight key: its latest fetched state."""
    return keep_first(rows, INGEST_KEY, [F.col(c).desc_nulls_last() for c in _PREFERENCE])


def run_ingest_flight_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            max_files: int | None = None, year=fl.DEFAULT_YEAR,
                            src_file_column: bool = False, null_value: str | None = None) -> None:
    """Upsert new flight files into the flights table at `table`, partitioned by scheduled day.

    Each micro-batch is merged into the day partitions it touches in one pass,
    which keeps the latest state per flight. Choosing the latest state is idempotent and
    order-free, so the table does not depend on file order, batch sizes or
    restarts.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(spark, table, ingest_rows(batch, year), "day", latest_state,
                          f"{checkpoint}/staging/batch={batch_id}")

    query = (
        read_flight_files(spark, landing, max_files, src_file_column, null_value).writeStream
        .option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(merge_batch)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The flights table written by `run_ingest_flight_files`, in its published columns."""
    return spark.read.parquet(table).select(*INGEST_COLUMNS)
