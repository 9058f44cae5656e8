"""Departure pages as a stream: one CSV board message per page, or completed flights added to a table.

Pages are parsed as they arrive. Each page becomes one message on its own,
so a micro-batch needs no state beyond the set of page ids already published,
and each batch's messages are written to a folder named after the batch:
a batch replayed after a failure rewrites the same folder instead of
publishing twice.

The flights are cleaned and added like those of flight files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import departures as dep
from tarmac.plans.flights import DEFAULT_YEAR
from tarmac.streaming.flights import add_new_flights

PAGE_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


def read_pages(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Stream of stored pages from Parquet files in `landing`."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_streaming_board_messages(spark: SparkSession, landing: str, topic: str, checkpoint: str,
                                 max_files: int | None = None) -> None:
    """Publish one CSV message (key airport, page_id, value) per departure page with board rows.

    `topic` is a folder of JSON message files; each batch writes its own
    sub-folder. A page id is published once, however often the job restarts.
    """
    pages = (
        read_pages(spark, landing, max_files)
        .filter(F.col("url").endswith("/departures"))
        .dropDuplicates(["page_id"])
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = dep.page_csv_messages(dep.dated_board_rows(batch))
        messages.write.mode("overwrite").json(f"{topic}/batch={batch_id}")

    query = (
        pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_board_messages(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.schema("key string, page_id bigint, value string").json(topic).select(
        "key", "page_id", "value")


def run_streaming_board_flights(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                max_files: int | None = None, year=DEFAULT_YEAR) -> None:
    """Append the completed flights on newly stored departure pages to the Parquet table `table`.

    Each distinct flight row is added once, however many pages show it. A
    flight shown with two actual times keeps both rows. Null, empty and
    boardless pages add nothing. Runs until the pages present now are taken.
    """
    add_new_flights(spark, dep.boards_as_flight_feed(read_pages(spark, landing, max_files), year),
                    table, checkpoint, year)
