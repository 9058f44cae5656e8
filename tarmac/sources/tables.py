"""Access to the stored tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows: ten strings and the file each row came from."""
    return read_table(spark, folder, "flight_feed")


def weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw weather lines (value) with their arrival time (received_at)."""
    return read_table(spark, folder, "weather_feed")


def airport_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Raw airport statistics rows: seven strings."""
    return read_table(spark, folder, "airport_snapshots")
