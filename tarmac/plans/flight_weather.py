"""The stored table of completed flights with their airport's hourly weather, one partition for each day.

Joining flights and weather means cleaning both feeds. Reports that need the
join read this table instead; a rebuild replaces days and never adds to them.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import FLIGHT_COLUMNS
from tarmac.sources.sinks import replace_partitions

WEATHER_COLUMNS = ["wind_direction", "wind_speed", "temperature", "dew_point", "pressure", "visibility"]
_TIMES = ["expected_time", "actual_time", "rounded_hour"]
TABLE_SCHEMA = ", ".join(
    [f"{c} {'timestamp_ntz' if c in _TIMES else 'string'}" for c in FLIGHT_COLUMNS] + [f"{c} double" for c in WEATHER_COLUMNS]
    + ["day date"])


def store_flight_weather(with_weather: DataFrame, table: str, days: Iterable[date | None] | None = None) -> None:
    """Write flights with weather to `table`, in whole or for some scheduled days only.

    The whole table replaces the old one, days that are gone included. With
    `days`, these days alone are replaced; None stands for flights without a
    scheduled time.
    """
    rows = with_weather.select(*FLIGHT_COLUMNS, *WEATHER_COLUMNS, F.to_date("expected_time").alias("day"))
    if days is not None:
        wanted = F.lit(False)
        for day in set(days):
            wanted = wanted | F.col("day").eqNullSafe(F.lit(day))
        rows = rows.where(wanted)
    replace_partitions(rows, table, "day", whole=days is None)


def read_flight_weather(spark: SparkSession, table: str) -> DataFrame:
    """The stored flights with weather, and `day`, by which Spark skips whole partitions."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table)
