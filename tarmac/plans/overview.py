"""Airports as a whole: a profile of each listed one, and the periods in which its traffic broke down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import airport_short_name, last_segment
from tarmac.plans.flights import DEFAULT_YEAR, LATE_MINUTES, typed_flights
from tarmac.plans.places import airport_countries

FEWEST_FLIGHTS = 3


def airport_profile(
    airport_lists: DataFrame, offsets: DataFrame, delays: DataFrame, ratings: DataFrame, observations: DataFrame
) -> DataFrame:
    """One row per listed airport: name, countries, clock offset, traffic, delays, ratings and latest report.

    Every source is reduced to one row per airport before it is joined, so
    nothing is multiplied. utc_offset is positive east of Greenwich.
    """
    listed = airport_lists.where(F.col("link").isNotNull() & F.col("file_name").endswith(".csv")).groupBy(
        last_segment("link").alias("airport")).agg(F.min(airport_short_name("name")).alias("name"))
    countries = airport_countries(airport_lists).groupBy("airport").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    traffic = delays.groupBy("airport").agg(
        F.count("*").alias("flights"), F.avg("delay_minutes").alias("mean_delay"),
        F.avg((F.col("delay_minutes") >= LATE_MINUTES).cast("double")).alias("late_share"))
    clocks = offsets.select("airport", (-F.col("time_diff")).alias("utc_offset"))
    reports = observations.groupBy("airport").agg(F.max("observed_at").alias("last_observed_at"))
    for part in (countries, clocks, traffic, ratings.select("airport", "stats_rating", "review_rating"), reports):
        listed = listed.join(part, "airport", "left")
    return listed.select(
        "airport", "name", F.coalesce("countries", F.array().cast("array<string>")).alias("countries"), "utc_offset",
        F.coalesce("flights", F.lit(0)).alias("flights"), "mean_delay", "late_share", "stats_rating", "review_rating", "last_observed_at")


def airport_disruptions(raw: DataFrame, hourly: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Runs of hours in which at least half of an airport's flights, and three or more, were canceled or late.

    A flight is an airport, code, type and scheduled time, however often it was
    fetched. Flights are reduced to hours before the window looks for runs.
    """
    late = F.col("completed") & (F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time")) >= LATE_MINUTES)
    keys = ["airport", "flight_code", "type", "expected_time"]
    flights = typed_flights(raw.dropna(subset=keys[:3]), year).groupBy(*keys, "rounded_hour").agg(
        F.coalesce(F.max(F.col("status") == "Canceled"), F.lit(False)).alias("canceled"),
        F.coalesce(F.max(late), F.lit(False)).alias("late"))
    hit = F.col("canceled") + F.col("late")
    hours = flights.groupBy("airport", F.col("rounded_hour").alias("hour")).agg(
        F.count("expected_time").alias("flights"), F.count_if("canceled").alias("canceled"),
        F.count_if(~F.col("canceled") & F.col("late")).alias("late"),
    ).where((F.col("flights") >= FEWEST_FLIGHTS) & (2 * hit >= F.col("flights")))
    # Within a run, the hour less its rank stays the same.
    rank = F.row_number().over(Window.partitionBy("airport").orderBy("hour"))
    weather = hourly.select("airport", F.col("rounded_hour").alias("hour"), "wind_speed", "visibility")
    return (
        hours.withColumn("run", F.timestamp_add("HOUR", -rank, F.col("hour")))
        .join(weather, ["airport", "hour"], "left")
        .groupBy("airport", "run").agg(
            F.min("hour").alias("started_at"), F.count("*").cast("int").alias("hours"), F.sum("flights").alias("flights"),
            F.sum("canceled").alias("canceled"), F.sum("late").alias("late"),
            F.max("wind_speed").alias("max_wind_speed"), F.min("visibility").alias("min_visibility"))
        .drop("run")
    )
