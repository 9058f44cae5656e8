"""What was known when: the states a flight went through, and how punctual its surroundings were before it.

Both reports look along time within a group. Rows are reduced first (to one per
fetch of a flight, to one per day of an airport, airline or route), so the
windows run over short series however many rows a hot airport delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks
from tarmac.functions.flights import fetched_at
from tarmac.plans.flights import DEFAULT_YEAR, LATE_MINUTES
from tarmac.session import run_dir

FLIGHT_OF_DAY = ["airport", "flight_code", "type", "day"]


def flight_status_history(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Each flight's successive schedules and statuses, with the fetches between which they held.

    A flight is an airport, flight code, type and day; its state at a fetch is
    (time, status) as scraped. Equal states of consecutive fetches are one row,
    valid from the first of these fetches until the next state's first; the
    last state has no end. A state that comes back gets a new row. When one
    fetch shows several states, the greatest status, then time, holds. Rows
    without an airport, code, day or fetch time are left out.
    """
    seen = raw.where(F.col("airport").isNotNull() & F.col("flight_code").isNotNull()).select(
        "airport", "flight_code", "type", clocks.board_date("date", year).alias("day"),
        fetched_at(F.col("src_file")).alias("fetched_at"), F.struct("status", "time").alias("state"))
    # Undated rows go after the aggregation, so that the scan does not parse dates twice.
    states = seen.groupBy(*FLIGHT_OF_DAY, "fetched_at").agg(
        F.max("state").alias("state"), F.max(F.col("day").isNotNull() & F.col("fetched_at").isNotNull()).alias("__keep"),
    ).where("__keep")
    fetches = Window.partitionBy(*FLIGHT_OF_DAY).orderBy("fetched_at")
    changes = states.withColumn("before", F.lag("state").over(fetches)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        *FLIGHT_OF_DAY, F.row_number().over(fetches).alias("version"), "state.time", "state.status",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(fetches).alias("valid_to"))


# What a flight's record is kept for: the columns that flights must share.
HISTORIES = {
    "airport": ["airport"],
    "airline": ["airline"],
    "route": ["airport", "destination", "type"],
}


def delay_history_features(delays: DataFrame, days: int = 7) -> DataFrame:
    """Flights with the number and late share of flights in the `days` days before theirs.

    Counted are all flights of the same airport, of the same airline, and of
    the same airport, destination and type. Flights of the same day and later
    never count, so the features can train a model without hindsight. A null in
    a compared column matches nothing: 0 flights and no share.

    The flights are counted by day once, and the sums over the days before
    come from these counts; no flight is joined to another.
    """
    spark = delays.sparkSession
    path = run_dir(spark, "delay_history") + "/flights"
    # Read once for the result and once for each history.
    delays.select("airport", "flight_code", "type", "destination", "airline", "expected_time", "actual_time",
                  "delay_minutes", F.to_date("expected_time").alias("day")).write.parquet(path)
    flights = out = spark.read.parquet(path)
    late = (F.col("delay_minutes") >= LATE_MINUTES).cast("long")
    for name, keys in HISTORIES.items():
        known = flights.dropna(subset=keys)
        per_day = known.groupBy(*keys, "day").agg(F.count("*").alias("n"), F.sum(late).alias("late"))
        before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
        history = per_day.select(
            *keys, "day", F.sum("n").over(before).alias("n"), F.sum("late").over(before).alias("late"))
        out = out.join(history, [*keys, "day"], "left").select(
            *out.columns, F.coalesce("n", F.lit(0)).alias(f"{name}_flights"), (F.col("late") / F.col("n")).alias(f"{name}_late_share"))
    return out.drop("day")
