"""Reports on single aircraft: whether lateness carries over, and which of the catalogue fly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.rows import present
from tarmac.operators.sequences import lag_within_key
from tarmac.plans.flights import DEFAULT_YEAR, LATE_MINUTES, ROTATION_ORDER, rotation_legs


def late_aircraft_effect(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Per airport: turnarounds, mean minutes on the ground, and late departures after late and after punctual arrivals.

    A turnaround is an aircraft's departure right after its arrival at the same
    airport, overnight stays included. Late means 15 minutes or more. Arrival
    and departure are paired by the range-partitioned lag, so one aircraft with
    very many flights is spread over several tasks.
    """
    legs = rotation_legs(raw, year)
    paired = lag_within_key(legs, "registration", ROTATION_ORDER, ["airport", "type", "actual_time", "delay"])
    late, arrived_late = F.col("delay") >= LATE_MINUTES, F.col("prev_delay") >= LATE_MINUTES
    return (
        paired.where((F.col("type") == "departure") & (F.col("prev_type") == "arrival") & (F.col("airport") == F.col("prev_airport")))
        .groupBy("airport").agg(
            F.count("*").alias("turnarounds"),
            F.avg(F.timestamp_diff("MINUTE", F.col("prev_actual_time"), F.col("actual_time"))).alias("mean_ground_minutes"),
            F.count_if(arrived_late).alias("late_arrivals"),
            F.avg(F.when(arrived_late, late.cast("double"))).alias("late_after_late"),
            F.avg(F.when(~arrived_late, late.cast("double"))).alias("late_after_on_time"))
    )


def fleet_activity(fleet: DataFrame, raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """The aircraft of the catalogue and of the flight boards, each once, with what was seen of them.

    `fleet` holds catalogue rows whose first two cells are registration and
    model. Both sides are reduced to one row per aircraft before they meet, so
    nothing is multiplied; idle aircraft have 0 movements, and those that the
    catalogue lacks have no model.
    """
    listed = fleet.select(F.get("cells", F.lit(0)).alias("registration"), F.get("cells", F.lit(1)).alias("model")) \
        .where(present("registration")).groupBy("registration").agg(
            F.min(F.when(present("model"), F.col("model"))).alias("model"), F.lit(True).alias("listed"))
    flown = rotation_legs(raw, year).groupBy("registration").agg(
        F.count("*").alias("movements"), F.count_distinct("airport").alias("airports"),
        F.min("actual_time").alias("first_seen"), F.max("actual_time").alias("last_seen"),
        F.max(present("registration")).alias("__keep")).where("__keep")
    return listed.join(flown, "registration", "full").select(
        "registration", F.coalesce("listed", F.lit(False)).alias("in_catalogue"), "model",
        F.coalesce("movements", F.lit(0)).alias("movements"), F.coalesce("airports", F.lit(0)).alias("airports"),
        "first_seen", "last_seen")
