"""Delay risk of flights that have not left or arrived yet, and the least risky ones of each route and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.plans import prediction as pr
from tarmac.plans.flights import DEFAULT_YEAR, clean_flights, typed_flights

# Status words of flights whose outcome is open.
OPEN_STATUSES = ["Scheduled", "Estimated", "Delayed"]
FLIGHT_KEY = ["airport", "flight_code", "type", "expected_time"]


def open_flights(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Flights that no fetch has shown as completed, canceled or diverted, one row each.

    A flight needs a status; of several destinations, airlines or aircraft the
    smallest is taken. `estimated_late` tells whether an 'Estimated' clock puts it
    15 minutes or more behind its schedule (null without such a clock).
    """
    typed = typed_flights(raw, year)
    delay = F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time"))
    complete = F.lit(True)
    for c in FLIGHT_KEY:
        complete = complete & F.col(c).isNotNull()
    return (
        typed.groupBy(*FLIGHT_KEY).agg(
            *[F.min(c).alias(c) for c in ("destination", "airline", "aircraft")],
            F.max(F.when(F.col("status") == "Estimated", delay >= pr.LATE_MINUTES)).alias("estimated_late"),
            F.min(F.col("status").isin(OPEN_STATUSES)).alias("__open"), F.max(complete).alias("__keep"))
        .where(F.col("__open") & F.col("__keep")).drop("__open", "__keep")
    )


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add each flight's place among those of its route, direction and day, the least risky first."""
    rivals = Window.partitionBy("airport", "destination", "type", F.to_date("expected_time"))
    return scored.withColumn("rank", F.row_number().over(rivals.orderBy("probability", "expected_time", "flight_code")))


def upcoming_flight_risk(raw: DataFrame, model_path: str, cutoff: str = pr.CUTOFF, year=DEFAULT_YEAR) -> DataFrame:
    """The delay risk of open flights from `cutoff` on, ranked within their route and day.

    The model learns from the completed flights before `cutoff` and is saved at
    `model_path`; the open flights are scored by the saved model, as a later run
    without training would do it with `prediction.apply_model`.
    """
    pr.save_model(clean_flights(raw, year), model_path, cutoff)
    upcoming = open_flights(raw, year).where(F.col("expected_time") >= F.lit(cutoff).cast("timestamp_ntz"))
    return rank_by_risk(pr.apply_model(upcoming, model_path))
