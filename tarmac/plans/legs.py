"""Flights as both airports saw them: each departure with its arrival, and how lateness travels on with an aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flights as ff
from tarmac.plans.flights import DEFAULT_YEAR, LATE_MINUTES, typed_flights
from tarmac.session import run_dir

TURNAROUND_HOURS = 12


def flight_legs(boards: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """One row per flight: its departure, its arrival, the delay at both ends and the minutes recovered on the way.

    `boards` has the flight feed's columns, with flight_id and fetched_at. The
    last fetch of a completed row counts for each end; a missing end gives
    nulls. Both ends and the registration come from one aggregation by flight.
    """
    typed = typed_flights(boards.filter(ff.is_completed("status")), year)
    timed = F.col("expected_time").isNotNull() & F.col("actual_time").isNotNull()
    end = F.struct("fetched_at", "actual_time", "expected_time", "airport", "flight_code")
    known = timed & F.col("type").isin("departure", "arrival") & (F.col("registration") != "")
    flights = typed.groupBy("flight_id").agg(
        F.max(F.when(timed & (F.col("type") == "departure"), end)).alias("out"),
        F.max(F.when(timed & (F.col("type") == "arrival"), end)).alias("in"),
        F.min(F.when(known, F.col("registration"))).alias("registration"),
    ).where(F.col("out").isNotNull() | F.col("in").isNotNull())

    def delay(side: str):
        return F.timestamp_diff("MINUTE", F.col(f"{side}.expected_time"), F.col(f"{side}.actual_time")).cast("int")

    return flights.select(
        "flight_id", F.when(F.col("out").isNotNull(), F.col("out.flight_code")).otherwise(F.col("in.flight_code")).alias("flight_code"),
        "registration",
        F.col("out.airport").alias("origin"), F.col("out.expected_time").alias("departure_time"),
        F.col("out.actual_time").alias("departed_at"), delay("out").alias("departure_delay"),
        F.col("in.airport").alias("destination"), F.col("in.expected_time").alias("arrival_time"),
        F.col("in.actual_time").alias("arrived_at"), delay("in").alias("arrival_delay"),
        (delay("out") - delay("in")).alias("recovered"))


def _inbound(legs: DataFrame) -> DataFrame:
    """Every leg with the flight that brought its aircraft: `inbound_id` and `inbound_delay`.

    That is the last arrival of the aircraft at the leg's origin within
    TURNAROUND_HOURS before it left. Arrivals and departures are put in one
    order per aircraft, airport and stretch of that length; an arrival also
    takes part in the next stretch. So windows stay short, whatever share of
    all flights one registration has.
    """
    stretch = lambda time: F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), time) / (60 * TURNAROUND_HOURS))
    arrival = F.struct("arrived_at", "flight_id", "arrival_delay")
    arrivals = legs.where("destination is not null").select(
        "registration", F.col("destination").alias("airport"), F.col("arrived_at").alias("at"), F.lit(0).alias("kind"), "flight_id",
        arrival.alias("arrival"), F.lit(None).cast("int").alias("departure_delay"),
        F.explode(F.array(stretch(F.col("arrived_at")), stretch(F.col("arrived_at")) + 1)).alias("stretch"))
    departures = legs.select(
        "registration", F.col("origin").alias("airport"), F.col("departed_at").alias("at"), F.lit(1).alias("kind"), "flight_id",
        F.lit(None).cast(arrivals.schema["arrival"].dataType).alias("arrival"), "departure_delay",
        stretch(F.col("departed_at")).alias("stretch"))
    # Of arrivals at the same minute the smallest flight_id comes last, and so wins.
    order = Window.partitionBy("registration", "airport", "stretch").orderBy("at", "kind", F.desc("flight_id"))
    last = F.last("arrival", ignorenulls=True)
    events = arrivals.unionByName(departures).withColumn(
        "earlier", last.over(order.rowsBetween(Window.unboundedPreceding, -1)))
    # A flight back to its own origin may follow its own arrival; then the arrival before that counts.
    seen = events.withColumn("chain", F.when(F.col("kind") == 0, F.struct("arrival", "earlier"))).withColumn(
        "chain", F.last("chain", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("chain.arrival.flight_id") == F.col("flight_id")
    found = seen.where("kind = 1").withColumn("by", F.when(own, F.col("chain.earlier")).otherwise(F.col("chain.arrival")))
    near = F.timestamp_diff("SECOND", F.col("by.arrived_at"), F.col("at")) <= 3600 * TURNAROUND_HOURS
    return found.select(
        "flight_id", "registration", "departure_delay", F.when(near, F.col("by.flight_id")).alias("inbound_id"),
        F.when(near, F.col("by.arrival_delay")).alias("inbound_delay"))


def knock_on_delays(legs: DataFrame) -> DataFrame:
    """Each late departure with the flight where its delay began, and how many flights back that lies.

    A late departure is a knock-on of the flight that brought the aircraft when
    that one arrived late. The way back doubles its length each round, so a
    chain of n flights takes about log2(n) rounds; each round is written to the
    shared folder. Ways that run in a circle have no root.
    """
    spark = legs.sparkSession
    base = run_dir(spark, "knock_on_delays")
    late = F.col("departure_delay") >= LATE_MINUTES
    known = legs.dropna(subset=["registration", "departure_delay", "arrival_delay"])
    _inbound(known).where(late).withColumn(
        "inbound_id", F.when(F.col("inbound_delay") >= LATE_MINUTES, F.col("inbound_id"))).drop("inbound_delay") \
        .write.parquet(f"{base}/late")
    flights = spark.read.parquet(f"{base}/late")
    # Each knock-on points back to a flight; those that point to another knock-on are moved on.
    ways = flights.where("inbound_id is not null").select("flight_id", F.col("inbound_id").alias("root_id"), F.lit(1).cast("long").alias("steps"))
    total, length, at = ways.count(), 1, 0
    while True:
        onward = ways.select(F.col("flight_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("steps").alias("more"))
        ways.join(onward, "root_id", "left").select(
            "flight_id", F.coalesce("next_id", "root_id").alias("root_id"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next_id").isNotNull().alias("open")).write.parquet(f"{base}/{at:04d}")
        ways = spark.read.parquet(f"{base}/{at:04d}")
        length, at = 2 * length, at + 1
        if length > total or ways.where("open").isEmpty():
            break
    # A way longer than all knock-ons together meets a flight twice. Open flags are a round old, so ends are looked up once more.
    circles = ways.join(ways.select(F.col("flight_id").alias("root_id")), "root_id", "left_semi").select("flight_id", F.lit(True).alias("circle"))
    return flights.join(ways.drop("open"), "flight_id", "left").join(circles, "flight_id", "left").select(
        "flight_id", "registration", "inbound_id",
        F.when(F.col("circle").isNull(), F.coalesce("root_id", "flight_id")).alias("root_id"),
        F.when(F.col("circle").isNull(), F.coalesce("steps", F.lit(0))).cast("int").alias("steps"))
