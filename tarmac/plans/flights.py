"""Flight rows: cleaning, delays and the reports built on them.

`clean_flights` turns the scraped feed (ten strings per row) into typed,
distinct completed flights. Everything else in this module starts from it or
from the raw feed. All of it is declarative DataFrame code: projections stay
in whole-stage code generation, and each report costs one aggregation shuffle
with map-side partial aggregation, so a hot airport (a tenth of all rows)
is combined on the map side before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks, flights as ff
from tarmac.operators.sequences import lag_within_key
from tarmac.plans.places import airport_countries

DEFAULT_YEAR = 2024
# Delays of this many minutes or more count as late.
LATE_MINUTES = 15

RAW_COLUMNS = ["airport", "time", "flight_code", "destination", "airline", "aircraft", "color",
               "status", "date", "type"]
FLIGHT_COLUMNS = [
    "airport", "flight_code", "destination", "airline", "aircraft", "status", "type",
    "expected_time", "dest_city", "actual_time", "rounded_hour",
]


def typed_flights(raw: DataFrame, year=DEFAULT_YEAR, literal: bool = False) -> DataFrame:
    """Type every raw flight row, without filtering or removing repeats.

    Adds `day` (the scheduled date) and `registration`, and keeps any extra
    input columns such as `src_file`. With `literal=True` the actual time keeps
    the scheduled date and 23:30-23:59 rounds to midnight of the same day, as
    the legacy pipeline computed; by default both roll over to the next day.
    """
    extra = [c for c in raw.columns if c not in RAW_COLUMNS]
    # Parse each clock and the date once; the next projection only combines them.
    parsed = raw.select(
        *raw.columns,
        clocks.board_date("date", year).alias("__day"),
        clocks.clock_minutes("time").alias("__sched"),
        clocks.clock_minutes(ff.status_clock("status")).alias("__status_min"),
    )
    day, sched, status_min = F.col("__day"), F.col("__sched"), F.col("__status_min")
    expected = clocks.at_minutes(day, sched)
    if literal:
        actual = F.when(expected.isNotNull(), clocks.at_minutes(day, status_min))
        rounded = clocks.at_minutes(day, F.pmod(clocks.nearest_hour_minutes(sched), F.lit(1440)))
    else:
        actual = clocks.at_minutes(day, sched + clocks.wrap_minutes(status_min - sched, -360))
        rounded = clocks.at_minutes(day, clocks.nearest_hour_minutes(sched))
    return parsed.select(
        "airport",
        "flight_code",
        ff.destination_code("destination").alias("destination"),
        "airline",
        ff.aircraft_model("aircraft").alias("aircraft"),
        ff.status_word("status").alias("status"),
        "type",
        expected.alias("expected_time"),
        ff.destination_city("destination").alias("dest_city"),
        actual.alias("actual_time"),
        rounded.alias("rounded_hour"),
        ff.registration("aircraft").alias("registration"),
        ff.is_completed("status").alias("completed"),
        *extra,
    )


def distinct_where(df: DataFrame, cols, cond) -> DataFrame:
    """Distinct rows of `cols` that satisfy `cond`, testing `cond` after the de-duplication.

    The condition travels through the aggregation as an aggregate value, so
    Spark applies it to the computed columns after the shuffle instead of
    pushing it down to the scan, where it would recompute derived columns.
    """
    return df.groupBy(*cols).agg(F.max(cond).alias("__keep")).filter(F.col("__keep")).select(*cols)


def clean_flights(raw: DataFrame, year=DEFAULT_YEAR, literal: bool = False, timed_only: bool = False) -> DataFrame:
    """Typed, distinct completed flights.

    Keeps rows whose status contains 'Departed' or 'Arrived' (case-sensitive),
    splits destination into city and lower-case code, drops the registration
    from the aircraft, derives scheduled and actual wall-clock times and the
    nearest hour, and removes repeated rows. Repeats that differ only in board
    colour collapse because colour is not kept.

    With `timed_only`, only flights with both times are kept. The test is
    carried through the de-duplication as an aggregate and applied after it,
    on the columns already computed, so Spark cannot push it down to the scan
    where it would parse every date and clock a second time.
    """
    typed = typed_flights(raw.filter(ff.is_completed("status")), year, literal).select(*FLIGHT_COLUMNS)
    if not timed_only:
        return typed.dropDuplicates()
    return distinct_where(typed, FLIGHT_COLUMNS, F.col("expected_time").isNotNull() & F.col("actual_time").isNotNull())


def flight_delays(flights: DataFrame, timed: bool = True) -> DataFrame:
    """Delay in whole minutes of clean flights that have both a scheduled and an actual time.

    Expects `clean_flights(raw, timed_only=True)`, which drops untimed rows
    before de-duplication. With `timed=False` untimed rows are dropped here
    instead; Spark then pushes that test down as the assembled timestamps,
    which parses the dates and clocks a second time.
    """
    delay = F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time")).cast("int")
    out = flights.select(
        "airport", "flight_code", "type", "destination", "airline", "status",
        "expected_time", "actual_time", "rounded_hour", delay.alias("delay_minutes"),
    )
    return out if timed else out.filter(F.col("delay_minutes").isNotNull())


def airport_daily_delays(delays: DataFrame) -> DataFrame:
    """Per airport and scheduled day: flights, mean, median and largest delay, and delayed flights."""
    return (
        delays.groupBy("airport", F.to_date("expected_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("delay_minutes").alias("mean_delay"),
            F.median("delay_minutes").cast("double").alias("median_delay"),
            F.max("delay_minutes").alias("max_delay"),
            F.count_if(F.col("delay_minutes") >= LATE_MINUTES).alias("delayed"),
        )
    )


def airline_on_time_rate(delays: DataFrame) -> DataFrame:
    """Per airline and month: flights, flights less than 15 minutes late, and their share."""
    return (
        delays.groupBy("airline", F.trunc("expected_time", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("delay_minutes") < LATE_MINUTES).alias("on_time"),
        )
        .withColumn("rate", F.col("on_time") / F.col("flights"))
    )


def cancellation_rates(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Share of scheduled flights canceled, per airport and day, from the raw feed.

    A flight is a distinct (airport, flight_code, type, day); it is canceled
    when any of its rows has the status 'Canceled'. Two aggregations, both
    with map-side combining: first per flight, then per airport and day.
    """
    day = clocks.board_date("date", year)
    per_flight = (
        raw.filter(F.col("airport").isNotNull() & F.col("flight_code").isNotNull())
        .select("airport", "flight_code", "type", day.alias("day"),
                (F.col("status") == "Canceled").alias("is_canceled"))
        .groupBy("airport", "flight_code", "type", "day")
        .agg(F.max(F.coalesce("is_canceled", F.lit(False))).alias("canceled"))
    )
    # Rows without a date are dropped after the aggregation, through an
    # aggregate flag, so the date is parsed once rather than again at the scan.
    return (
        per_flight.groupBy("airport", "day")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if("canceled").alias("canceled"),
             F.max(F.col("day").isNotNull()).alias("__keep"))
        .filter(F.col("__keep"))
        .select("airport", "day", "flights", "canceled", (F.col("canceled") / F.col("flights")).alias("rate"))
    )


def busiest_routes(flights: DataFrame, n: int = 20) -> DataFrame:
    """The `n` busiest routes by distinct departures (flight_code, expected_time).

    Counting is a two-level aggregation; only the ranking sees one partition,
    and it holds one row per route, whose number is bounded by the pairs of
    three-letter codes rather than by the number of flights.
    """
    per_route = (
        flights.filter((F.col("type") == "departure") & F.col("airport").isNotNull()
                       & F.col("destination").isNotNull())
        .select("airport", "destination", "flight_code", "expected_time")
        .dropDuplicates()
        .groupBy("airport", "destination")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    top = per_route.orderBy(F.desc("flights"), "airport", "destination").limit(n)
    w = Window.orderBy(F.desc("flights"), "airport", "destination")
    return top.select(F.row_number().over(w).alias("rank"), "airport", "destination", "flights")


def hourly_departure_counts(flights: DataFrame) -> DataFrame:
    """Completed departures and arrivals per airport and rounded local hour (null hours left out).

    The null-hour group is dropped after the aggregation through an aggregate
    flag, so the test is not pushed down to re-parse clocks at the scan.
    """
    return (
        flights.groupBy("airport", "rounded_hour")
        .agg(
            F.count_if(F.col("type") == "departure").alias("departures"),
            F.count_if(F.col("type") == "arrival").alias("arrivals"),
            F.max(F.col("rounded_hour").isNotNull()).alias("__keep"),
        )
        .filter(F.col("__keep")).drop("__keep")
    )


ROTATION_ORDER = ["actual_time", "airport", "flight_code", "type"]


def rotation_legs(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Distinct completed flights of known registration and actual time, with the smallest delay behind each."""
    typed = typed_flights(raw.filter(ff.is_completed("status")), year)
    delay = F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time"))
    return (
        typed.groupBy("registration", *ROTATION_ORDER)
        .agg(F.min(delay).alias("delay"),
             F.max(F.col("registration").isNotNull() & F.col("actual_time").isNotNull()).alias("__keep"))
        .filter(F.col("__keep")).drop("__keep")
    )


def aircraft_rotations(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Each registration's completed flights in time order, with the previous flight and the gap.

    The previous flight comes from a range-partitioned lag (see
    `operators.sequences`), so a registration with a very large share of the
    rows is spread over many tasks instead of one.
    """
    legs = rotation_legs(raw, year).drop("delay")
    lagged = lag_within_key(legs, "registration", ROTATION_ORDER, ["airport", "type", "actual_time"])
    return lagged.select(
        "registration", "actual_time", "airport", "flight_code", "type",
        "prev_airport", "prev_type", F.col("prev_actual_time"),
        F.timestamp_diff("MINUTE", F.col("prev_actual_time"), F.col("actual_time")).alias("gap_minutes"),
    )


def recommend_flights(delays: DataFrame, n: int = 3) -> DataFrame:
    """For each route, the `n` flight codes with the lowest mean departure delay.

    Aggregates to one row per (route, code) first, so the ranking window sees
    a bounded number of codes per route and Spark can apply a per-group limit
    before the window.
    """
    per_code = (
        delays.filter((F.col("type") == "departure") & F.col("airport").isNotNull()
                      & F.col("destination").isNotNull() & F.col("flight_code").isNotNull())
        .groupBy("airport", "destination", "flight_code")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay_minutes").alias("mean_delay"))
    )
    w = Window.partitionBy("airport", "destination").orderBy(
        F.asc("mean_delay"), F.desc("flights"), F.asc("flight_code"))
    return (
        per_code.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("airport", "destination", "rank", "flight_code", "flights", "mean_delay")
    )


def flights_per_country(flights: DataFrame, airport_lists: DataFrame) -> DataFrame:
    """Monthly completed flights per country, with flights of unlisted airports under a null country.

    Flights are first counted per (airport, month), which bounds the rows
    that meet the list join by airports times months. The join is an equi-join on
    the airport code, so a link matches exactly when it ends in '/' + airport.
    """
    per_airport = (
        flights.groupBy("airport", F.trunc("expected_time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    places = airport_countries(airport_lists)
    return (
        per_airport.join(places, "airport", "left")
        .groupBy("country", "month")
        .agg(F.sum("flights").alias("flights"))
    )


def flights_with_weather(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each clean flight with the mean weather of its airport in its rounded local hour.

    A left equi-join on (airport, rounded_hour): the hourly table has one row
    per key, so no flight is multiplied, and a null hour never matches. The
    hourly table grows with airports times hours, so no broadcast is forced:
    adaptive execution broadcasts it only when its measured size allows, and
    splits skewed keys of a hot airport otherwise.
    """
    weather = hourly.filter(F.col("rounded_hour").isNotNull())
    return flights.join(weather, ["airport", "rounded_hour"], "left").select(
        *FLIGHT_COLUMNS, "wind_direction", "wind_speed", "temperature", "dew_point", "pressure", "visibility")


def delay_by_weather(with_weather: DataFrame, timed: bool = False) -> DataFrame:
    """Mean delay and delayed share by wind-speed band (10 kt) and visibility band.

    With `timed=True` the flights are known to have both times (from
    `clean_flights(raw, timed_only=True)`), and no test is added that Spark
    would push down to the scan.
    """
    delay = F.timestamp_diff("MINUTE", F.col("expected_time"), F.col("actual_time"))
    vis = F.col("visibility")
    band = (F.when(vis >= 10000, "clear").when(vis >= 5000, "reduced").when(vis < 5000, "low"))
    rows = with_weather if timed else with_weather.filter(
        F.col("actual_time").isNotNull() & F.col("expected_time").isNotNull())
    return (
        rows
        .select((F.floor(F.col("wind_speed") / 10) * 10).cast("double").alias("wind_band"),
                band.alias("visibility_band"), delay.alias("delay"))
        .groupBy("wind_band", "visibility_band")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("mean_delay"),
             F.avg((F.col("delay") >= LATE_MINUTES).cast("double")).alias("delayed_share"))
    )


def rejection_reason(year=DEFAULT_YEAR) -> Column:
    """Why a raw flight row cannot become a flight, by the first failing check; null for good rows."""
    def empty(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        F.when(~F.coalesce(F.col("airport").rlike(r"^[a-z]{3}$"), F.lit(False)), "airport")
        .when(empty("flight_code"), "flight_code")
        .when(clocks.clock_minutes("time").isNull(), "time")
        .when(clocks.board_date("date", year).isNull(), "date")
        .when(~F.coalesce(F.col("type").isin("departure", "arrival"), F.lit(False)), "type")
        .when(empty("status"), "status")
    )


def quarantine_flight_rows(raw: DataFrame, year=DEFAULT_YEAR) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (good, bad); bad rows keep every column and get a `reason`."""
    tagged = raw.withColumn("reason", rejection_reason(year))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def feed_quality_report(raw: DataFrame, year=DEFAULT_YEAR) -> DataFrame:
    """Per delivered file: rows, repeats, null cells and counts of each defect.

    First aggregated per distinct row within each file (which also counts the
    repeats), then per file; both steps combine on the map side.
    """
    per_row = raw.groupBy("src_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    fetch_day = F.try_to_date(F.regexp_extract("src_file", r"_(\d{8})_\d{4}\.csv$", 1), "yyyyMMdd")
    nulls = sum(F.col(c).isNull().cast("int") for c in RAW_COLUMNS)

    def flag(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("n")).otherwise(0))

    return per_row.groupBy("src_file").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(nulls * F.col("n")).cast("long").alias("null_cells"),
        flag(clocks.clock_minutes("time").isNull()).cast("long").alias("bad_time"),
        flag(ff.is_completed("status")).cast("long").alias("completed"),
        flag(F.col("status") == "Canceled").cast("long").alias("canceled"),
        flag(clocks.board_date("date", year) < fetch_day).cast("long").alias("late_rows"),
    )


def approx_distinct_flights(flights: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct flight codes per airport and day, from a mergeable HLL sketch.

    The DataSketches HLL sketch keeps exact hash coupons while a group is
    small (so small counts come out exact) and switches to a fixed-size HLL
    array (relative error about 1.6% at lgConfigK 12) as it grows; memory per
    group never exceeds the array, and sketches of partial data merge. Rows
    without a code are left out of the sketch; groups without airport, day or
    any code are dropped after the aggregation, so the test does not re-parse
    times at the scan.
    """
    return (
        flights.groupBy("airport", F.to_date("expected_time").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("flight_code", lg_config_k)).alias("distinct_codes"),
             F.max(F.col("flight_code").isNotNull() & F.col("airport").isNotNull()
                   & F.col("expected_time").isNotNull()).alias("__keep"))
        .filter(F.col("__keep")).drop("__keep")
    )


def approx_delay_percentiles(delays: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact flight count and approximate 50th, 90th and 99th percentile delay per airport.

    percentile_approx keeps a bounded quantile summary per group (rank error
    about 1/accuracy of the group size) and returns values present in the data.
    """
    pct = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        delays.filter(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("flights"), pct.alias("p"))
        .select("airport", "flights", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                F.col("p")[2].alias("p99"))
    )


def top_destinations(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Destinations taking more than `share` of all completed departures, with their counts.

    Counting per destination is one aggregation with map-side combining, so
    each task ships one row per code it saw. The total is the sum of those
    counts (nulls included); only the small per-code table meets it, through
    a window over one partition whose size is the number of codes.
    """
    per_code = (
        flights.filter(F.col("type") == "departure")
        .groupBy("destination").agg(F.count(F.lit(1)).alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy())
    return (
        per_code.withColumn("total", total)
        .filter(F.col("destination").isNotNull() & (F.col("flights") > F.col("total") * share))
        .select("destination", "flights")
    )


def weekly_route_delays(delays: DataFrame, min_flights: int = 5) -> DataFrame:
    """Weekly departure delay per route: flights, mean delay and late share, for routes flown enough.

    Weeks start on Monday (of the scheduled time). One aggregation with
    map-side combining; a hot airport's routes are spread over many keys.
    """
    return (
        delays.filter((F.col("type") == "departure") & F.col("airport").isNotNull()
                      & F.col("destination").isNotNull())
        .groupBy("airport", "destination", F.date_trunc("week", "expected_time").cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay_minutes").alias("mean_delay"),
             F.avg((F.col("delay_minutes") >= LATE_MINUTES).cast("double")).alias("late_share"))
        .filter(F.col("flights") >= min_flights)
    )
