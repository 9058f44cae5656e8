"""Weather lines: parsing, hourly means and the reports built on them.

Raw lines are 'Label: value' pairs, an observation stamp in UTC and the
airport code. Parsing is pure Catalyst expressions. Lines are deduplicated on
their text before parsing, which gives the same rows as deduplicating the
parsed columns together with the raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clocks, measures
from tarmac.plans.airports import joinable_offsets
from tarmac.session import run_dir

MEASURES = [name for name, _ in measures.WEATHER_LABELS]
EARTH_RADIUS_KM = 6371


def parse_weather_lines(lines: DataFrame, value: str = "value", literal: bool = False) -> DataFrame:
    """Parse lines into airport, UTC observation time and the six measures (no dedup, no offsets)."""
    v = F.col(value)
    return lines.select(
        measures.trailing_code(v).alias("airport"),
        clocks.observation_time(v).alias("observed_at"),
        *measures.weather_measures(v, literal),
    )


def weather_observations(lines: DataFrame, offsets: DataFrame, literal: bool = False) -> DataFrame:
    """Typed observations, one per distinct line text, with local time from the airport's offset.

    The offset table is joined by broadcast: it is restricted to three-letter
    codes, so its size is bounded whatever the size of the feeds. Unknown
    airports keep their rows with a null local time.
    """
    distinct_lines = lines.select("value").dropDuplicates()
    parsed = parse_weather_lines(distinct_lines, literal=literal)
    return parsed.join(joinable_offsets(offsets), "airport", "left").select(
        "airport",
        "observed_at",
        clocks.to_local_time("observed_at", "time_diff").alias("local_time"),
        *MEASURES,
    )


def with_local_hour(obs: DataFrame, literal: bool = False) -> DataFrame:
    """Add rounded_hour: local time rounded to the nearest hour, half past rounding up.

    With `literal=True`, 23:30-23:59 rounds to midnight of the same day, as
    the legacy pipeline did.
    """
    if literal:
        t = F.col("local_time")
        minutes = clocks.nearest_hour_minutes(F.hour(t) * 60 + F.minute(t))
        return obs.withColumn("rounded_hour", clocks.at_minutes(F.to_date(t), F.pmod(minutes, F.lit(1440))))
    return obs.withColumn("rounded_hour", clocks.nearest_hour("local_time"))


def hourly_weather(obs: DataFrame, literal: bool = False) -> DataFrame:
    """Arithmetic mean of each measure per airport and rounded local hour.

    Unknown airports and lines without a stamp stay as their own groups. The
    aggregate is partial on the map side, so each task ships at most one row
    per (airport, hour) it has seen.
    """
    return (
        with_local_hour(obs, literal)
        .groupBy("airport", "rounded_hour")
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )


def circular_wind_hourly(obs: DataFrame) -> DataFrame:
    """Hourly wind direction as the direction of the mean unit vector, in [0, 360).

    Null when there is no direction or the mean vector is shorter than 1e-9.
    """
    rad = F.radians("wind_direction")
    agg = (
        with_local_hour(obs)
        .groupBy("airport", "rounded_hour")
        .agg(
            F.count("wind_direction").alias("directions"),
            F.avg(F.sin(rad)).alias("s"),
            F.avg(F.cos(rad)).alias("c"),
        )
    )
    length = F.sqrt(F.col("s") * F.col("s") + F.col("c") * F.col("c"))
    deg = F.pmod(F.degrees(F.atan2("s", "c")), F.lit(360.0))
    # A result that rounds to 360 belongs to 0.
    deg = F.when(deg >= 360.0, F.lit(0.0)).otherwise(deg)
    return agg.select(
        "airport", "rounded_hour", "directions",
        F.when((F.col("directions") > 0) & (length >= 1e-9), deg).alias("wind_direction"),
    )


def daily_weather_extremes(obs: DataFrame) -> DataFrame:
    """Per airport and local day: observations, temperature range, strongest wind, lowest visibility."""
    return (
        obs.filter(F.col("local_time").isNotNull())
        .groupBy("airport", F.to_date("local_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.min("visibility").alias("min_visibility"),
        )
    )


def weather_gaps(obs: DataFrame) -> DataFrame:
    """UTC hours with no report between each airport's first and last reported hour.

    Reported hours are reduced to distinct (airport, hour) first; a window over
    them finds each gap, and only the hours inside a gap are generated. The
    output is exactly the missing hours, so it grows only with real gaps.
    """
    return _missing_hours(reported_hours(obs))


def reported_hours(obs: DataFrame, *columns) -> DataFrame:
    """Each airport's UTC hours with a report, and the mean of the given columns.

    Lines without an airport or a stamp are dropped after the aggregation,
    through an aggregate flag, so that Spark does not parse every line once more
    to test them at the scan.
    """
    usable = (F.col("airport") != "") & F.col("observed_at").isNotNull()
    return (
        obs.groupBy("airport", clocks.hour_start("observed_at").alias("hour"))
        .agg(*[F.avg(c).alias(c) for c in columns], F.max(usable).alias("__keep"))
        .filter("__keep").drop("__keep")
    )


def _missing_hours(hours: DataFrame) -> DataFrame:
    """The hours between each airport's first and last that are not among its `hours`, which are distinct."""
    w = Window.partitionBy("airport").orderBy("hour")
    nxt = F.lead("hour").over(w)
    spans = hours.select("airport", "hour", nxt.alias("next_hour")).filter(
        F.col("next_hour").isNotNull()
        & (F.timestamp_diff("HOUR", F.col("hour"), F.col("next_hour")) > 1)
    )
    missing = F.sequence(
        F.timestamp_add("HOUR", F.lit(1), F.col("hour")),
        F.timestamp_add("HOUR", F.lit(-1), F.col("next_hour")),
        F.expr("INTERVAL 1 HOUR"),
    )
    return spans.select("airport", F.explode(missing).alias("hour"))


def fill_weather_gaps(obs: DataFrame, positions: DataFrame) -> DataFrame:
    """The hours without a report, with the mean weather of the nearest airport that did report.

    Distance runs along a sphere; of equally near airports the smallest code
    counts. Airports without a usable position lend no weather, and their own
    gaps stay empty. The reporting airports of an hour are gathered in one
    array, which holds each airport once at most, however many lines it sends.
    The hourly means are stored once, as the gaps, the reporting airports and the
    filled values all come from them.
    """
    path = run_dir(obs.sparkSession, "weather_gaps") + "/reported"
    reported_hours(obs, *MEASURES).write.parquet(path)
    reported = obs.sparkSession.read.parquet(path)
    placed = positions.where("abs(latitude) <= 90 and abs(longitude) <= 180").select(
        "airport", F.radians("latitude").alias("north"), F.radians("longitude").alias("east"),
        F.cos(F.radians("latitude")).alias("width"))
    reporting = reported.select("airport", "hour").join(placed, "airport").groupBy("hour").agg(
        F.collect_list(F.struct("airport", "north", "east", "width")).alias("reporting"))

    def distance(x):
        half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
        part = half(x["north"], F.col("north")) + x["width"] * F.col("width") * half(x["east"], F.col("east"))
        return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))

    nearest = F.array_min(F.transform("reporting", lambda x: F.struct(distance(x).alias("km"), x["airport"].alias("airport"))))
    chosen = _missing_hours(reported.select("airport", "hour")).join(placed, "airport", "left").join(reporting, "hour", "left").select(
        "airport", "hour", F.when(F.col("north").isNotNull(), nearest).alias("near"))
    return chosen.select("airport", "hour", F.col("near.airport").alias("source"), F.col("near.km").alias("distance_km")).join(
        reported.withColumnRenamed("airport", "source"), ["source", "hour"], "left").select(
        "airport", "hour", "source", "distance_km", *MEASURES)


def late_weather_lines(lines: DataFrame, minutes: int = 120) -> DataFrame:
    """Lines that arrived more than `minutes` after their observation time, repeats included."""
    observed = clocks.observation_time("value")
    late = clocks.minutes_between(F.col("observed_at"), F.col("received_at"))
    return (
        lines.select("value", observed.alias("observed_at"),
                     F.col("received_at").cast("timestamp_ntz").alias("received_at"))
        .filter(F.col("observed_at").isNotNull())
        .withColumn("lateness_minutes", late)
        .filter(F.timestamp_add("MINUTE", F.lit(minutes), F.col("observed_at")) < F.col("received_at"))
    )
