"""Airport statistics snapshots: typing, clock offsets and offset changes.

The snapshots are appended scraper rows of seven strings. Offsets are
derived from the two clocks of each snapshot; one offset per airport is then
chosen so that weather can be shifted to local time without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clocks, measures

# Airport codes in weather lines are exactly three lower-case letters, so an
# offset table restricted to such codes has at most 26**3 rows. That bound is
# what makes broadcasting it safe however large the feeds grow.
AIRPORT_CODE = r"^[a-z]{3}$"
MAX_AIRPORT_CODES = 26 ** 3


def clean_airport_info(raw: DataFrame, literal: bool = False) -> DataFrame:
    """Typed statistics with the snapshot's UTC-minus-local offset in minutes; distinct rows.

    rating is the first number in the text ('78%' gives 78); the delay indexes
    are read as floats, 'N/A' giving null; temp and both clocks are dropped.
    With `literal=True` the legacy arithmetic is kept: every non-digit of the
    rating is deleted ('4.5' gives 45) and the offset is the raw clock
    difference on one day, neither rounded nor wrapped.
    """
    if literal:
        rating = measures.digits_only("rating").cast("double")
        offset = (clocks.hhmm_minutes("utc") - clocks.clock_minutes("local")).cast("int")
    else:
        rating = measures.number_from_text("rating")
        offset = clocks.clock_difference("utc", "local")
    return raw.select(
        "airport",
        rating.alias("rating"),
        measures.delay_index("arrival_delay_index").alias("arrival_delay_index"),
        measures.delay_index("departure_delay_index").alias("departure_delay_index"),
        offset.alias("time_diff"),
    ).dropDuplicates()


def _offset_counts(info: DataFrame) -> DataFrame:
    """Distinct typed rows per (airport, time_diff), for rows with both present."""
    return (
        info.filter(F.col("airport").isNotNull() & F.col("time_diff").isNotNull())
        .groupBy("airport", "time_diff")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def airport_offsets(info: DataFrame) -> DataFrame:
    """One offset per airport: the one seen in most of its distinct rows, the smallest on a tie.

    Two small aggregations; the choice uses max over (rows, -time_diff) rather
    than a window, so it stays a hash aggregate.
    """
    counts = _offset_counts(info)
    best = F.max(F.struct(F.col("rows"), (-F.col("time_diff")).alias("neg")))
    return (
        counts.groupBy("airport")
        .agg(best.alias("best"), F.sum("rows").alias("rows"))
        .select("airport", (-F.col("best.neg")).cast("int").alias("time_diff"),
                F.col("rows").cast("long").alias("rows"))
    )


def offset_changes(info: DataFrame) -> DataFrame:
    """Airports seen with two or more offsets, with each offset's share of their distinct rows."""
    counts = _offset_counts(info)
    per_airport = counts.groupBy("airport").agg(
        F.count(F.lit(1)).alias("offsets"), F.sum("rows").alias("total"))
    return (
        counts.join(per_airport.filter(F.col("offsets") >= 2), "airport")
        .select("airport", "time_diff", F.col("rows").cast("long").alias("rows"),
                (F.col("rows") / F.col("total")).alias("share"))
    )


def joinable_offsets(offsets: DataFrame) -> DataFrame:
    """The offsets of airports whose code can appear in a weather line, with a broadcast hint.

    Restricting to three lower-case letters bounds the table at 26**3 rows
    (about half a megabyte), so the hint is safe at any input size.
    """
    return F.broadcast(
        offsets.filter(F.col("airport").rlike(AIRPORT_CODE)).select("airport", "time_diff")
    )
