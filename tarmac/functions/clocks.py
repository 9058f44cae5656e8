"""Dates, clocks and wall-clock timestamps found in scraped text.

Wall-clock times carry no zone, so every timestamp here is TIMESTAMP_NTZ,
built from a DATE plus whole minutes: the results do not depend on the
session time zone and never fall into a daylight-saving gap. Text that does
not parse gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import col_of, lit_or_col

# A 12-hour clock such as '9:05 AM' or '11:45 PM'.
CLOCK_12H = r"(\d{1,2}):(\d{2}) ([AP]M)"
# Month abbreviation and day, as in 'Friday Mar 08' or 'Friday, Mar 08 2024'.
MONTH_DAY = r"([A-Za-z]{3}) (\d{1,2})(?!\d)"
# The observation stamp of a weather line, time first: '08:20:00 2024-03-08'.
OBSERVATION_STAMP = r"\d{2}:\d{2}:\d{2} \d{4}-\d{2}-\d{2}"
MINUTES_PER_DAY = 1440


def clock_minutes(c) -> Column:
    """Minutes after midnight of the first 12-hour clock in the text; null if none or invalid.

    The clock is matched once; its parts are then cut out with cheap string functions.
    """
    clock = F.regexp_extract(col_of(c), CLOCK_12H, 0)
    h = F.substring_index(clock, ":", 1).try_cast("int")
    m = F.substr(F.substring_index(clock, " ", 1), F.lit(-2)).try_cast("int")
    pm = F.endswith(clock, F.lit("PM"))
    value = (h % 12 + F.when(pm, 12).otherwise(0)) * 60 + m
    return F.when(h.between(1, 12) & m.between(0, 59), value).cast("int")


def hhmm_minutes(c) -> Column:
    """Minutes after midnight of the first 24-hour 'HH:mm' in the text; null if none or invalid."""
    hhmm = F.regexp_extract(col_of(c), r"\d{2}:\d{2}", 0)
    h = F.substr(hhmm, F.lit(1), F.lit(2)).try_cast("int")
    m = F.substr(hhmm, F.lit(4), F.lit(2)).try_cast("int")
    return F.when(h.between(0, 23) & m.between(0, 59), h * 60 + m).cast("int")


def board_date(c, year) -> Column:
    """Date of the first 'Mon dd' month and day found in the text, in the given year (number or Column)."""
    found = F.regexp_extract(col_of(c), MONTH_DAY, 0)
    text = F.concat(found, F.lit(" "), lit_or_col(year).cast("string"))
    return F.when(found != "", F.try_to_date(text, "MMM d yyyy"))


def at_minutes(day, minutes) -> Column:
    """Wall-clock timestamp `minutes` after midnight of `day`."""
    return F.timestamp_add("MINUTE", col_of(minutes), col_of(day).cast("timestamp_ntz"))


def clock_on_date(day, c) -> Column:
    """A date and the 12-hour clock found in a text, as a wall-clock timestamp."""
    return at_minutes(day, clock_minutes(c))


def wrap_minutes(d, low: int) -> Column:
    """Move a minute count by whole days into [low, low + 1440)."""
    return F.lit(low) + F.pmod(col_of(d) - F.lit(low), F.lit(MINUTES_PER_DAY))


def nearest_hour_minutes(minutes) -> Column:
    """Minutes after midnight rounded to the nearest hour, half past up (1440 means the next midnight)."""
    return (F.floor((col_of(minutes) + 30) / 60) * 60).cast("int")


def nearest_hour(ts) -> Column:
    """Round a wall-clock timestamp to the nearest hour; half past rounds up, into the next day if needed."""
    shifted = F.timestamp_add("MINUTE", F.lit(30), col_of(ts))
    return F.try_make_timestamp_ntz(
        F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted), F.lit(0), F.lit(0)
    )


def hour_start(ts) -> Column:
    """Truncate a wall-clock timestamp to its hour."""
    ts = col_of(ts)
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def clock_difference(utc, local) -> Column:
    """UTC clock minus local clock in minutes, as a time-zone offset.

    The raw difference of the first 'HH:mm' in `utc` and the 12-hour clock in
    `local` is rounded to a multiple of 15 minutes and moved by whole days into
    [-825, 600], which covers offsets from UTC-10:00 to UTC+13:45. East of
    Greenwich the value is negative.
    """
    d = hhmm_minutes(utc) - clock_minutes(local)
    rounded = (F.round(d / F.lit(15.0)) * 15).cast("int")
    return (F.lit(600) - F.pmod(F.lit(600) - rounded, F.lit(MINUTES_PER_DAY))).cast("int")


def to_local_time(ts, time_diff) -> Column:
    """Shift a UTC wall-clock timestamp to local time, given UTC minus local in minutes."""
    return F.timestamp_add("MINUTE", -col_of(time_diff), col_of(ts))


def observation_time(c) -> Column:
    """The first 'HH:mm:ss yyyy-MM-dd' stamp in a line, as a timestamp; null if none or invalid."""
    stamp = F.regexp_extract(col_of(c), OBSERVATION_STAMP, 0)

    def part(pos, n):
        return F.substr(stamp, F.lit(pos), F.lit(n)).try_cast("int")

    return F.try_make_timestamp_ntz(part(10, 4), part(15, 2), part(18, 2), part(1, 2), part(4, 2), part(7, 2))


def minutes_between(start, end) -> Column:
    """Whole minutes from `start` to `end`, rounded down."""
    seconds = F.timestamp_diff("SECOND", col_of(start), col_of(end))
    return F.floor(seconds / F.lit(60)).cast("long")
