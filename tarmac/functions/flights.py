"""Fields of raw flight rows: destination, aircraft and status texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import col_of

# Status words of flights that have left or arrived; matched case-sensitively
# anywhere in the status, so 'Landed' and 'departed' do not count.
COMPLETED_STATUSES = ("Departed", "Arrived")


def destination_city(c) -> Column:
    """Text before the first ' (' of 'City (CODE)'; the whole text when there is none."""
    return F.substring_index(col_of(c), " (", 1)


def destination_code(c) -> Column:
    """The three characters after the first ' (' of 'City (CODE)', lower-cased; null if absent."""
    c = col_of(c)
    pos = F.instr(c, " (")
    return F.when(pos > 0, F.lower(F.substr(c, pos + F.lit(2), F.lit(3))))


def aircraft_model(c) -> Column:
    """Aircraft model: the text before a parenthesised registration."""
    return F.substring_index(col_of(c), " (", 1)


def registration(c) -> Column:
    """Aircraft registration: the text between the first ' (' and the following ')'; null if absent."""
    c = col_of(c)
    return F.when(c.rlike(r" \(.*\)"), F.regexp_extract(c, r" \(([^)]*)\)", 1))


def status_word(c) -> Column:
    """The status text before its first space: 'Departed 9:20 AM' gives 'Departed'."""
    return F.substring_index(col_of(c), " ", 1)


def status_clock(c) -> Column:
    """The rest of the status after its first space; '' when there is none."""
    c = col_of(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, F.substr(c, pos + F.lit(1))).otherwise(F.when(c.isNotNull(), F.lit("")))


def is_completed(c, statuses=COMPLETED_STATUSES) -> Column:
    """Whether the raw status contains one of the completed status words (case-sensitive)."""
    c = col_of(c)
    cond = F.lit(False)
    for s in statuses:
        cond = cond | c.contains(s)
    return F.coalesce(cond, F.lit(False))


def fetched_at(src_file) -> Column:
    """Fetch time of a delivered file, from the yyyymmdd_hhmm in its name."""
    stamp = F.regexp_extract(src_file, r"_(\d{8}_\d{4})\.csv$", 1)
    iso = F.regexp_replace(stamp, r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})", "$1-$2-$3 $4:$5:00")
    return iso.try_cast("timestamp_ntz")
