"""String helpers for scraped text, links and file names.

Every function maps Columns to a Column built from Spark SQL expressions, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import col_of

# Unicode-aware leading or trailing whitespace; unlike trim() this also removes
# tabs, line breaks and no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def clean_text(c, flatten: bool = False) -> Column:
    """Strip Unicode whitespace from both ends; optionally turn line breaks into spaces."""
    c = col_of(c)
    if flatten:
        c = F.regexp_replace(c, r"\r\n|\r|\n", " ")
    return F.regexp_replace(c, _EDGE_SPACE, "")


def url_slug(c) -> Column:
    """Last '/'-separated segment of a URL, stripped (a country slug or an airport code)."""
    return clean_text(F.substring_index(col_of(c), "/", -1))


def last_segment(c) -> Column:
    """Last '/'-separated segment, exactly as written."""
    return F.substring_index(col_of(c), "/", -1)


def section_url(c, section: str) -> Column:
    """An airport link followed by one of its sections, such as 'departures' or 'weather'."""
    return F.concat(col_of(c), F.lit("/" + section))


def country_from_file(c) -> Column:
    """Country slug of an airport list file: the part between 'airport_liste_' and '.csv'.

    Null for names of other shapes, including '.txt' files.
    """
    part = F.regexp_extract(col_of(c), r"^airport_liste_(.*)\.csv$", 1)
    return F.when(col_of(c).rlike(r"^airport_liste_.*\.csv$"), part)


def airport_short_name(c) -> Column:
    """Airport name before its first '(', stripped: 'Kalo International(KLO)' gives 'Kalo International'."""
    return clean_text(F.substring_index(col_of(c), "(", 1))


def pad_cells(c, width: int) -> Column:
    """Pad an array of cell texts with '' up to `width` cells; never truncates."""
    c = col_of(c)
    return F.concat(c, F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(width) - F.size(c))))


def items_to_map(c) -> Column:
    """Turn 'Label: value' list items into a map.

    Items without a colon are skipped, each item is split at its first colon and
    both sides are stripped; when a label repeats, the last value wins.
    """
    items = F.filter(col_of(c), lambda x: x.contains(":"))
    pairs = F.transform(
        items,
        lambda x: F.struct(
            clean_text(F.substring_index(x, ":", 1)).alias("k"),
            clean_text(_after_first(x, ":")).alias("v"),
        ),
    )
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        pairs,
        empty,
        lambda m, e: F.map_concat(
            F.map_filter(m, lambda k, v: k != e["k"]), F.create_map(e["k"], e["v"])
        ),
    )


def _after_first(c: Column, sep: str) -> Column:
    """Text after the first occurrence of `sep` (the whole text when absent)."""
    return F.substr(c, F.instr(c, sep) + F.lit(len(sep)))
