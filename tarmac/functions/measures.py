"""Numbers and labelled fields in scraped statistics and weather text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import col_of

# A space between a digit and a group of exactly three digits, as in '10 000 m'.
_GROUP_SPACE = r"(?<=\d) (?=\d{3}(?!\d))"
# The first signed decimal number; only an ASCII hyphen counts as a sign.
_NUMBER = r"-?\d+(\.\d+)?"
# The visibility text that stands for unlimited visibility, and the value it gets.
CLEAR_SKY = "Sky and visibility OK"
CLEAR_SKY_METRES = 10000.0
# The measures of a weather line: output column and the label that introduces it.
WEATHER_LABELS = [
    ("wind_direction", "Wind direction"),
    ("wind_speed", "Wind speed"),
    ("temperature", "Temperature"),
    ("dew_point", "Dew point"),
    ("pressure", "Pressure"),
    ("visibility", "Visibility"),
]


def number_from_text(c) -> Column:
    """First signed decimal number in a text, as a double, after joining space-grouped thousands.

    '78%' gives 78, '4.5' gives 4.5, '10 000 m' gives 10000, '-5°C' gives -5;
    'N/A', empty text and null give null.
    """
    joined = F.regexp_replace(col_of(c), _GROUP_SPACE, "")
    return F.regexp_extract(joined, _NUMBER, 0).try_cast("double")


def digits_only(c) -> Column:
    """Every digit of the text run together as an integer (legacy reading): '-5°C' gives 5, '4.5' gives 45."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "").try_cast("long")


def delay_index(c) -> Column:
    """A delay index read as a float; null when the text is not a number ('N/A')."""
    return col_of(c).try_cast("float")


def labelled_field(c, label: str) -> Column:
    """Text after the first 'Label: ' up to the next comma; '' when the label is absent."""
    return F.regexp_extract(col_of(c), re.escape(label) + r": ([^,]*)", 1)


def has_label(c, label: str) -> Column:
    """Whether the line holds 'Label: '."""
    return col_of(c).contains(label + ": ")


def visibility(c) -> Column:
    """Visibility in metres: the clear-sky phrase means 10000, anything else is read as a number."""
    c = col_of(c)
    return F.when(c.contains(CLEAR_SKY), F.lit(CLEAR_SKY_METRES)).otherwise(number_from_text(c))


def trailing_code(c) -> Column:
    """Three lower-case letters after the last comma at the very end of a line; '' when absent.

    Only the text after the last comma is examined, so long lines cost no
    regex scan.
    """
    c = col_of(c)
    last = F.substring_index(c, ",", -1)
    return F.when((F.instr(c, ",") > 0) & last.rlike(r"^[a-z]{3}\z"), last).otherwise(
        F.when(c.isNotNull(), F.lit("")))


def weather_measures(line, literal: bool = False) -> list[Column]:
    """The six numeric measures of a weather line, named after WEATHER_LABELS.

    With `literal=True` each value is all its digits run together, the legacy
    reading ('-5°C' gives 5); clear-sky visibility is still 10000.
    """
    number = (lambda t: digits_only(t).cast("double")) if literal else number_from_text
    out = []
    for name, label in WEATHER_LABELS:
        text = labelled_field(line, label)
        if name == "visibility":
            value = F.when(text.contains(CLEAR_SKY), F.lit(CLEAR_SKY_METRES)).otherwise(number(text))
        else:
            value = number(text)
        out.append(value.alias(name))
    return out
