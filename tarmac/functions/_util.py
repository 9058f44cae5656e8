"""Small shared helpers for building Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(v) -> Column:
    """Accept a literal value or a Column."""
    return v if isinstance(v, Column) else F.lit(v)
