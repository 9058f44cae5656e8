"""Table-level helpers: limits in a stated order, unions of batches, widening of records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, order, n: int | None) -> DataFrame:
    """The first `n` rows in `order` (a list of columns or sort expressions); all rows when n is None."""
    return df if n is None else df.orderBy(*order).limit(n)


def first_n_per_group(df: DataFrame, key, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, ranked from 1.

    Spark plans the rank filter as a per-group limit applied before the
    shuffle, so at most `n` rows per group leave each task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate per-file or per-page results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def widen_records(df: DataFrame, map_col: str, keys: list[str]) -> DataFrame:
    """Turn a map column into one column for each of `keys`; absent keys are null."""
    others = [c for c in df.columns if c != map_col]
    return df.select(*others, *[F.col(map_col).getItem(k).alias(k) for k in keys])
