"""Previous-row values within a key, without putting a hot key into one task.

A plain `lag` over `Window.partitionBy(key)` sends every row of a key to one
task. Here the rows are range-partitioned on the full sort key (key, then
order), so a key with a third of all rows is cut into many pieces, each
sorted in its own task. The lag is taken within each piece; the first row of
a piece then takes the last row of the previous piece of the same key from a
small table with one row per (key, piece).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import run_dir


def lag_within_key(df: DataFrame, key: str, order: list[str], carry: list[str], pieces: int | None = None,
                   prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` for each column in `carry`: its value on the preceding row of the same key.

    Rows are ordered by `order` ascending with nulls first; rows must be
    distinct on (key, *order). The range-partitioned rows are written once to
    a table under the shared folder, which fixes each row's piece for both
    uses below and cuts the lineage.
    """
    spark = df.sparkSession
    n = pieces or max(spark.sparkContext.defaultParallelism,
                      int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    sort = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    path = run_dir(spark, "lag") + "/pieces"
    df.repartitionByRange(n, *sort).withColumn("__piece", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    w = Window.partitionBy(key, "__piece").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = ranged.select(
        "*", *[F.lag(c).over(w).alias(prefix + c) for c in carry], (F.row_number().over(w) == 1).alias("__first"))
    ends = ranged.groupBy(key, "__piece").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last"))
    before = ends.select(key, "__piece",
                         F.lag("__last").over(Window.partitionBy(key).orderBy("__piece")).alias("__prev"))
    joined = inside.join(before, [key, "__piece"], "left")
    fixed = [F.when(F.col("__first"), F.col("__prev")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
             for c in carry]
    return joined.select(*[c for c in df.columns], *fixed)
