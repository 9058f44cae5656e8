"""Upserts into Parquet tables partitioned by day, and appends of new rows only, for streaming micro-batches.

Parquet has no MERGE, so an upsert rewrites only the partitions a batch
touches: the batch's rows are merged with those partitions' current rows,
written to a staging folder, and the staged partitions then replace the old
ones (dynamic partition overwrite). A stop may come while partitions are being
replaced. The staging folder is complete by then, so a batch that runs again
publishes from it and does not merge with a half-replaced table. Given a
deterministic merge rule, a batch that is replayed after it was published gives
the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def keep_first(rows: DataFrame, keys, order) -> DataFrame:
    """One row per key: the first by `order`, a list of sort expressions."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def _publish(spark: SparkSession, staging: str, table: str, partition_col: str) -> None:
    """Replace the table's partitions by those in a complete staging folder."""
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table))


def upsert_partitions(spark: SparkSession, table: str, updates: DataFrame, partition_col: str,
                      merge, staging: str) -> None:
    """Merge `updates` into the Parquet table at `table`, partitioned by `partition_col`.

    `merge(current_and_updates)` must return the rows to keep for the touched
    partitions. Only the partitions present in `updates` are read and
    rewritten; their values are the only data brought to the driver. `staging`
    is a folder of this batch alone, the same when the batch runs again.
    """
    if path_exists(spark, f"{staging}/_SUCCESS"):
        _publish(spark, staging, table, partition_col)  # the folder of an earlier run is left in place
        return
    updates = updates.persist()
    try:
        values = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not values:
            return
        merged_input = updates
        if path_exists(spark, table):
            current = spark.read.parquet(table)
            present = [v for v in values if v is not None]
            cond = F.col(partition_col).isin(present) if present else F.lit(False)
            if None in values:
                cond = cond | F.col(partition_col).isNull()
            merged_input = current.filter(cond).unionByName(updates.select(*current.columns))
        merge(merged_input).write.mode("overwrite").parquet(staging)
        _publish(spark, staging, table, partition_col)
        remove_own_folder(spark, staging)
    finally:
        updates.unpersist()


def append_new_rows(spark: SparkSession, table: str, rows: DataFrame, time_col: str) -> None:
    """Append the distinct rows that the Parquet table at `table` does not hold yet.

    One aggregation over the new and the stored rows finds repeats of either
    kind, and spills to disk if it must. Equal rows have equal times, so only
    stored rows between the first and the last `time_col` of `rows` are compared,
    and those without a time. A batch that stopped halfway can run again: it adds
    what is still missing.
    """
    if not path_exists(spark, table):
        rows.dropDuplicates().write.mode("append").parquet(table)
        return
    cols = rows.columns
    rows = rows.persist()
    try:
        kind = rows.schema[time_col].dataType
        first, last = rows.agg(F.min(time_col).cast("string"), F.max(time_col).cast("string")).first()
        near = F.col(time_col).isNull() | F.col(time_col).between(F.lit(first).cast(kind), F.lit(last).cast(kind))
        stored = spark.read.parquet(table).filter(near).select(*cols, F.lit(True).alias("__stored"))
        (rows.withColumn("__stored", F.lit(False)).unionByName(stored)
         .groupBy(*cols).agg(F.max("__stored").alias("__stored")).filter(~F.col("__stored"))
         .select(*cols).write.mode("append").parquet(table))
    finally:
        rows.unpersist()
