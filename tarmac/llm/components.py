"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With `larger`, a node passes on its larger neighbours, else its smaller
    ones and itself. `links` holds each link once, as (a, b) with a > b.
    """
    if larger:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = seen.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (node, component).

    links: (a, b) with a > b, whole numbers. Every round is written to the
    shared folder, which cuts the lineage, and the rounds end when the links
    no longer change; then each node links straight to its smallest. Only a
    count and a checksum of the links come to the driver.
    """
    spark = links.sparkSession
    base = run_dir(spark, "components")
    sign, at = None, 0
    while True:
        path = f"{base}/{at:04d}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head()
        if now == sign or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        sign, at = now, at + 1
        links = _stars(_stars(links, larger=True), larger=False)
