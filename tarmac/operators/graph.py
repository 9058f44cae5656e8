"""Graph searches over edge tables: breadth-first reachability and connected components.

Both are iterative DataFrame joins. Each round joins the current frontier
with the edges, removes what was already reached (an anti-join), and writes
what it found as a Parquet table under the shared checkpoint folder, reading
it back for the next round; a breadth-first search writes only each round's
new frontier. That cuts the lineage, so a lost executor
recomputes at most one round, and each round is computed once. The loop on
the driver only asks whether a round found anything; no data passes through
it. Rounds are bounded by the graph's diameter.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_dir


class _Rounds:
    """Numbered round tables of one search, in a fresh folder under the shared folder."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = run_dir(spark, name)
        self.n = 0

    def settle(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/round-{self.n:04d}"
        self.n += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def bfs_levels(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Fewest hops from each start to every node it reaches.

    edges: (src, dst). starts: (source, node), the nodes at hop 0 for each
    source (usually the source itself). Returns (source, node, hops),
    including the starts at hop 0. The search for all sources runs at once,
    keyed by (source, node).
    """
    rounds = _Rounds(edges.sparkSession, "bfs")
    edges = rounds.settle(edges.select("src", "dst").dropDuplicates())
    levels = [rounds.settle(starts.select("source", "node").dropDuplicates().withColumn("hops", F.lit(0)))]
    for k in count(1):
        visited = reduce(lambda a, b: a.unionByName(b), levels).select("source", "node")
        frontier = levels[-1]
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select("source", F.col("dst").alias("node"))
            .dropDuplicates()
            .join(visited, ["source", "node"], "left_anti")
            .withColumn("hops", F.lit(k))
        )
        found = rounds.settle(step)
        if found.isEmpty():
            break
        levels.append(found)
    return reduce(lambda a, b: a.unionByName(b), levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    edges: (src, dst), read as undirected. Min-label propagation: every round
    each node takes the smallest label among itself and its neighbours; it
    stops when no label changes. Returns (node, component).
    """
    rounds = _Rounds(edges.sparkSession, "components")
    both = rounds.settle(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).dropDuplicates())
    labels = rounds.settle(both.select(F.col("src").alias("node")).dropDuplicates()
                     .withColumn("component", F.col("node")))
    while True:
        offered = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), F.col("component").alias("offer"))
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        updated = rounds.settle(
            labels.join(offered, "node", "left")
            .select("node", F.least("component", F.coalesce("offer", "component")).alias("component"),
                    (F.coalesce(F.col("offer") < F.col("component"), F.lit(False))).alias("changed"))
        )
        labels = updated.select("node", "component")
        if updated.filter("changed").isEmpty():
            break
    return labels
