"""Route and link graphs: reachability, connected networks and the site crawl.

Edges are distinct pairs, so their number is bounded by pairs of codes or
URLs rather than by the number of flights or fetches behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import graph
from tarmac.operators import pages as pg

CRAWL_START = "https://www.flightboard.example/airports"


def route_edges(flights: DataFrame, departures_only: bool = True) -> DataFrame:
    """Distinct (src, dst) airport pairs of clean flights with both codes present."""
    f = flights.filter(F.col("airport").isNotNull() & F.col("destination").isNotNull())
    if departures_only:
        f = f.filter(F.col("type") == "departure")
    return f.select(F.col("airport").alias("src"), F.col("destination").alias("dst")).dropDuplicates()


def route_reachability(flights: DataFrame) -> DataFrame:
    """Every airport reachable from each airport over departure routes, with the fewest flights."""
    edges = route_edges(flights)
    starts = edges.select(F.col("src").alias("source"), F.col("src").alias("node")).dropDuplicates()
    levels = graph.bfs_levels(edges, starts)
    return levels.filter((F.col("hops") > 0) & (F.col("node") != F.col("source"))).select(
        "source", F.col("node").alias("target"), F.col("hops").cast("int").alias("hops"))


def route_networks(flights: DataFrame) -> DataFrame:
    """Connected route networks: each code with the smallest code of its network and its size."""
    labels = graph.connected_components(route_edges(flights, departures_only=False))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport"), F.col("component").alias("network"), "size")


def crawl_reachable_pages(pages: DataFrame, start: str = CRAWL_START) -> DataFrame:
    """Stored URLs reachable by links from `start`, with the fewest clicks and the pages stored there."""
    edges = pg.link_targets(pages, keep=["url"]).select(F.col("url").alias("src"), F.col("target").alias("dst"))
    starts = pages.sparkSession.createDataFrame([(start, start)], "source string, node string")
    levels = graph.bfs_levels(edges, starts)
    stored = pages.groupBy("url").agg(F.count(F.lit(1)).alias("pages"))
    return levels.join(stored, levels["node"] == stored["url"]).select(
        "url", F.col("hops").cast("int").alias("depth"), "pages")
