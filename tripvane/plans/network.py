"""Trip-flow graph metrics: weighted PageRank of zones, clusters of zones
linked by heavy two-way traffic, and hop distances from the busiest zone.

The graph is the valid trips with both location ids known: nodes are the ids
on either end and the weight of (u, v) is the number of trips from u to v.
Trips are aggregated to one row per pair first, so the iterations run on at
most (zones x zones) edges however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.operators.graph import connected_components, hops_from, pagerank
from tripvane.operators.lineage import materialize
from tripvane.plans.common import valid

LINK_MIN_TRIPS = 50
EDGE_MIN_TRIPS = 20


def pair_counts(valid_trips: DataFrame) -> DataFrame:
    """Trips per (pickup, drop-off) id pair, NULL ids included, computed once."""
    return materialize(valid_trips.groupBy(F.col("PULocationID").alias("src"),
                                           F.col("DOLocationID").alias("dst"))
                       .agg(F.count(F.lit(1)).alias("w")))


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Weighted directed edges ``(src, dst, w)``: the pairs with both ids known."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def flow_nodes(edges: DataFrame) -> DataFrame:
    """Every id on either end of an edge."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def zone_flow_pagerank(valid_trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of zones in the trip-flow graph (self-loops count)."""
    ranks = pagerank(flow_edges(pair_counts(valid_trips)), damping)
    return ranks.select(F.col("node").cast("int").alias("LocationID"), "rank")


def zone_flow_components(valid_trips: DataFrame, min_trips: int = LINK_MIN_TRIPS) -> DataFrame:
    """Clusters of zones linked when trips both ways between them reach ``min_trips``."""
    edges = flow_edges(pair_counts(valid_trips))
    links = (edges.where(F.col("src") != F.col("dst"))
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.sum("w").alias("w")).where(F.col("w") >= min_trips))
    labels = connected_components(flow_nodes(edges), links)
    return labels.select(F.col("id").cast("int").alias("LocationID"), F.col("label").cast("int").alias("component"))


def zone_hops_from_hub(valid_trips: DataFrame, min_trips: int = EDGE_MIN_TRIPS) -> DataFrame:
    """Fewest heavy directed hops from the busiest pickup zone to every zone."""
    pairs = pair_counts(valid_trips)
    edges = flow_edges(pairs)
    nodes = flow_nodes(edges)
    heavy = edges.where((F.col("w") >= min_trips) & (F.col("src") != F.col("dst")))
    pickups = (pairs.where(F.col("src").isNotNull()).groupBy(F.col("src").alias("id"))
               .agg(F.sum("w").alias("n")).join(nodes, "id", "left_semi"))
    hub = pickups.orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).select("id")
    hops = hops_from(nodes, heavy, hub)
    return hops.select(F.col("id").cast("int").alias("LocationID"), F.col("hops").cast("int"))


def zone_flow_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of zones in the trip-flow graph (self-loops count);
    reads the tables of ``data_dir``.
    """
    return zone_flow_pagerank(valid(spark, data_dir))


def zone_flow_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of zones linked when trips both ways between them reach ``min_trips``;
    reads the tables of ``data_dir``.
    """
    return zone_flow_components(valid(spark, data_dir))


def zone_hops_from_hub_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest heavy directed hops from the busiest pickup zone to every zone;
    reads the tables of ``data_dir``.
    """
    return zone_hops_from_hub(valid(spark, data_dir))
