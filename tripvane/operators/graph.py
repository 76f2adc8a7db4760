"""Iterative graph algorithms on edge-list DataFrames.

Each iteration is a join of the edge list with the current node values and an
aggregation per node, both distributed by Spark. Lineage is cut with reliable
checkpoints in the session's checkpoint folder every few iterations, so a
lost executor recomputes at most a few iterations and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvane.operators.lineage import materialize

# Iterations between reliable checkpoints of the node values.
CHECKPOINT_EVERY = 4


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """Weighted PageRank of the graph ``edges(src, dst, w)``; ranks sum to 1.

    Nodes are all ids on either end. A node without out-edges spreads its rank
    evenly over all nodes. The ranks are the scaled solution of
    ``x = 1 + damping * P'x`` (P: transition shares), because what nodes
    without out-edges spread is the same for every node and drops out in the
    scaling. Starting from equal values whose total is already right, each
    iteration is one join and one aggregation. Every ``CHECKPOINT_EVERY``
    iterations the values are checkpointed and compared with the last
    checkpoint; the iteration ends when no node's share of the total moved by
    more than ``tol`` of itself.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    weights = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    shares = materialize(weights.join(out, "src")
                         .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("p")))
    nodes = materialize(shares.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    # One row of weight 1 per node carries the constant term through the same aggregation.
    ones = nodes.select(F.col("id").alias("dst"), F.lit(1.0).alias("c"))
    values = nodes.select("id", F.lit(1.0 / (1.0 - damping)).alias("x"))
    last, moved = values, None
    while moved is None or moved > tol:
        for _ in range(CHECKPOINT_EVERY):
            passed = shares.join(values, shares["src"] == values["id"]).select("dst", (F.col("x") * F.col("p")).alias("c"))
            values = passed.union(ones).groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("x"))
        values = materialize(values)
        both = values.join(last.select("id", F.col("x").alias("old")), "id")
        total, before, low, high = both.agg(F.sum("x"), F.sum("old"), F.min(F.col("x") / F.col("old")),
                                            F.max(F.col("x") / F.col("old"))).first()
        if total is None:
            break
        moved = max(abs(low * before / total - 1), abs(high * before / total - 1))
        last = values
    total = values.agg(F.sum("x")).first()[0]
    return values.select(F.col("id").alias("node"), (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node ``id`` over undirected ``links(a, b)``.

    Alternates two contractions until nothing changes. In the first, every
    node hands its larger neighbours to its smallest neighbour; in the second,
    it hands all its smaller neighbours, and itself, to the smallest of them.
    A chain halves with each pass, so the number of passes grows with the
    logarithm of the longest chain, and the number of links never grows. Links
    with a NULL end are ignored; nodes without links keep their own id.
    """
    edges = materialize(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())

    def state(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    before = state(edges)
    while before[0]:
        least = (edges.select(F.col("lo").alias("at"), F.col("lo").alias("to"))
                 .union(edges.select("hi", "lo")).union(edges.select("lo", "hi"))
                 .groupBy("at").agg(F.min("to").alias("least")))
        large = edges.join(least, edges["lo"] == least["at"]).select("hi", F.col("least").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(lowest, "hi").where(F.col("lo") != F.col("least"))
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        edges = materialize(small.union(lowest.select("hi", "least")).distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return (nodes.join(edges, nodes["id"] == edges["hi"], "left")
            .select("id", F.coalesce("lo", "id").alias("label")))


def hops_from(nodes: DataFrame, edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed edges from the single ``source(id)`` node to each node (NULL if unreachable).

    Breadth-first: each round expands the current frontier over the edge
    list and keeps only nodes not reached before, until a round reaches none.
    """
    adjacent = materialize(edges.select("src", "dst").distinct())
    reached = frontier = materialize(source.select("id", F.lit(0).alias("hops")))
    level = 0
    while not frontier.isEmpty():
        level += 1
        frontier = materialize(
            adjacent.join(frontier.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
            .join(reached.select("id"), "id", "left_anti").select("id", F.lit(level).alias("hops")))
        reached = reached.union(frontier)
        if level % CHECKPOINT_EVERY == 0:
            reached = materialize(reached)
    return nodes.select("id").join(reached, "id", "left")
