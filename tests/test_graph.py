"""Graph metrics against brute-force computations on small graphs."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tripvane.operators.graph import connected_components, hops_from, pagerank
from tripvane.plans import network
from tripvane.plans.common import valid


def _power_iteration(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        nxt = (1 - damping) / n + damping * (r @ p + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            return dict(zip(nodes, nxt))
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (1, 4, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, w long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    expected = _power_iteration(edges)
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_components_and_hops(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6]], "id int")
    links = spark.createDataFrame([(2, 3), (3, 5), (1, 6)], "a int, b int")
    got = {r.id: r.label for r in connected_components(nodes, links).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 2, 6: 1}
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (5, 1)], "src int, dst int")
    src = spark.createDataFrame([(1,)], "id int")
    hops = {r.id: r.hops for r in hops_from(nodes, edges, src).collect()}
    assert hops == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None}


def test_long_chains_are_followed_to_their_end(spark):
    chain = spark.range(1, 1500).selectExpr("id AS a", "id + 1 AS b")
    nodes = spark.range(1, 1502).selectExpr("id")
    got = {r.id: r.label for r in connected_components(nodes, chain).collect()}
    assert got == {**{i: 1 for i in range(1, 1501)}, 1501: 1501}


def test_random_components_match_union_find(spark):
    rng = np.random.default_rng(5)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))]
    root = list(range(400))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    links = spark.createDataFrame(pairs + [(None, 3)], "a long, b long")
    got = {r.id: r.label for r in connected_components(spark.range(400), links).collect()}
    assert got == {i: find(i) for i in range(400)}


def test_trip_graph_jobs_match_brute_force(spark, sf0001):
    trips = valid(spark, sf0001)
    pairs = [(r.PULocationID, r.DOLocationID) for r in trips.select("PULocationID", "DOLocationID").collect()
             if r.PULocationID is not None and r.DOLocationID is not None]
    counts = collections.Counter(pairs)
    edges = [(u, v, c) for (u, v), c in counts.items()]
    ranks = {r.LocationID: r.rank for r in network.zone_flow_pagerank(trips).collect()}
    for k, v in _power_iteration(edges).items():
        assert ranks[k] == pytest.approx(v, rel=1e-6)
    nodes = sorted({u for u, _ in pairs} | {v for _, v in pairs})
    adj = collections.defaultdict(set)
    for u in nodes:
        for v in nodes:
            if u != v and counts[(u, v)] + counts[(v, u)] >= 5:
                adj[u].add(v)
    comp = {}
    for u in nodes:
        seen, stack = {u}, [u]
        while stack:
            x = stack.pop()
            for y in adj[x] - seen:
                seen.add(y)
                stack.append(y)
        comp[u] = min(seen)
    got = {r.LocationID: r.component for r in network.zone_flow_components(trips, min_trips=5).collect()}
    assert got == comp
    pickups = collections.Counter(r.PULocationID for r in trips.select("PULocationID").collect()
                                  if r.PULocationID is not None and r.PULocationID in set(nodes))
    hub = sorted(pickups.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for x in frontier:
            for y in nodes:
                if x != y and counts[(x, y)] >= 2 and y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got = {r.LocationID: r.hops for r in network.zone_hops_from_hub(trips, min_trips=2).collect()}
    assert got == {n: dist.get(n) for n in nodes}
