"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np

from tripvane.operators.enrich import with_borough
from tripvane.plans import approximate
from tripvane.plans.common import valid, zones


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below <= q * n + slack * n and at_or_below >= q * n - slack * n and v in set(values.tolist())


def test_fare_quantiles_within_rank_error(spark, odd):
    trips, lookup = valid(spark, odd), zones(spark, odd)
    rows = with_borough(trips, lookup, "PULocationID", "pu_borough").select("pu_borough", "base_passenger_fare").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.pu_borough].append(r.base_passenger_fare)
    for r in approximate.approx_fare_quantiles(trips, lookup).collect():
        vals = np.array(groups[r.pu_borough])
        assert r.trips == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_wait_percentiles_within_rank_error(spark, odd):
    trips = valid(spark, odd)
    rows = trips.select("hvfhs_license_num", "request_datetime", "pickup_datetime").collect()
    groups = collections.defaultdict(list)
    counts = collections.Counter()
    for r in rows:
        counts[r.hvfhs_license_num] += 1
        if r.request_datetime is not None:
            groups[r.hvfhs_license_num].append((r.pickup_datetime - r.request_datetime) / dt.timedelta(minutes=1))
    for r in approximate.approx_wait_percentiles(trips).collect():
        vals = np.array(groups[r.hvfhs_license_num])
        assert r.trips == counts[r.hvfhs_license_num]
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_distinct_routes_within_five_percent(spark, sf001):
    trips = valid(spark, sf001)
    exact = collections.defaultdict(set)
    for r in trips.select("pickup_datetime", "PULocationID", "DOLocationID").collect():
        if r.PULocationID is not None and r.DOLocationID is not None:
            exact[r.pickup_datetime.date()].add((r.PULocationID, r.DOLocationID))
    got = {r.pickup_date: r.routes for r in approximate.approx_distinct_routes(trips).collect()}
    assert set(got) == set(exact)
    for day, routes in exact.items():
        assert abs(got[day] - len(routes)) <= 0.05 * len(routes)


def test_heavy_routes_thresholds(spark, sf001):
    trips = valid(spark, sf001)
    pairs = collections.Counter((r.PULocationID, r.DOLocationID)
                                for r in trips.select("PULocationID", "DOLocationID").collect())
    n = sum(pairs.values())
    got = {(r.src, r.dest): r.est_trips for r in approximate.heavy_routes(trips).collect()}
    for route, c in pairs.items():
        if c >= 0.001 * n:
            assert route in got
        if c < 0.0005 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - pairs[route]) <= 0.0002 * n


def test_route_travel_time_quantiles_within_rank_error(spark, sf0001):
    trips = valid(spark, sf0001)
    groups = collections.defaultdict(list)
    for r in trips.select("PULocationID", "DOLocationID", "pickup_datetime", "trip_time").collect():
        if r.PULocationID is not None and r.DOLocationID is not None:
            groups[(r.PULocationID, r.DOLocationID, r.pickup_datetime.hour)].append(r.trip_time)
    got = approximate.route_hourly_travel_time(trips).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = np.array(groups[(r.PULocationID, r.DOLocationID, r.hour)])
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.p50_seconds, 0.5) and _rank_ok(vals, r.p90_seconds, 0.9)
