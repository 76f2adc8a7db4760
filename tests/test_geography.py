"""Projection, zones of points, neighbours and the web map, on made-up shapes and the given ones."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripvane.functions.projection import STATE_PLANE, LambertConic
from tripvane.plans import geography
from tripvane.plans.common import shapes
from tripvane.sources.schemas import SHAPE_SCHEMA


def shape(loc: int, *rings: list[tuple[float, float]]) -> tuple:
    points = [(float(x), float(y)) for ring in rings for x, y in [*ring, ring[0]]]
    xs, ys = zip(*points)
    starts = [sum(len(r) + 1 for r in rings[:i]) for i in range(len(rings))]
    return loc, f"zone {loc}", "Test", (min(xs), min(ys), max(xs), max(ys)), starts, points


def square(x: float, y: float, side: float) -> list[tuple[float, float]]:
    """Clockwise, as outlines are."""
    return [(x, y), (x, y + side), (x + side, y + side), (x + side, y)]


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(6)
    rows = [shape(1, square(0, 0, 100), square(20, 20, 40)[::-1], square(30, 30, 10)), shape(2, square(100, 0, 50)),
            shape(3, square(90, 90, 30)), shape(3, square(400, 400, 5)), shape(3, square(400, 400, 5))]
    for loc in range(4, 20):
        x, y, turn = rng.uniform(-300, 700), rng.uniform(-300, 700), sorted((rng.uniform(0, 2 * math.pi) for _ in range(9)), reverse=True)
        rows.append(shape(loc, [(x + rng.uniform(9, 90) * math.cos(a), y + rng.uniform(9, 90) * math.sin(a)) for a in turn]))
    return spark.createDataFrame(rows, SHAPE_SCHEMA), rows


def rings_of(row: tuple) -> list[list[tuple[float, float]]]:
    return [row[5][a:b] for a, b in zip(row[4], [*row[4][1:], len(row[5])])]


def test_projection_of_known_places(spark):
    # A worked example with feet and two standard parallels, from the projection's published description.
    texas = LambertConic(parallels=(28 + 23 / 60, 30 + 17 / 60), origin=(-99.0, 27 + 50 / 60), false_easting=2000000.0,
                         unit=0.3048006096012192, axis=6378206.4, inverse_flattening=294.9786982)
    place = spark.range(1).select(*texas.project(F.lit(-96.0), F.lit(28.5))).first()
    assert place[0] == pytest.approx(2963503.91, abs=0.01) and place[1] == pytest.approx(254759.80, abs=0.01)
    back = spark.range(1).select(*texas.locate(F.lit(place[0]), F.lit(place[1]))).first()
    assert tuple(back) == pytest.approx((-96.0, 28.5), abs=1e-12)
    corner = spark.range(1).select(*STATE_PLANE.locate(F.lit(984250.0), F.lit(0.0))).first()
    assert tuple(corner) == pytest.approx((-74.0, 40.16666666666666), abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_lonlat_projects_back(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = geography.zone_shapes_lonlat_job(spark, data_dir)
    assert rows.schema.simpleString() == SHAPE_SCHEMA.simpleString()
    back = rows.select("LocationID", "zone", "borough", "parts", F.transform("points", lambda p: F.struct(
        *[F.round(c, 4) for c in STATE_PLANE.project(p["x"], p["y"])])))
    given = shapes(spark, data_dir).select("LocationID", "zone", "borough", "parts", F.transform(
        "points", lambda p: F.struct(F.round(p["x"], 4), F.round(p["y"], 4))))
    assert_same_rows(back.collect(), given.collect())
    box = rows.select("bbox.*", "points").first()
    assert box.xmin == min(p.x for p in box.points) and box.ymax == max(p.y for p in box.points)


def test_zones_of_points_equal_every_shape_tried(spark, made_up):
    frame, rows = made_up
    rng = random.Random(7)
    points = [(i, rng.uniform(-400, 800), rng.uniform(-400, 800)) for i in range(3000)]
    points += [(-1, 25.0, 25.5), (-2, 35.1, 35.2), (-3, 95.5, 95.5), (-4, None, 1.0), (-5, float("nan"), 1.0), (-6, 1e9, 1.0)]

    def around(x, y, row):
        turns = 0
        for ring in rings_of(row):
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if (y1 <= y) != (y2 <= y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    turns += 1 if y2 > y1 else -1
        return turns != 0

    for size in (40.0, 1000.0):
        got = {r.id: r.zones for r in geography.zones_of_points(spark.createDataFrame(points, "id int, x double, y double"), frame, size).collect()}
        assert got == {i: sorted({row[0] for row in rows if x is not None and around(x, y, row)}) for i, x, y in points}
        assert (got[-1], got[-2], got[-3], got[-4]) == ([], [1], [1, 3], [])


def test_nearest_zones_equal_all_pairs(made_up):
    frame, rows = made_up
    pieces = defaultdict(list)
    for row in rows:
        pieces[row[0]] += [piece for ring in rings_of(row) for piece in zip(ring, ring[1:])]

    def gap(p, a, b):
        length = math.dist(a, b) ** 2
        t = max(0.0, min(1.0, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length))
        return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))

    def left(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (p[0] - a[0]) * (b[1] - a[1])

    def distance(one, two):
        if any(left(a, b, c) * left(a, b, d) < 0 and left(c, d, a) * left(c, d, b) < 0 for a, b in one for c, d in two):
            return 0.0
        return min(min(gap(a, c, d), gap(c, a, b)) for a, b in one for c, d in two)

    expected = []
    for own in pieces:
        others = {other: distance(pieces[own], pieces[other]) for other in pieces if other != own}
        expected += [(own, other, d) for other, d in others.items() if sum(e < d for e in others.values()) < 3]
    for radius in (10.0, 5000.0):
        assert_same_rows(geography.nearest_zones(frame, 3, radius).collect(), expected)


def test_map_nests_holes_and_is_valid_json(spark, made_up, scratch):
    frame, rows = made_up
    activity = spark.createDataFrame([(1, 7, None), (None, 5, 5)], "LocationID int, PUcount long, DOcount long")
    flat = LambertConic(parallels=(40.0, 41.0), origin=(-74.0, 40.0))
    zones = geography.zone_map(activity, frame, flat)
    first = zones.where("LocationID = 1").first()
    # The hole is in the outer square; the island in the hole is a polygon of its own.
    assert (first.pickups, first.dropoffs, [len(p) for p in first.polygons]) == (7, 0, [2, 1])
    for _ in range(2):
        geography.write_geojson(zones, f"{scratch}/map")
    [text] = [r.value for r in spark.read.text(f"{scratch}/map").collect()]
    features = json.loads(text)["features"]
    assert len(features) == len(rows)
    [own] = [f for f in features if f["properties"]["LocationID"] == 1]
    assert own["properties"] == {"LocationID": 1, "zone": "zone 1", "borough": "Test", "pickups": 7, "dropoffs": 0}
    outline = own["geometry"]["coordinates"][0][0]
    assert outline[0] == outline[-1] and sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(outline, outline[1:])) > 0
