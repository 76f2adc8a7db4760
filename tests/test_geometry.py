"""Ring splitting, areas, WKT parsing, labels and shapefile reading."""

from __future__ import annotations

import math
import os

import pytest

from pyspark.sql import functions as F

from tripvane.functions.geometry import wkt_is_multipolygon
from tripvane.plans import maps
from tripvane.sources.files import read_table
from tripvane.sources.schemas import SHAPE_SCHEMA
from tripvane.sources.shapefile import decode_dbf, decode_polygons, read_shapefiles
from tripvane.sources.shapefile_writer import encode_dbf, encode_polygons, write_shapefiles


def _square(x0, y0, side, clockwise=True):
    x0, y0, side = float(x0), float(y0), float(side)
    pts = [(x0, y0), (x0, y0 + side), (x0 + side, y0 + side), (x0 + side, y0), (x0, y0)]
    return pts if clockwise else list(reversed(pts))


def _shape_row(loc, zone, rings):
    points, parts = [], []
    for ring in rings:
        parts.append(len(points))
        points += ring
    xs, ys = [p[0] for p in points], [p[1] for p in points]
    return (loc, zone, "Test", {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)},
            parts, [{"x": x, "y": y} for x, y in points])


@pytest.fixture(scope="module")
def holed(spark):
    # A made-up 10 x 10 square with a 2 x 2 hole, and a second zone of two squares.
    rows = [_shape_row(1, "Holed ", [_square(0, 0, 10), _square(4, 4, 2, clockwise=False)]),
            _shape_row(2, "Pair", [_square(20, 0, 1), _square(30, 0, 3)])]
    return spark.createDataFrame(rows, SHAPE_SCHEMA)


def test_rings_concatenate_to_points(spark, odd):
    shapes = read_table(spark, odd, "zone_shapes")
    rings = maps.zone_rings(shapes).collect()
    by_zone = {}
    for r in sorted(rings, key=lambda r: (r.LocationID, r.zone, r.ring_no)):
        by_zone.setdefault((r.LocationID, r.zone), []).append(r)
    counts = {}
    for s in shapes.collect():
        counts[(s.LocationID, s.zone)] = counts.get((s.LocationID, s.zone), 0) + 1
    for s in shapes.collect():
        if counts[(s.LocationID, s.zone)] == 1:
            got = [p for r in by_zone[(s.LocationID, s.zone)] for p in r.points]
            assert got == list(s.points)
    assert len(rings) == sum(len(s.parts) for s in shapes.collect())


def test_area_subtracts_holes_and_perimeter_adds_rings(holed):
    got = {r.LocationID: (r.area_sqft, r.perimeter_ft) for r in maps.zone_area_sqft(holed).collect()}
    assert got[1] == (pytest.approx(96.0), pytest.approx(48.0))
    assert got[2] == (pytest.approx(10.0), pytest.approx(16.0))


def test_density_uses_square_miles(spark, holed):
    trips = spark.createDataFrame([(1,), (1,), (None,)], "PULocationID int")
    got = {r.LocationID: r for r in maps.zone_pickup_density(trips, holed).collect()}
    assert got[1].trips == 2 and got[2].trips == 0
    assert got[1].area_sqmi == pytest.approx(96.0 / 5280 ** 2)
    assert got[1].trips_per_sqmi == pytest.approx(2 / (96.0 / 5280 ** 2))


def test_labels_with_and_without_choice(holed):
    plain = {r.LocationID: r.label for r in maps.zone_labels(holed).collect()}
    assert plain == {1: "1", 2: "2"}
    chosen = maps.zone_labels(holed, chosen=[1]).collect()
    assert [(r.LocationID, r.label, r.x, r.y) for r in chosen] == [(1, "[1] Holed ", 5.0, 5.0)]


def test_extent_and_catalogue(holed):
    e = maps.zone_extent(holed, margin=1.0).first()
    assert (e.xmin, e.xmax, e.ymin, e.ymax) == (-1.0, 34.0, -1.0, 11.0)
    assert maps.zone_catalogue(holed.union(holed)).count() == 8


def test_wkt_parse_and_report_bad_rows(spark):
    # Made-up geometry texts, one of them broken.
    rows = [(1, 1.0, "MULTIPOLYGON (((0 0, 0 1, 1 1, 0 0)), ((5 5, 5 6, 6 6, 5 5), (5.2 5.2, 5.4 5.2, 5.2 5.4, 5.2 5.2)))",
             1.0, "A", 1, "B"),
            (2, 1.0, "MULTIPOLYGON (((0 0, 0 1, 1e2 1, 0 0)))", 1.0, "C", 2, "B"),
            (3, 1.0, "MULTIPOLYGON (((0 0, 0 x, 1 1, 0 0)))", 1.0, "D", 3, "B"),
            (4, 1.0, "POINT (1 2)", 1.0, "E", 4, "B")]
    zones = spark.createDataFrame(rows, "OBJECTID int, Shape_Leng double, the_geom string, Shape_Area double, "
                                        "zone string, LocationID int, borough string")
    rings, rejects = maps.parse_zone_geometry(zones)
    got = sorted((r.OBJECTID, r.ring_no, [(p.x, p.y) for p in r.points]) for r in rings.collect())
    assert [g[:2] for g in got] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert got[2][2][1] == (5.4, 5.2) and got[3][2][2] == (100.0, 1.0)
    assert all(r[2][0] == r[2][-1] for r in got)
    assert sorted(r.OBJECTID for r in rejects.collect()) == [3, 4]


def test_polygon_and_dbf_codecs_round_trip():
    shapes = [{"bbox": (0.0, 0.0, 10.0, 10.0), "parts": [0, 5],
               "points": _square(0, 0, 10) + _square(4, 4, 2, clockwise=False)}, None]
    shp, _shx = encode_polygons(shapes)
    rec = decode_polygons(shp)
    assert rec["rec_no"] == [1, 2]
    assert rec["parts"][0].tolist() == [0, 5] and rec["parts"][1] is None
    assert list(zip(rec["xs"][0], rec["ys"][0]))[5] == (4.0, 4.0)
    # Made-up attribute text with trailing blanks, accents and commas.
    dbf = encode_dbf([("LocationID", "N"), ("zone", "C")], [[7, "Zoë, East "], [12, "Plain"]])
    fields, rows = decode_dbf(dbf)
    assert [f[0] for f in fields] == ["LocationID", "zone"]
    assert rows == [[1, 7, "Zoë, East "], [2, 12, "Plain"]]


def test_deleted_dbf_records_keep_later_numbers():
    raw = bytearray(encode_dbf([("LocationID", "N")], [[5], [6], [7]]))
    header_len = int.from_bytes(raw[8:10], "little")
    record_len = int.from_bytes(raw[10:12], "little")
    raw[header_len + record_len] = ord("*")  # mark the second record deleted
    assert decode_dbf(bytes(raw))[1] == [[1, 5], [3, 7]]


def test_space_padded_dbf_text_is_trimmed():
    raw = bytearray(encode_dbf([("zone", "C")], [["Ab"]]))
    raw[raw.index(b"Ab") + 2] = ord(" ")
    assert decode_dbf(bytes(raw))[1] == [[1, "Ab"]]


def test_shapefile_sets_read_back_exactly(spark, odd, scratch):
    shapes = read_table(spark, odd, "zone_shapes")
    sets = write_shapefiles(shapes.repartition(3), f"file:{scratch}/sets/sub", 50)
    assert sets == sum(name.endswith(".shp") for name in os.listdir(f"{scratch}/sets/sub")) >= 6
    write_shapefiles(shapes.repartition(3), f"{scratch}/sets/sub", 50)
    back = read_shapefiles(spark, f"{scratch}/sets")
    assert back.schema == SHAPE_SCHEMA
    assert back.exceptAll(shapes).count() == 0 and shapes.exceptAll(back).count() == 0


def test_flows_use_combined_boxes(spark, holed):
    trips = spark.createDataFrame([(1, 2), (1, 2), (2, 9), (None, 1)], "PULocationID int, DOLocationID int")
    got = {(r.src, r.dest): r for r in maps.zone_flows(trips, holed.union(holed)).collect()}
    assert got[(1, 2)].cnt == 2 and got[(1, 2)].src_x == 5.0 and got[(1, 2)].dest_x == 26.5
    assert got[(2, 9)].dest_x is None and got[(None, 1)].src_x is None
    assert math.isclose(got[(None, 1)].dest_y, 5.0)


def test_unpaired_records_are_kept_with_nulls(spark, scratch):
    # Made-up file set whose attribute table has one row more than the shape file.
    import os
    os.makedirs(f"{scratch}/u")
    shp, _ = encode_polygons([{"bbox": (0.0, 0.0, 1.0, 1.0), "parts": [0], "points": _square(0, 0, 1)}])
    dbf = encode_dbf([("LocationID", "N"), ("zone", "C"), ("borough", "C")], [[1, "A", "B"], [2, "C", "D"]])
    for ext, data in ((".shp", shp), (".dbf", dbf)):
        with open(f"{scratch}/u/set{ext}", "wb") as fh:
            fh.write(data)
    rows = sorted(read_shapefiles(spark, f"{scratch}/u").collect(), key=lambda r: r.LocationID)
    assert [(r.LocationID, r.bbox is None) for r in rows] == [(1, False), (2, True)]


def test_polygon_z_records_read_their_xy():
    import struct
    shp, _ = encode_polygons([{"bbox": (0.0, 0.0, 1.0, 1.0), "parts": [0], "points": _square(0, 0, 1)}])
    raw = bytearray(shp)
    struct.pack_into("<i", raw, 108, 15)  # the record's shape type becomes PolygonZ
    rec = decode_polygons(bytes(raw))
    assert list(zip(rec["xs"][0], rec["ys"][0])) == _square(0, 0, 1)


def test_wkt_with_many_polygons_is_checked(spark):
    # Made-up shapes: one square over and over, once complete and once with a broken last ring.
    square = "((0 0, 1 0, 1 1, 0 0), (0 0, 1 1, 1 0, 0 0))"
    whole = "MULTIPOLYGON (" + ", ".join([square] * 10_000) + ")"
    texts = [whole, whole[:-3], "MULTIPOLYGON (#)", "MULTIPOLYGON (((0 0)), ())", "MULTIPOLYGON EMPTY"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(wkt_is_multipolygon(F.col("t"))).collect()]
    assert got == [True, False, False, False, True]
