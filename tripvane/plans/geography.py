"""Where zones and points lie: coordinates for web maps, zones of points, and neighbours.

Borders are cut into their straight pieces and filed under the squares of a
grid, so that points and borders meet only what is near them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvane.functions.geometry import ring_signed_area, split_rings
from tripvane.functions.projection import STATE_PLANE, LambertConic
from tripvane.operators.lineage import materialize, stored
from tripvane.plans.common import shapes, valid
from tripvane.plans.reports import location_activity
from tripvane.session import job_folder

# Side of a grid square when points are looked up, in the shapes' feet.
CELL_FT = 2000.0
# Borders this close touch; it covers the rounding of coordinates.
TOUCHING_FT = 1e-6


def shapes_lonlat(shape_rows: DataFrame, projection: LambertConic = STATE_PLANE) -> DataFrame:
    """``shape_rows`` with points and bounding box in degrees: ``x`` the longitude, ``y`` the latitude."""

    def located(point: Column) -> Column:
        longitude, latitude = projection.locate(point["x"], point["y"])
        return F.struct(longitude.alias("x"), latitude.alias("y"))

    rows = shape_rows.withColumn("points", F.transform("points", located))
    axes = {axis: F.transform("points", lambda point: point[axis]) for axis in "xy"}
    box = [edge(axes[axis]).alias(axis + name) for name, edge in (("min", F.array_min), ("max", F.array_max)) for axis in "xy"]
    return rows.withColumn("bbox", F.struct(*box)).select(*shape_rows.columns)


def ring_pieces(ring: Column) -> Column:
    """The straight pieces of a ring, as an array of ``x1, y1, x2, y2`` in drawing order."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), lambda a, b: F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))


def border_pieces(parts: Column, points: Column) -> Column:
    """The straight pieces of all rings of a shape."""
    return F.flatten(F.transform(split_rings(parts, points), ring_pieces))


def winding_number(pieces: Column, x: Column, y: Column) -> Column:
    """How often the border ``pieces`` to the right of a point wind around it, counter-clockwise positive."""

    def turn(piece: Column) -> Column:
        x1, y1, x2, y2 = (piece[name] for name in ("x1", "y1", "x2", "y2"))
        side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        return F.when((y1 <= y) & (y < y2) & (side > 0), 1).when((y2 <= y) & (y < y1) & (side < 0), -1).otherwise(0)

    return F.aggregate(pieces, F.lit(0), lambda total, piece: total + turn(piece))


def cell_of(value: Column, size: float) -> Column:
    """Number of the grid row or column that holds a coordinate."""
    return F.floor(value / size)


def zone_grid(shape_rows: DataFrame, size: float = CELL_FT) -> DataFrame:
    """The shapes in each grid square ``(column, row)``: ``here`` lists their ``LocationID`` and ``border``.

    ``border`` holds the pieces that decide whether a point of the square lies
    in the shape; it is empty where the shape covers the whole square.
    """
    pieces = shape_rows.select("LocationID", F.xxhash64("parts", "points").alias("shape"),
                               F.explode(border_pieces(F.col("parts"), F.col("points"))).alias("piece"))
    low, high = F.least("piece.y1", "piece.y2"), F.greatest("piece.y1", "piece.y2")
    strips = (pieces.select("LocationID", "shape", "piece", F.explode(F.sequence(cell_of(low, size), cell_of(high, size))).alias("row"))
              .groupBy("LocationID", "shape", "row")
              .agg(F.collect_list("piece").alias("strip"), F.min(F.least("piece.x1", "piece.x2")).alias("first"),
                   F.max(F.greatest("piece.x1", "piece.x2")).alias("last")))
    squares = strips.select("LocationID", "row", "strip",
                            F.explode(F.sequence(cell_of(F.col("first"), size), cell_of(F.col("last"), size))).alias("column"))
    left = F.col("column") * size
    squares = squares.withColumn("border", F.filter("strip", lambda piece: F.greatest(piece["x1"], piece["x2"]) >= left))
    crossed = F.exists("border", lambda piece: F.least(piece["x1"], piece["x2"]) <= left + size)
    covered = winding_number(F.col("border"), left + size / 2, (F.col("row") + 0.5) * size) != 0
    return (squares.where(crossed | covered)
            .select("column", "row", F.struct("LocationID", F.when(crossed, F.col("border")).otherwise(F.array()).alias("border")).alias("shape"))
            .groupBy("column", "row").agg(F.collect_list("shape").alias("here")))


def zones_of_points(points: DataFrame, shape_rows: DataFrame, size: float = CELL_FT) -> DataFrame:
    """``points`` with ``zones``: the ids, in ascending order, of all shapes that contain ``(x, y)``.

    A shape contains a point if its rings wind around it, so holes are
    outside; a point on a border may count either way. A point outside
    all shapes, or without coordinates, has an empty list.
    """
    # Written first, so that Spark knows its size and sends it to the points if it is small.
    grid = stored(zone_grid(shape_rows, size), "zone-grid").withColumnsRenamed({"column": "_column", "row": "_row"})
    inside = F.filter("here", lambda shape: (F.size(shape["border"]) == 0)
                      | (winding_number(shape["border"], F.col("x"), F.col("y")) != 0))
    zones = F.array_sort(F.array_distinct(F.transform(inside, lambda shape: shape["LocationID"])))
    column, row = (cell_of(F.nanvl(axis, F.lit(None)), size) for axis in (F.col("x"), F.col("y")))
    return (points.join(grid, (column == F.col("_column")) & (row == F.col("_row")), "left")
            .select(*[points[c] for c in points.columns], F.coalesce(zones, F.array().cast("array<int>")).alias("zones")))


def _gap(px: Column, py: Column, a: str) -> Column:
    """Distance of a point from the piece whose columns start with ``a``."""
    x1, y1, x2, y2 = (F.col(a + name) for name in ("x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    along = (px - x1) * dx + (py - y1) * dy
    return (F.when(along <= 0, F.hypot(px - x1, py - y1)).when(along >= dx * dx + dy * dy, F.hypot(px - x2, py - y2))
            .otherwise(F.abs((px - x1) * dy - (py - y1) * dx) / F.hypot(dx, dy)))


def piece_distance(a: str, b: str) -> Column:
    """Shortest distance between two straight pieces given by column prefix; 0 where they touch or cross."""

    def sides(one: str, other: str) -> Column:
        """Whether the ends of ``other`` lie on different sides of ``one``."""
        x1, y1, x2, y2 = (F.col(one + name) for name in ("x1", "y1", "x2", "y2"))
        first, second = ((x2 - x1) * (F.col(other + y) - y1) - (F.col(other + x) - x1) * (y2 - y1) for x, y in (("x1", "y1"), ("x2", "y2")))
        return F.signum(first) * F.signum(second) < 0

    ends = F.least(*[_gap(F.col(p + x), F.col(p + y), q) for p, q in ((a, b), (b, a)) for x, y in (("x1", "y1"), ("x2", "y2"))])
    return F.when((sides(a, b) & sides(b, a)) | (ends < TOUCHING_FT), 0.0).otherwise(ends)


def close_zones(some: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Ids of ``some`` and ``others`` whose borders are at most ``radius`` apart, with their distance."""

    def filed(pieces: DataFrame, prefix: str, reach: float) -> DataFrame:
        spans = [F.sequence(cell_of(F.least(one, two) - reach, radius), cell_of(F.greatest(one, two) + reach, radius))
                 for one, two in (("x1", "x2"), ("y1", "y2"))]
        return (pieces.select("*", F.explode(spans[0]).alias("column")).select("*", F.explode(spans[1]).alias("row"))
                .select("column", "row", *[F.col(c).alias(prefix + c) for c in pieces.columns]))

    # Few rows make much work here, so they are dealt to all cores instead of by their size.
    dealt = filed(some, "a_", radius).repartition(some.sparkSession.sparkContext.defaultParallelism, "column", "row")
    return (dealt.join(filed(others, "b_", 0.0), ["column", "row"])
            .where(F.col("a_LocationID") != F.col("b_LocationID"))
            .groupBy(F.col("a_LocationID").alias("LocationID"), F.col("b_LocationID").alias("neighbour_id"))
            .agg(F.min(piece_distance("a_", "b_")).alias("distance_ft"))
            .where(F.col("distance_ft") <= radius))


def nearest_zones(shape_rows: DataFrame, nearest: int = 5, first_radius: float = 1500.0) -> DataFrame:
    """Each zone id with the other ids whose borders are nearest, ties included.

    The border of an id is made of all rings of all its rows. Everything within
    ``first_radius`` is found first; ids that have fewer than ``nearest``
    neighbours there look further, three times as far each time.
    """
    pieces = materialize(shape_rows.select("LocationID", F.inline(border_pieces(F.col("parts"), F.col("points")))).distinct())
    bounds = pieces.agg(*[f(c) for f in (F.min, F.max) for c in ("x1", "y1")]).first()
    widest = math.hypot(bounds[2] - bounds[0], bounds[3] - bounds[1]) if bounds[0] is not None else 0.0
    found, searching, radius = [], pieces, first_radius
    while True:
        near = materialize(close_zones(searching, pieces, radius))
        done = near.groupBy("LocationID").count().where(F.col("count") >= nearest).select("LocationID")
        if radius > widest:
            found.append(near)
            break
        found.append(near.join(done, "LocationID", "left_semi"))
        searching = materialize(searching.join(done, "LocationID", "left_anti"))
        if searching.isEmpty():
            break
        radius *= 3
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    by_distance = Window.partitionBy("LocationID").orderBy("distance_ft")
    return pairs.withColumn("nearer", F.rank().over(by_distance)).where(F.col("nearer") <= nearest).drop("nearer")


def nested_polygons(rings: Column) -> Column:
    """Rings as polygons for web maps: each a list of rings, the outline first, then its holes.

    A clockwise ring outlines a polygon of its own. Any other ring is a hole in the first polygon
    that contains its first point, or else in the first one. All rings come out reversed, since web
    maps want outlines counter-clockwise.
    """
    outlines = F.filter(rings, lambda ring: ring_signed_area(ring) < 0)
    holes = F.filter(rings, lambda ring: ring_signed_area(ring) >= 0)

    def owner(hole: Column) -> Column:
        around = F.transform(outlines, lambda ring: winding_number(ring_pieces(ring), hole[0]["x"], hole[0]["y"]) != 0)
        return F.greatest(F.array_position(around, True) - 1, F.lit(0))

    return F.transform(outlines, lambda outline, i: F.concat(
        F.array(F.reverse(outline)), F.transform(F.filter(holes, lambda hole: owner(hole) == i), F.reverse)))


def zone_map(activity: DataFrame, shape_rows: DataFrame, projection: LambertConic = STATE_PLANE) -> DataFrame:
    """Each shape row with the ``pickups`` and ``dropoffs`` of its id and its ``polygons`` in degrees.

    ``activity`` holds ``PUcount`` and ``DOcount`` per ``LocationID``; an id without trips counts 0.
    """

    def located(ring: Column) -> Column:
        return F.transform(ring, lambda point: F.struct(*[c.alias(n) for c, n in zip(projection.locate(point["x"], point["y"]), "xy")]))

    # Rings are nested in the source's feet, where they were drawn, and moved to degrees after that.
    polygons = F.transform(nested_polygons(split_rings(F.col("parts"), F.col("points"))), lambda polygon: F.transform(polygon, located))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (("PUcount", "pickups"), ("DOcount", "dropoffs"))]
    return (shape_rows.join(activity.where(F.col("LocationID").isNotNull()), "LocationID", "left")
            .select("LocationID", "zone", "borough", *counts, polygons.alias("polygons")))


def write_geojson(rows: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` by one GeoJSON text file with a feature for each row.

    ``polygons`` becomes the geometry and the other columns its properties. A browser loads
    such a file whole, so it is put together in one task.
    """
    positions = F.transform("polygons", lambda polygon: F.transform(
        polygon, lambda ring: F.transform(ring, lambda point: F.array(point["x"], point["y"]))))
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), positions.alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*[c for c in rows.columns if c != "polygons"]).alias("properties"),
                       geometry.alias("geometry"))
    whole = F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), F.collect_list(feature).alias("features")),
                      {"ignoreNullFields": "false"})
    rows.agg(whole.alias("value")).write.mode("overwrite").text(path)


def zone_map_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone map with its pickup and drop-off counts, also written as GeoJSON for web maps."""
    rows = materialize(zone_map(location_activity(valid(spark, data_dir)), shapes(spark, data_dir)))
    write_geojson(rows, job_folder(spark, "zone_map_export", data_dir))
    return rows


def zone_shapes_lonlat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes in longitude and latitude, for web maps and joins with GPS data."""
    return shapes_lonlat(shapes(spark, data_dir))


def nearest_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other zones of each zone by the distance between their borders."""
    return nearest_zones(shapes(spark, data_dir))
