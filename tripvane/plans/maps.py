"""Map tables of the zones: centres, extent, rings, areas, labels, heat and flows.

Zone shapes are a small dimension (one row per polygon record); trip-derived
inputs are aggregated to one row per location or location pair before they
meet the shapes, so every join here is between small, bounded frames.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.geometry import (
    SQFT_PER_SQMI, bbox_centre_x, bbox_centre_y, shape_area, shape_perimeter, split_rings,
    wkt_is_multipolygon, wkt_ring_points, wkt_ring_texts,
)
from tripvane.operators.lineage import materialize
from tripvane.plans.common import MERGED_ROWS_SQL, VALID_TRIPS_SQL, merged, shapes, valid, zones
from tripvane.plans.reports import location_activity

log = logging.getLogger(__name__)

EXTENT_MARGIN = 0.01
HEAT_BREAKS = 8


def zone_centres(shape_rows: DataFrame) -> DataFrame:
    """Bounding-box centre of each shape row (repeated ids kept)."""
    return shape_rows.select("LocationID", bbox_centre_x().alias("x"), bbox_centre_y().alias("y"))


def zone_catalogue(shape_rows: DataFrame) -> DataFrame:
    """Zone attributes with centres joined on id (repeated ids multiply, as a join does)."""
    left = shape_rows.select("LocationID", "zone", "borough")
    return left.join(zone_centres(shape_rows), "LocationID", "left").select(
        "LocationID", "zone", "borough", "x", "y")


def zone_extent(shape_rows: DataFrame, margin: float = EXTENT_MARGIN) -> DataFrame:
    """Bounding box of all shapes padded by ``margin`` in the coordinates' units."""
    return shape_rows.agg(
        (F.min("bbox.xmin") - margin).alias("xmin"), (F.max("bbox.xmax") + margin).alias("xmax"),
        (F.min("bbox.ymin") - margin).alias("ymin"), (F.max("bbox.ymax") + margin).alias("ymax"))


def _present_counts(activity: DataFrame, count_col: str) -> DataFrame:
    return activity.where(F.col(count_col).isNotNull()).select("LocationID", F.col(count_col).alias("count"))


def _count_bounds(counts: DataFrame) -> DataFrame:
    return counts.agg(F.min("count").alias("lo"), F.max("count").alias("hi"))


def zone_heat(shape_rows: DataFrame, activity: DataFrame, count_col: str) -> DataFrame:
    """Per shape row: its location count and the count scaled between the smallest
    and largest present counts (absent counts scale as 0, without clipping).

    The counts (one row per location) are computed once; their two bounds come
    back as constants for the scaling.
    """
    counts = materialize(_present_counts(activity, count_col))
    lo, hi = _count_bounds(counts).first()
    per_shape = shape_rows.select("LocationID").join(
        counts.where(F.col("LocationID").isNotNull()), "LocationID", "left")
    if lo is None:
        scaled = F.lit(None).cast("double")
    elif hi == lo:
        scaled = F.lit(0.0)
    else:
        scaled = (F.coalesce(F.col("count"), F.lit(0)) - F.lit(lo)) / (F.lit(hi) - F.lit(lo))
    return per_shape.select("LocationID", "count", scaled.alias("heat"))


def heat_breaks(activity: DataFrame, count_col: str = "PUcount", breaks: int = HEAT_BREAKS) -> DataFrame:
    """Evenly spaced legend breaks from the smallest to the largest present count."""
    bounds = _count_bounds(_present_counts(activity, count_col)).where(F.col("lo").isNotNull())
    steps = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(breaks - 1))).alias("break_no"))
    value = F.col("lo") + F.col("break_no") * (F.col("hi") - F.col("lo")) / F.lit(float(breaks - 1))
    return steps.select(F.col("break_no").cast("int"), value.alias("value")).withColumn(
        "label", F.col("value").cast("long").cast("string"))


def zone_rings(shape_rows: DataFrame) -> DataFrame:
    """One row per ring of each shape, in ring order."""
    return shape_rows.select("LocationID", "zone", F.posexplode(split_rings(F.col("parts"), F.col("points")))
                             .alias("ring_no", "points")).withColumn("ring_no", F.col("ring_no").cast("int"))


def zone_labels(shape_rows: DataFrame, chosen: list[int] | None = None) -> DataFrame:
    """Labels at shape centres: the bare id, or ``[id] zone`` for the chosen ids only."""
    centred = shape_rows.select("LocationID", "zone", bbox_centre_x().alias("x"), bbox_centre_y().alias("y"))
    if not chosen:
        return centred.select("LocationID", "x", "y", F.col("LocationID").cast("string").alias("label"))
    picked = centred.where(F.col("LocationID").isin([int(c) for c in chosen]))
    return picked.select("LocationID", "x", "y",
                         F.concat(F.lit("["), F.col("LocationID").cast("string"), F.lit("] "), F.col("zone"))
                         .alias("label"))


def combined_centres(shape_rows: DataFrame) -> DataFrame:
    """Centre of the combined bounding box of all shape rows of each id."""
    boxes = shape_rows.groupBy("LocationID").agg(
        F.min("bbox.xmin").alias("xmin"), F.min("bbox.ymin").alias("ymin"),
        F.max("bbox.xmax").alias("xmax"), F.max("bbox.ymax").alias("ymax"))
    return boxes.select("LocationID", ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"),
                        ((F.col("ymin") + F.col("ymax")) / 2).alias("cy"))


def zone_flows(rows: DataFrame, shape_rows: DataFrame) -> DataFrame:
    """Trips per (pickup, drop-off) pair with the combined-box centres of both ends."""
    pairs = rows.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dest")).agg(
        F.count(F.lit(1)).alias("cnt"))
    centres = combined_centres(shape_rows)
    src = centres.select(F.col("LocationID").alias("s_id"), F.col("cx").alias("src_x"), F.col("cy").alias("src_y"))
    dst = centres.select(F.col("LocationID").alias("d_id"), F.col("cx").alias("dest_x"), F.col("cy").alias("dest_y"))
    return (pairs.join(src, pairs["src"] == src["s_id"], "left")
            .join(dst, pairs["dest"] == dst["d_id"], "left")
            .select("src", "dest", "cnt", "src_x", "src_y", "dest_x", "dest_y"))


def zone_area_sqft(shape_rows: DataFrame) -> DataFrame:
    """Area (holes subtracted) and perimeter of each shape row, in the source's feet."""
    return shape_rows.select("LocationID", "zone", shape_area(F.col("parts"), F.col("points")).alias("area_sqft"),
                             shape_perimeter(F.col("parts"), F.col("points")).alias("perimeter_ft"))


def zone_pickup_density(valid_trips: DataFrame, shape_rows: DataFrame) -> DataFrame:
    """Valid pickups per square mile of each zone id that has shapes."""
    area = zone_area_sqft(shape_rows).groupBy("LocationID").agg(
        (F.sum("area_sqft") / F.lit(SQFT_PER_SQMI)).alias("area_sqmi"))
    pickups = (valid_trips.where(F.col("PULocationID").isNotNull())
               .groupBy(F.col("PULocationID").alias("LocationID")).agg(F.count(F.lit(1)).alias("trips")))
    joined = area.join(pickups, "LocationID", "left").withColumn(
        "trips", F.coalesce("trips", F.lit(0)).cast("long"))
    return joined.select("LocationID", "trips", "area_sqmi",
                         F.try_divide(F.col("trips").cast("double"), F.col("area_sqmi")).alias("trips_per_sqmi"))


def parse_zone_geometry(zone_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rings of the lookup's WKT MULTIPOLYGON text, and the rows whose text does not parse.

    Every ring (outer and inner alike) becomes one row in text order with its
    points as doubles. Rows failing the shape or number check give no rings
    and are returned separately for reporting.
    """
    checked = zone_lookup.withColumn("__ok", wkt_is_multipolygon(F.col("the_geom")))
    rings = (checked.where("__ok")
             .select("OBJECTID", "LocationID", F.posexplode(wkt_ring_texts(F.col("the_geom"))).alias("ring_no", "txt"))
             .select("OBJECTID", "LocationID", F.col("ring_no").cast("int"),
                     wkt_ring_points(F.col("txt")).alias("points")))
    rejects = checked.where(~F.col("__ok")).drop("__ok")
    return rings, rejects


def zone_centres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding-box centre of each shape row (repeated ids kept); reads the tables of ``data_dir``."""
    return zone_centres(shapes(spark, data_dir))


def zone_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone attributes with centres joined on id (repeated ids multiply, as a join does);
    reads the tables of ``data_dir``.
    """
    return zone_catalogue(shapes(spark, data_dir))


def zone_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of all shapes padded by ``margin`` in the coordinates' units;
    reads the tables of ``data_dir``.
    """
    return zone_extent(shapes(spark, data_dir))


def pickup_heat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shape row: its pickup count scaled between the smallest and largest location counts."""
    return zone_heat(shapes(spark, data_dir), location_activity(merged(spark, data_dir)), "PUcount")


def dropoff_heat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shape row: its drop-off count scaled between the smallest and largest location counts."""
    return zone_heat(shapes(spark, data_dir), location_activity(merged(spark, data_dir)), "DOcount")


def heat_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly spaced legend breaks from the smallest to the largest present count;
    reads the tables of ``data_dir``.
    """
    return heat_breaks(location_activity(merged(spark, data_dir)), "PUcount")


def zone_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ring of each shape, in ring order; reads the tables of ``data_dir``."""
    return zone_rings(shapes(spark, data_dir))


def zone_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels at shape centres: the bare id, or ``[id] zone`` for the chosen ids only;
    reads the tables of ``data_dir``.
    """
    return zone_labels(shapes(spark, data_dir))


def zone_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (pickup, drop-off) pair with the combined-box centres of both ends;
    reads the tables of ``data_dir``.
    """
    return zone_flows(merged(spark, data_dir), shapes(spark, data_dir))


def zone_area_sqft_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area (holes subtracted) and perimeter of each shape row, in the source's feet;
    reads the tables of ``data_dir``.
    """
    return zone_area_sqft(shapes(spark, data_dir))


def zone_pickup_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per square mile of each zone id that has shapes; reads the tables of ``data_dir``."""
    return zone_pickup_density(valid(spark, data_dir), shapes(spark, data_dir))


def zone_geometry_from_wkt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings parsed from the lookup's WKT; rows that do not parse are logged."""
    rings, rejects = parse_zone_geometry(zones(spark, data_dir))
    report_unparsed(rejects)
    return rings


def report_unparsed(rejects: DataFrame, shown: int = 20) -> int:
    """Log how many lookup rows have geometry text that does not parse, with a few ids."""
    bad = rejects.count()
    if bad:
        sample = [(r.OBJECTID, r.LocationID) for r in rejects.select("OBJECTID", "LocationID").limit(shown).collect()]
        log.warning("zone geometry text does not parse for %d rows, e.g. %s", bad, sample)
    return bad


# DuckDB statements of the same tables over the raw tables.
_CENTRES = "(bbox.xmin + bbox.xmax) / 2 AS x, (bbox.ymin + bbox.ymax) / 2 AS y"

ZONE_CENTRES_SQL = "SELECT LocationID, " + _CENTRES + " FROM zone_shapes"

ZONE_CATALOGUE_SQL = """
SELECT a.LocationID, a.zone, a.borough, c.x, c.y
FROM zone_shapes a LEFT JOIN (SELECT LocationID, """ + _CENTRES + """ FROM zone_shapes) c ON a.LocationID = c.LocationID"""

ZONE_EXTENT_SQL = """
SELECT min(bbox.xmin) - 0.01 AS xmin, max(bbox.xmax) + 0.01 AS xmax,
       min(bbox.ymin) - 0.01 AS ymin, max(bbox.ymax) + 0.01 AS ymax FROM zone_shapes"""

_ACTIVITY = "WITH " + MERGED_ROWS_SQL + """,
pu AS (SELECT PULocationID AS id, count(*) AS PUcount FROM merged GROUP BY 1),
dn AS (SELECT DOLocationID AS id, count(*) AS DOcount FROM merged GROUP BY 1),
la AS (SELECT coalesce(pu.id, dn.id) AS LocationID, PUcount, DOcount FROM pu FULL OUTER JOIN dn ON pu.id = dn.id)"""


def _heat_sql(col: str) -> str:
    return _ACTIVITY + f""",
c AS (SELECT LocationID, {col} AS n FROM la WHERE {col} IS NOT NULL),
b AS (SELECT min(n) AS lo, max(n) AS hi FROM c)
SELECT s.LocationID, CAST(c.n AS BIGINT) AS count,
       CASE WHEN hi = lo THEN 0.0 ELSE (coalesce(c.n, 0) - lo) / (hi - lo) END AS heat
FROM zone_shapes s LEFT JOIN c ON s.LocationID = c.LocationID CROSS JOIN b"""


PICKUP_HEAT_SQL = _heat_sql("PUcount")
DROPOFF_HEAT_SQL = _heat_sql("DOcount")

HEAT_BREAKS_SQL = _ACTIVITY + """,
b AS (SELECT min(PUcount) AS lo, max(PUcount) AS hi FROM la WHERE PUcount IS NOT NULL)
SELECT CAST(i AS INTEGER) AS break_no, lo + i * (hi - lo) / 7.0 AS value,
       CAST(CAST(trunc(lo + i * (hi - lo) / 7.0) AS BIGINT) AS VARCHAR) AS label
FROM b JOIN (SELECT range AS i FROM range(0, 8)) r ON TRUE WHERE lo IS NOT NULL"""

ZONE_RINGS_SQL = """
WITH r AS (SELECT LocationID, zone, points, parts, generate_subscripts(parts, 1) AS k FROM zone_shapes)
SELECT LocationID, zone, CAST(k - 1 AS INTEGER) AS ring_no,
       points[parts[k] + 1 : coalesce(parts[k + 1], len(points))] AS points
FROM r"""

ZONE_LABELS_SQL = "SELECT LocationID, " + _CENTRES + ", CAST(LocationID AS VARCHAR) AS label FROM zone_shapes"

ZONE_FLOWS_SQL = "WITH " + MERGED_ROWS_SQL + """,
p AS (SELECT PULocationID AS src, DOLocationID AS dest, CAST(count(*) AS BIGINT) AS cnt FROM merged GROUP BY 1, 2),
c AS (SELECT LocationID, (min(bbox.xmin) + max(bbox.xmax)) / 2 AS cx, (min(bbox.ymin) + max(bbox.ymax)) / 2 AS cy
      FROM zone_shapes GROUP BY 1)
SELECT src, dest, cnt, s.cx AS src_x, s.cy AS src_y, d.cx AS dest_x, d.cy AS dest_y
FROM p LEFT JOIN c s ON p.src = s.LocationID LEFT JOIN c d ON p.dest = d.LocationID"""

_RING_TERMS = """
WITH r AS (SELECT row_number() OVER () AS sid, LocationID, zone, points, parts FROM zone_shapes),
rk AS (SELECT sid, LocationID, zone, generate_subscripts(parts, 1) AS k, points, parts FROM r),
rg AS (SELECT sid, LocationID, zone, points[parts[k] + 1 : coalesce(parts[k + 1], len(points))] AS ring FROM rk),
t AS (SELECT sid, LocationID, zone, ring, generate_subscripts(ring, 1) AS i FROM rg),
e AS (SELECT sid, LocationID, zone,
             CASE WHEN i < len(ring) THEN ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y ELSE 0 END AS cross_term,
             CASE WHEN i < len(ring) THEN sqrt(pow(ring[i + 1].x - ring[i].x, 2) + pow(ring[i + 1].y - ring[i].y, 2))
                  ELSE 0 END AS seg
      FROM t),
a AS (SELECT sid, any_value(LocationID) AS LocationID, any_value(zone) AS zone,
             -sum(cross_term) / 2 AS area_sqft, sum(seg) AS perimeter_ft FROM e GROUP BY sid)"""

ZONE_AREA_SQFT_SQL = _RING_TERMS + "\nSELECT LocationID, zone, area_sqft, perimeter_ft FROM a"

ZONE_PICKUP_DENSITY_SQL = _RING_TERMS + ",\n" + VALID_TRIPS_SQL + """,
z AS (SELECT LocationID, sum(area_sqft) / (5280.0 * 5280.0) AS area_sqmi FROM a GROUP BY 1),
p AS (SELECT PULocationID AS LocationID, count(*) AS trips FROM valid WHERE PULocationID IS NOT NULL GROUP BY 1)
SELECT z.LocationID, CAST(coalesce(p.trips, 0) AS BIGINT) AS trips, area_sqmi,
       coalesce(p.trips, 0) / area_sqmi AS trips_per_sqmi
FROM z LEFT JOIN p ON z.LocationID = p.LocationID"""

ZONE_GEOMETRY_FROM_WKT_SQL = """
WITH t AS (SELECT OBJECTID, LocationID, regexp_extract_all(the_geom, '\\(([^()]*)\\)', 1) AS rings FROM taxi_zones),
r AS (SELECT OBJECTID, LocationID, generate_subscripts(rings, 1) AS k, rings FROM t)
SELECT OBJECTID, LocationID, CAST(k - 1 AS INTEGER) AS ring_no,
       list_transform(string_split_regex(trim(rings[k]), '\\s*,\\s*'),
                      lambda p: {'x': CAST(string_split_regex(trim(p), '\\s+')[1] AS DOUBLE),
                                 'y': CAST(string_split_regex(trim(p), '\\s+')[2] AS DOUBLE)}) AS points
FROM r"""
