"""Data-quality checks on raw trips and the zone lookup.

These find rows to review before reporting: implausible speeds, clock
durations that disagree with the filed trip time, records outside the
reporting period, ids with no zone, repeated zone ids, zones without trips,
and exact repeated records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripvane.functions.trips import clock_seconds_between, month_start, ntz_literal
from tripvane.operators.cleaning import distinct_rows
from tripvane.plans.common import LEGACY_TRIPS, TRIPS, VALID_TRIPS_SQL, legacy_trips, trips, valid, zones
from tripvane.sources.schemas import column_name

MAX_PLAUSIBLE_MPH = 80.0
MAX_CLOCK_GAP_SECONDS = 300
# Expected reporting period of the trip tables: start inclusive, end exclusive.
SPAN_START = dt.datetime(2023, 1, 1)
SPAN_END = dt.datetime(2023, 4, 1)


def speed_outliers(valid_trips: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Valid trips whose average speed is above ``max_mph`` or not a number."""
    speed = F.col("trip_miles") / (F.col("trip_time") / F.lit(3600.0))
    return (valid_trips.withColumn("speed_mph", speed)
            .where((F.col("speed_mph") > max_mph) | F.isnan("speed_mph")))


def duration_mismatch(valid_trips: DataFrame, max_gap: int = MAX_CLOCK_GAP_SECONDS) -> DataFrame:
    """Valid trips whose whole-second clock duration differs from trip_time by over ``max_gap``."""
    gap = (clock_seconds_between("pickup_datetime", "dropoff_datetime") - F.col("trip_time")).cast("long")
    return valid_trips.withColumn("gap_seconds", gap).where(F.abs("gap_seconds") > max_gap)


def out_of_span_trips(raw_trips: DataFrame, start: dt.datetime = SPAN_START,
                      end: dt.datetime = SPAN_END) -> DataFrame:
    """Per pickup month: records picked up outside [start, end), earliest and latest pickup."""
    outside = raw_trips.where((F.col("pickup_datetime") < ntz_literal(start))
                              | (F.col("pickup_datetime") >= ntz_literal(end)))
    return outside.groupBy(month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_datetime").alias("earliest"),
        F.max("pickup_datetime").alias("latest"))


def unknown_zone_trips(raw_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips per role and location id where the id is NULL or has no zone row.

    Trips are first counted per (role, id) with map-side partial counts; the
    anti-join then runs on that small result against the distinct zone ids.
    """
    roles = raw_trips.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("LocationID")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("LocationID")),
    )).alias("e")).select("e.role", "e.LocationID")
    counts = roles.groupBy("role", "LocationID").agg(F.count(F.lit(1)).alias("trips"))
    known = zone_lookup.select(F.col(column_name(zone_lookup, "LocationID")).alias("LocationID")).distinct()
    return counts.join(known, "LocationID", "left_anti").select("role", "LocationID", "trips")


def duplicate_zone_ids(zone_lookup: DataFrame) -> DataFrame:
    """Zone ids on two or more lookup rows, with their zone names in code-point order."""
    return (zone_lookup.groupBy("LocationID")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("zone")).alias("zones"))
            .where(F.col("rows") >= 2))


def idle_zones(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Lookup zone ids that no valid trip starts or ends in, with their smallest zone name."""
    used = (valid_trips.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("LocationID"))
            .where(F.col("LocationID").isNotNull()).distinct())
    ids = zone_lookup.groupBy("LocationID").agg(F.min("zone").alias("zone"))
    return ids.join(used, "LocationID", "left_anti")


def speed_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips whose average speed is above ``max_mph`` or not a number;
    reads the tables of ``data_dir``.
    """
    return speed_outliers(valid(spark, data_dir))


def duration_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips whose whole-second clock duration differs from trip_time by over ``max_gap``;
    reads the tables of ``data_dir``.
    """
    return duration_mismatch(valid(spark, data_dir))


def out_of_span_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: records picked up outside [start, end), earliest and latest pickup;
    reads the tables of ``data_dir``.
    """
    return out_of_span_trips(trips(spark, data_dir))


def unknown_zone_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per role and location id where the id is NULL or has no zone row;
    reads the tables of ``data_dir``.
    """
    return unknown_zone_trips(trips(spark, data_dir), zones(spark, data_dir))


def duplicate_zone_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids on two or more lookup rows, with their zone names in code-point order;
    reads the tables of ``data_dir``.
    """
    return duplicate_zone_ids(zones(spark, data_dir))


def idle_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup zone ids that no valid trip starts or ends in, with their smallest zone name;
    reads the tables of ``data_dir``.
    """
    return idle_zones(valid(spark, data_dir), zones(spark, data_dir))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, different values, rows with the most frequent value, and the range of numbers.

    All NaNs are one value, and so are both zeros; NaN is left out of the
    range. The table is scanned once: its values are counted per column before
    the shuffle, so only different values travel, and a frequent value makes no
    large group.
    """
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    fractions = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    # Adding zero turns -0.0 into 0.0.
    value = {c: F.col(f"`{c}`") + F.lit(0.0) if c in fractions else F.col(f"`{c}`") for c in df.columns}
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), value[c].cast("string").alias("value")) for i, c in enumerate(df.columns)])))
    counts = cells.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("place").isin([df.columns.index(c) for c in numbers]) & (F.col("value") != "NaN"),
                    F.col("value").try_cast("double"))
    found = F.col("value").isNotNull()
    profile = counts.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(found, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.max(F.when(found, F.col("n"))).alias("top_count"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"))
    # Columns of an empty table have a row too.
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, df.columns))).alias("place", "column_name"))
    return names.join(profile, "place", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "nulls", "distinct_values", "top_count")],
        "min_value", "max_value")


def trip_file_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, constant columns and value ranges of the high-volume and legacy trip files."""
    return (column_profile(trips(spark, data_dir), TRIPS)
            .union(column_profile(legacy_trips(spark, data_dir), LEGACY_TRIPS)))


def trip_deduplication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw trip record once."""
    return distinct_rows(trips(spark, data_dir))


# DuckDB statements of the same checks over the raw tables.
SPEED_OUTLIERS_SQL = "WITH " + VALID_TRIPS_SQL + """,
s AS (SELECT *, trip_miles / (trip_time / 3600.0) AS speed_mph FROM valid)
SELECT * FROM s WHERE speed_mph > 80 OR isnan(speed_mph)"""

DURATION_MISMATCH_SQL = "WITH " + VALID_TRIPS_SQL + """,
g AS (SELECT *, CAST(date_diff('second', pickup_datetime, dropoff_datetime) - trip_time AS BIGINT) AS gap_seconds
      FROM valid)
SELECT * FROM g WHERE abs(gap_seconds) > 300"""

OUT_OF_SPAN_TRIPS_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips,
       min(pickup_datetime) AS earliest, max(pickup_datetime) AS latest
FROM fhvhv_trips
WHERE pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' OR pickup_datetime >= TIMESTAMP '2023-04-01 00:00:00'
GROUP BY 1"""

UNKNOWN_ZONE_TRIPS_SQL = """
WITH r AS (SELECT 'pickup' AS role, PULocationID AS LocationID FROM fhvhv_trips
           UNION ALL SELECT 'dropoff', DOLocationID FROM fhvhv_trips)
SELECT role, LocationID, CAST(count(*) AS BIGINT) AS trips FROM r
WHERE LocationID IS NULL OR LocationID NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2"""

DUPLICATE_ZONE_IDS_SQL = """
SELECT LocationID, CAST(count(*) AS BIGINT) AS rows, list_sort(list(zone)) AS zones
FROM taxi_zones GROUP BY 1 HAVING count(*) >= 2"""

IDLE_ZONES_SQL = "WITH " + VALID_TRIPS_SQL + """,
used AS (SELECT PULocationID AS id FROM valid WHERE PULocationID IS NOT NULL
         UNION SELECT DOLocationID FROM valid WHERE DOLocationID IS NOT NULL)
SELECT LocationID, min(zone) AS zone FROM taxi_zones
WHERE LocationID NOT IN (SELECT id FROM used) GROUP BY 1"""

TRIP_DEDUPLICATION_SQL = "SELECT DISTINCT * FROM fhvhv_trips"
