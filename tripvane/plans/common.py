"""Loading the trip, legacy trip, zone and shape tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripvane.operators.cleaning import valid_trips
from tripvane.operators.enrich import merged_rows
from tripvane.sources.files import read_table

TRIPS = "fhvhv_trips"
LEGACY_TRIPS = "fhv_trips"
ZONES = "taxi_zones"
SHAPES = "zone_shapes"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw high-volume trips."""
    return read_table(spark, data_dir, TRIPS)


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw legacy for-hire trips."""
    return read_table(spark, data_dir, LEGACY_TRIPS)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup."""
    return read_table(spark, data_dir, ZONES)


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded zone polygon records."""
    return read_table(spark, data_dir, SHAPES)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid high-volume trips, repeats kept, no zone lookup."""
    return valid_trips(trips(spark, data_dir))


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged trips built lazily from the raw tables: the input of the reports."""
    return merged_rows(trips(spark, data_dir), zones(spark, data_dir))


# DuckDB SQL for the same inputs, used by tests as an independent statement
# of the valid and merged rows.
VALID_TRIPS_SQL = """valid AS (
  SELECT * FROM fhvhv_trips
  WHERE trip_time > 0 AND base_passenger_fare > 0 AND trip_miles > 0
)"""

MERGED_ROWS_SQL = VALID_TRIPS_SQL + """,
merged AS (
  SELECT v.* FROM valid v
  LEFT JOIN taxi_zones pz ON v.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON v.DOLocationID = dz.LocationID
)"""
