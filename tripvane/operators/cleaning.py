"""Trip and zone cleaning, and exact de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripvane.functions.trips import duration_minutes, is_valid_trip
from tripvane.sources.schemas import column_name


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips whose trip time, base fare and miles are all above zero.

    No upper bound and no de-duplication; the filter reaches the Parquet scan.
    """
    return trips.where(is_valid_trip(
        column_name(trips, "trip_time"), column_name(trips, "base_passenger_fare"),
        column_name(trips, "trip_miles")))


def with_duration(df: DataFrame, pickup: str = "pickup_datetime",
                  dropoff: str = "dropoff_datetime") -> DataFrame:
    """Append ``duration``: wall-clock minutes from pickup to drop-off, two decimals."""
    return df.withColumn("duration", duration_minutes(column_name(df, pickup),
                                                      column_name(df, dropoff)))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Valid trips with their duration; every source column passes through unchanged."""
    return trips.transform(valid_trips).transform(with_duration)


def clean_zones(zones: DataFrame) -> DataFrame:
    """Zone lookup without the geometry text and export row number; every row kept."""
    drop = [c for c in zones.columns if c.lower() in ("the_geom", "objectid")]
    return zones.drop(*drop)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN.

    Spark de-duplicates with a hash aggregate whose map side drops local
    repeats before the shuffle, so exact copies never travel twice.
    """
    return df.dropDuplicates()
