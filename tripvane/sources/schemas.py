"""Declared schemas of the trip, legacy trip, zone and shape tables.

Readers pass these schemas instead of inferring them, so a CSV hop keeps the
source types and no extra pass over the data is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

# High-volume for-hire trip records, in file order.
TRIP_SCHEMA = T.StructType([
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", NTZ),
    T.StructField("on_scene_datetime", NTZ),
    T.StructField("pickup_datetime", NTZ),
    T.StructField("dropoff_datetime", NTZ),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
])

# Columns the cleaning and reporting jobs rely on; others pass through.
REQUIRED_TRIP_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_miles", "trip_time", "base_passenger_fare",
    "shared_request_flag", "shared_match_flag",
]

# Zone lookup as exported to CSV.
LEGACY_TRIP_SCHEMA = T.StructType([
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropOff_datetime", T.TimestampNTZType()),
    T.StructField("PUlocationID", T.IntegerType()),
    T.StructField("DOlocationID", T.IntegerType()),
    T.StructField("SR_Flag", T.IntegerType()),
    T.StructField("Affiliated_base_number", T.StringType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("OBJECTID", T.IntegerType()),
    T.StructField("Shape_Leng", T.DoubleType()),
    T.StructField("the_geom", T.StringType()),
    T.StructField("Shape_Area", T.DoubleType()),
    T.StructField("zone", T.StringType()),
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("borough", T.StringType()),
])

# Attributes the enrichment copies per role, with their output suffix.
ZONE_ROLE_COLUMNS = [
    ("Shape_Leng", "ShapeLength"),
    ("Shape_Area", "ShapeArea"),
    ("zone", "zone"),
    ("borough", "borough"),
]

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
BBOX = T.StructType([
    T.StructField("xmin", T.DoubleType()), T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()), T.StructField("ymax", T.DoubleType()),
])

# Decoded polygon records: attributes, bounding box, ring offsets and points.
SHAPE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("zone", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("bbox", BBOX),
    T.StructField("parts", T.ArrayType(T.IntegerType())),
    T.StructField("points", T.ArrayType(POINT)),
])


def with_duration_schema(schema: T.StructType) -> T.StructType:
    """``schema`` plus the double ``duration`` column added by cleaning."""
    return T.StructType(list(schema.fields) + [T.StructField("duration", T.DoubleType())])


def column_name(df: DataFrame, name: str) -> str:
    """The actual name of column ``name`` in ``df``, matched regardless of case."""
    lowered = name.lower()
    for actual in df.columns:
        if actual.lower() == lowered:
            return actual
    raise KeyError(f"column {name!r} not found among {df.columns}")


class SchemaMismatch(ValueError):
    """A required column is missing or has another type."""


def check_columns(df: DataFrame, required: list[str], schema: T.StructType) -> None:
    """Fail when a required column is missing or typed differently from ``schema``.

    Names match regardless of case, as Spark resolves them by default.
    """
    expected = {f.name.lower(): f.dataType for f in schema.fields}
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for name in required:
        key = name.lower()
        if key not in actual:
            problems.append(f"missing column {name}")
        elif actual[key] != expected[key]:
            problems.append(
                f"column {name} is {actual[key].simpleString()}, "
                f"expected {expected[key].simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
