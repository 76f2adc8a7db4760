"""Zone enrichment: looking up pickup and drop-off zones for each trip.

The zone lookup is a small dimension. The joins carry no broadcast hint:
Spark broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, under
the runtime threshold once the real size is known; a larger lookup falls back
to a shuffle join, whose hot keys adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvane.operators.cleaning import clean_trips, clean_zones, with_duration
from tripvane.sources.schemas import ZONE_ROLE_COLUMNS, column_name


def zone_role_columns(zones: DataFrame, prefix: str, key_alias: str) -> DataFrame:
    """The lookup with its key renamed to ``key_alias`` and attributes prefixed.

    ``Shape_Leng`` and ``Shape_Area`` become ``<prefix>_ShapeLength`` and
    ``<prefix>_ShapeArea``; ``zone`` and ``borough`` become ``<prefix>_zone``
    and ``<prefix>_borough``. Any other column gets the prefix too.
    """
    renames = {src: f"{prefix}_{dst}" for src, dst in ZONE_ROLE_COLUMNS}
    cols = [F.col(column_name(zones, "LocationID")).alias(key_alias)]
    for name in zones.columns:
        if name.lower() == "locationid":
            continue
        cols.append(F.col(name).alias(renames.get(name, f"{prefix}_{name}")))
    return zones.select(*cols)


def lookup_zone(trips: DataFrame, zones: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left-join the zone attributes for location column ``key`` of each trip.

    A trip whose id is NULL or has no zone keeps one row with NULL zone
    columns; an id on several zone rows gives one row per zone row.
    """
    actual = column_name(trips, key)
    alias = f"__{prefix}_key"
    side = zone_role_columns(zones, prefix, alias)
    return (trips.join(side, trips[actual] == side[alias], "left").drop(alias))


class RepeatedZoneIds(ValueError):
    """The zone lookup holds an id on more than one row."""


def check_unique_zone_ids(zones: DataFrame, shown: int = 10) -> None:
    """Raise when a zone id occurs on several lookup rows (it would multiply trips).

    Runs one aggregation over the lookup and brings back at most ``shown`` ids.
    """
    key = column_name(zones, "LocationID")
    repeated = zones.groupBy(key).count().where(F.col("count") > 1).select(key)
    sample = [r[0] for r in repeated.limit(shown).collect()]
    if sample:
        raise RepeatedZoneIds(f"zone ids on more than one lookup row, e.g. {sample}")


def enrich_trips(trips: DataFrame, zones: DataFrame, require_unique_zones: bool = False) -> DataFrame:
    """Pickup then drop-off zone lookups, four ``PU_*`` then four ``DO_*`` columns.

    A zone id on several lookup rows gives one trip row per zone row, as a
    join does; ``require_unique_zones`` raises instead.
    """
    if require_unique_zones:
        check_unique_zone_ids(zones)
    return (trips.transform(lambda t: lookup_zone(t, zones, "PULocationID", "PU"))
            .transform(lambda t: lookup_zone(t, zones, "DOLocationID", "DO")))


def merged_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The merged trip table as one lazy plan: clean trips, clean zones, two lookups."""
    return enrich_trips(clean_trips(trips), clean_zones(zones))


def enrich_legacy_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Legacy trips with duration and both zone lookups; every input row kept.

    Columns bind regardless of case (``dropOff_datetime``, ``PUlocationID``)
    and keep their source names.
    """
    with_dur = with_duration(trips, "pickup_datetime", "dropoff_datetime")
    return enrich_trips(with_dur, clean_zones(zones))


def zone_borough(zones: DataFrame) -> DataFrame:
    """One row per zone id: its smallest borough name in code-point order."""
    return (zones.groupBy(column_name(zones, "LocationID"))
            .agg(F.min(column_name(zones, "borough")).alias("borough"))
            .withColumnRenamed(column_name(zones, "LocationID"), "LocationID"))


def with_borough(trips: DataFrame, zones: DataFrame, key: str, out: str) -> DataFrame:
    """Append the borough of location column ``key`` as ``out`` (NULL if unknown).

    The lookup is first reduced to one row per id, so the join never
    multiplies trips.
    """
    lookup = zone_borough(zones).select(F.col("LocationID").alias(f"__{out}_id"),
                                        F.col("borough").alias(out))
    return (trips.join(lookup, trips[column_name(trips, key)] == lookup[f"__{out}_id"], "left")
            .drop(f"__{out}_id"))
