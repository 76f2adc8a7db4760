"""The whole reporting run: merged trips, every chart's figures, and one list of them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.trips import edge_label
from tripvane.operators.cleaning import clean_trips, clean_zones
from tripvane.plans import maps, reports
from tripvane.plans.common import shapes, trips, zones
from tripvane.plans.etl import build_merged_table
from tripvane.session import job_folder
from tripvane.sources.files import read_parquet, write_parquet

# The column that labels the rows of a report in its chart; reports of one row have none.
LABEL_COLUMNS = {"fare_by_distance": "mile_bin", "trip_class_counts": "trip_type", "distance_histogram": "bin",
                 "location_activity": "LocationID", "hourly_activity": "hour", "pickup_heat": "LocationID",
                 "dropoff_heat": "LocationID"}


def figures(report: str, rows: DataFrame) -> DataFrame:
    """A row per figure of ``report``: its label ``item``, the column ``measure`` and the ``value`` as a double."""
    label = LABEL_COLUMNS.get(report)
    measures = [c for c in rows.columns if c != label]
    item = F.col(label).cast("string") if label else F.lit(None).cast("string")
    if report == "distance_histogram":
        measures, item = ["frequency"], edge_label("bin")
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return rows.select(F.lit(report).alias("report"), item.alias("item"), F.inline(values))


def run_reports(spark: SparkSession, raw_trips: DataFrame, zone_lookup: DataFrame, zone_shapes: DataFrame,
                target: str) -> DataFrame:
    """Build the merged trips and all reports below ``target``, and return the list of their figures.

    ``merged_trips``, one table per report and ``figures`` are written there;
    a rerun replaces them. The reports read the merged table, not the raw trips.
    """
    target = target.rstrip("/")
    merged = build_merged_table(spark, clean_trips(raw_trips), clean_zones(zone_lookup), f"{target}/merged_trips")

    def save(name: str, rows: DataFrame) -> DataFrame:
        write_parquet(rows, f"{target}/{name}")
        return read_parquet(spark, f"{target}/{name}")

    results = {name: save(name, build(merged)) for name, build in (
        ("fare_by_distance", reports.fare_by_distance), ("shared_ride_report", reports.shared_ride_report),
        ("trip_class_counts", reports.trip_class_counts), ("distance_summary", reports.distance_summary),
        ("distance_histogram", reports.distance_histogram), ("location_activity", reports.location_activity),
        ("hourly_activity", reports.hourly_activity))}
    for name, count in (("pickup_heat", "PUcount"), ("dropoff_heat", "DOcount")):
        results[name] = save(name, maps.zone_heat(zone_shapes, results["location_activity"], count))
    return save("figures", reduce(DataFrame.union, [figures(name, rows) for name, rows in results.items()]))


def trip_report_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged trips and the figures of every chart and map, stored and listed."""
    return run_reports(spark, trips(spark, data_dir), zones(spark, data_dir), shapes(spark, data_dir),
                       job_folder(spark, "trip_report_run", data_dir))
