"""Approximate summaries with stated error bounds: quantiles, distinct counts
and heavy routes.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``), whose
rank error is ``1 / accuracy`` of the group's rows; distinct counts use
HyperLogLog++ with a chosen relative standard deviation. Both are computed
with partial sketches per task that merge after the shuffle, so no group is
ever collected in one place.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.trips import calendar_date, exact_seconds_between, hour_of_day
from tripvane.operators.enrich import with_borough
from tripvane.operators.lineage import materialize
from tripvane.plans.common import valid, zones

# Rank error of the quantile sketch is 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Routes with at least this share of all trips are heavy.
HEAVY_ROUTE_SHARE = 0.001


def approx_fare_quantiles(valid_trips: DataFrame, zone_lookup: DataFrame,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate p50, p90, p99 base fare per pickup borough."""
    rows = with_borough(valid_trips, zone_lookup, "PULocationID", "pu_borough")
    agg = rows.groupBy("pu_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("base_passenger_fare", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("pu_borough", "trips", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_routes(valid_trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (pickup, drop-off) routes per pickup date."""
    route = (F.col("PULocationID").cast("long") * F.lit(1 << 32)
             + F.col("DOLocationID").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    return (valid_trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy(calendar_date("pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct(route, rsd).alias("routes")))


def approx_wait_percentiles(valid_trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate p50, p90 request-to-pickup wait per company."""
    wait = exact_seconds_between("request_datetime", "pickup_datetime") / F.lit(60.0)
    agg = valid_trips.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(wait, [0.5, 0.9], accuracy).alias("q"))
    return agg.select("hvfhs_license_num", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def route_hourly_travel_time(valid_trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median and 90th-percentile filed trip time per route and pickup hour.

    A route is a (pickup, drop-off) pair with both ids known. Each group keeps
    a mergeable quantile sketch (rank error ``1 / accuracy`` of its trips),
    built per task and merged after the shuffle, so a busy route never sits
    whole in one place.
    """
    rows = valid_trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    agg = rows.groupBy("PULocationID", "DOLocationID", hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_time", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("PULocationID", "DOLocationID", "hour", "trips",
                      F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"))


def heavy_routes(valid_trips: DataFrame, share: float = HEAVY_ROUTE_SHARE) -> DataFrame:
    """Routes carrying at least ``share`` of all valid trips, with their trip counts.

    Routes are counted exactly in one aggregation: each task pre-counts its
    own routes, so the shuffle moves at most one row per route and task, and
    the number of routes is bounded by the square of the zone count however
    many trips there are. The total trip count is summed from the same
    counts and applied as a constant threshold.
    """
    counts = materialize(valid_trips.groupBy(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dest")).agg(
        F.count(F.lit(1)).alias("est_trips")))
    n = counts.agg(F.sum("est_trips")).first()[0] or 0
    # est_trips >= n * share, compared exactly in integers.
    part = Fraction(share).limit_denominator(10**9)
    return (counts.where(F.col("est_trips") * F.lit(part.denominator) >= F.lit(n * part.numerator))
            .select("src", "dest", "est_trips"))


def approx_fare_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trip count and approximate p50, p90, p99 base fare per pickup borough;
    reads the tables of ``data_dir``.
    """
    return approx_fare_quantiles(valid(spark, data_dir), zones(spark, data_dir))


def approx_distinct_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (pickup, drop-off) routes per pickup date; reads the tables of ``data_dir``."""
    return approx_distinct_routes(valid(spark, data_dir))


def approx_wait_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trip count and approximate p50, p90 request-to-pickup wait per company;
    reads the tables of ``data_dir``.
    """
    return approx_wait_percentiles(valid(spark, data_dir))


def route_hourly_travel_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile trip time per route and pickup hour of the valid trips."""
    return route_hourly_travel_time(valid(spark, data_dir))


def heavy_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least ``share`` of all valid trips, with their trip counts;
    reads the tables of ``data_dir``.
    """
    return heavy_routes(valid(spark, data_dir))
