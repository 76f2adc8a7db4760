"""Reports over the merged trip table: fares by distance, distance statistics,
shared-ride uptake and pickup and drop-off activity.

Each report is a function from the merged rows to a small DataFrame, and a
``*_job(spark, data_dir)`` that builds the merged rows from the raw tables in
the same plan. A report collects nothing; the few that read a small
aggregate from two branches (ranks, histogram bounds) compute it once into
the checkpoint folder rather than scanning the trips twice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.trips import (
    count_where, distance_bin, edge_label, finite, flag_set, hour_of_day, safe_ratio, trip_class,
)
from tripvane.operators.counting import side_by_side_counts
from tripvane.operators.histogram import equal_width_histogram
from tripvane.operators.lineage import materialize
from tripvane.operators.ranking import top_k
from tripvane.plans.common import MERGED_ROWS_SQL, merged
from tripvane.plans.etl import MERGED_TRIPS_SQL

BIN_WIDTH_MILES = 10
HISTOGRAM_BUCKETS = 20


def fare_by_distance(rows: DataFrame, width: int = BIN_WIDTH_MILES) -> DataFrame:
    """Mean base fare per ``width``-mile bin, ascending by bin; non-finite miles bin NULL."""
    return (rows.groupBy(distance_bin("trip_miles", width).alias("mile_bin"))
            .agg(F.avg("base_passenger_fare").alias("avg_fare"))
            .orderBy("mile_bin"))


def distance_bin_axis(rows: DataFrame, width: int = BIN_WIDTH_MILES) -> DataFrame:
    """Bin starts 0, w, 2w, ... below ``floor(max finite miles) + w``.

    The largest finite distance comes back as one number; the bin starts are
    then a distributed range, so even an absurd maximum never builds one
    huge array inside a single row.
    """
    spark = rows.sparkSession
    m = rows.agg(F.max(F.when(finite("trip_miles"), F.col("trip_miles")))).first()[0]
    if m is None:
        return spark.createDataFrame([], "bin_start int")
    bins = max(math.floor(m) + width - 1, 0) // width + 1
    return spark.range(bins).select((F.col("id") * width).cast("int").alias("bin_start"))


def trip_class_counts(rows: DataFrame) -> DataFrame:
    """Rows per distance class; a class with no rows gives no row."""
    return rows.groupBy(trip_class("trip_miles").alias("trip_type")).agg(
        F.count(F.lit(1)).alias("count"))


def distance_summary(rows: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of miles in one typed row."""
    return rows.agg(
        F.count("trip_miles").alias("count"),
        F.avg("trip_miles").alias("mean"),
        F.stddev_samp("trip_miles").alias("stddev"),
        F.min("trip_miles").alias("min"),
        F.max("trip_miles").alias("max"),
    )


def distance_histogram(rows: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Exact equal-width histogram of miles with lower and upper bucket edges."""
    return equal_width_histogram(F.col("trip_miles"), rows, buckets).orderBy("index")


def distance_histogram_labels(rows: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """The distance histogram as its chart shows it: lower edges as two-decimal labels."""
    histogram = distance_histogram(rows, buckets)
    return histogram.select("index", edge_label("bin").alias("label"), "frequency")


def shared_ride_report(rows: DataFrame) -> DataFrame:
    """Shared-ride counts and ratios in one row, from a single aggregation."""
    req, match = flag_set("shared_request_flag"), flag_set("shared_match_flag")
    counts = rows.agg(
        F.count(F.lit(1)).alias("total_trips"),
        count_where(req).alias("shared_requests"),
        count_where(match).alias("shared_matches"),
        count_where(req & match).alias("successful_shared"),
    )
    request_pct = safe_ratio(F.col("shared_requests") * 100, F.col("total_trips"))
    success = safe_ratio(F.col("successful_shared"), F.col("shared_matches"))
    return counts.select(
        "total_trips", "shared_requests", "shared_matches", "successful_shared",
        request_pct.alias("request_pct"),
        (F.lit(100.0) - request_pct).alias("not_requested_pct"),
        F.coalesce(safe_ratio(F.col("successful_shared") * 100, F.col("shared_requests")),
                   F.lit(0.0)).alias("effectiveness_pct"),
        success.alias("success_ratio"),
        (F.lit(1.0) - success).alias("unsuccessful_ratio"),
    )


def location_activity(rows: DataFrame) -> DataFrame:
    """Pickups and drop-offs per location id; a side with no trips is NULL."""
    return side_by_side_counts(rows, F.col("PULocationID"), F.col("DOLocationID"),
                               "LocationID", "PUcount", "DOcount", fill_zero=False)


def hourly_activity(rows: DataFrame) -> DataFrame:
    """Pickups and drop-offs per wall-clock hour, missing sides 0, ascending by hour."""
    return side_by_side_counts(rows, hour_of_day("pickup_datetime"), hour_of_day("dropoff_datetime"),
                               "hour", "PUcount", "DOcount", fill_zero=True).orderBy("hour")


def top_pickup_locations(rows: DataFrame, k: int | None = None) -> DataFrame:
    """Locations ranked by pickups (NULL counts last), ties by id (NULL last)."""
    order = [F.col("PUcount").desc_nulls_last(), F.col("LocationID").asc_nulls_last()]
    return top_k(materialize(location_activity(rows)), order, k)


def top_dropoff_locations(rows: DataFrame, k: int | None = None) -> DataFrame:
    """Locations ranked by drop-offs (NULL counts last), ties by id (NULL last)."""
    order = [F.col("DOcount").desc_nulls_last(), F.col("LocationID").asc_nulls_last()]
    return top_k(materialize(location_activity(rows)), order, k)


def fare_by_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean base fare per ``width``-mile bin, ascending by bin; non-finite miles bin NULL;
    reads the tables of ``data_dir``.
    """
    return fare_by_distance(merged(spark, data_dir))


def distance_bin_axis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin starts 0, w, 2w, ... below ``floor(max finite miles) + w``; reads the tables of ``data_dir``."""
    return distance_bin_axis(merged(spark, data_dir))


def trip_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distance class; a class with no rows gives no row; reads the tables of ``data_dir``."""
    return trip_class_counts(merged(spark, data_dir))


def distance_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of miles in one typed row;
    reads the tables of ``data_dir``.
    """
    return distance_summary(merged(spark, data_dir))


def distance_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact equal-width histogram of miles with lower and upper bucket edges;
    reads the tables of ``data_dir``.
    """
    return distance_histogram(merged(spark, data_dir))


def distance_histogram_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance histogram of the merged trips with two-decimal labels, ready to draw."""
    return distance_histogram_labels(merged(spark, data_dir))


def shared_ride_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-ride counts and ratios in one row, from a single aggregation;
    reads the tables of ``data_dir``.
    """
    return shared_ride_report(merged(spark, data_dir))


def location_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs per location id; a side with no trips is NULL;
    reads the tables of ``data_dir``.
    """
    return location_activity(merged(spark, data_dir))


def hourly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs per wall-clock hour, missing sides 0, ascending by hour;
    reads the tables of ``data_dir``.
    """
    return hourly_activity(merged(spark, data_dir))


def top_pickup_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by pickups (NULL counts last), ties by id (NULL last);
    reads the tables of ``data_dir``.
    """
    return top_pickup_locations(merged(spark, data_dir))


def top_dropoff_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by drop-offs (NULL counts last), ties by id (NULL last);
    reads the tables of ``data_dir``.
    """
    return top_dropoff_locations(merged(spark, data_dir))


# DuckDB statements of the same reports over the raw tables.
FARE_BY_DISTANCE_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CAST(CASE WHEN isfinite(trip_miles) THEN floor(trip_miles / 10) * 10 END AS INTEGER) AS mile_bin,
       avg(base_passenger_fare) AS avg_fare
FROM merged GROUP BY 1 ORDER BY 1"""

DISTANCE_BIN_AXIS_SQL = "WITH " + MERGED_ROWS_SQL + """,
top AS (SELECT max(trip_miles) FILTER (WHERE isfinite(trip_miles)) AS m FROM merged)
SELECT CAST(b AS INTEGER) AS bin_start
FROM top JOIN (SELECT range AS b FROM range(0, (SELECT CAST(floor(m) AS BIGINT) + 10 FROM top), 10)) r ON TRUE
WHERE m IS NOT NULL ORDER BY 1"""

TRIP_CLASS_COUNTS_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CASE WHEN trip_miles <= 30 THEN 'Short Trip (<= 30 miles)' ELSE 'Long Trip (> 30 miles)' END AS trip_type,
       CAST(count(*) AS BIGINT) AS count
FROM merged GROUP BY 1"""

DISTANCE_SUMMARY_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CAST(count(trip_miles) AS BIGINT) AS count, avg(trip_miles) AS mean,
       stddev_samp(trip_miles) AS stddev, min(trip_miles) AS min, max(trip_miles) AS max
FROM merged"""

DISTANCE_HISTOGRAM_SQL = "WITH " + MERGED_ROWS_SQL + """,
xs AS MATERIALIZED (SELECT trip_miles AS x FROM merged WHERE trip_miles IS NOT NULL AND NOT isnan(trip_miles)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w,
             CASE WHEN min(x) = max(x) THEN 1 ELSE 20 END AS nb, count(*) AS n FROM xs),
c AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 19) END AS INTEGER) AS idx,
             count(*) AS f FROM xs, b GROUP BY 1),
g AS (SELECT CAST(r.i AS INTEGER) AS idx, b.lo, b.hi, b.w, b.nb
      FROM b JOIN (SELECT range AS i FROM range(0, 20)) r ON r.i < b.nb WHERE b.n > 0)
SELECT g.idx AS index, lo + g.idx * w AS bin,
       CASE WHEN g.idx = nb - 1 THEN hi ELSE lo + (g.idx + 1) * w END AS upper,
       CAST(coalesce(c.f, 0) AS BIGINT) AS frequency
FROM g LEFT JOIN c ON g.idx = c.idx ORDER BY 1"""

SHARED_RIDE_REPORT_SQL = "WITH " + MERGED_ROWS_SQL + """,
c AS (SELECT CAST(count(*) AS BIGINT) AS total_trips,
             CAST(coalesce(sum(CASE WHEN shared_request_flag = 'Y' THEN 1 ELSE 0 END), 0) AS BIGINT) AS shared_requests,
             CAST(coalesce(sum(CASE WHEN shared_match_flag = 'Y' THEN 1 ELSE 0 END), 0) AS BIGINT) AS shared_matches,
             CAST(coalesce(sum(CASE WHEN shared_request_flag = 'Y' AND shared_match_flag = 'Y' THEN 1 ELSE 0 END), 0) AS BIGINT) AS successful_shared
      FROM merged)
SELECT total_trips, shared_requests, shared_matches, successful_shared,
       100.0 * shared_requests / nullif(total_trips, 0) AS request_pct,
       100.0 - 100.0 * shared_requests / nullif(total_trips, 0) AS not_requested_pct,
       coalesce(100.0 * successful_shared / nullif(shared_requests, 0), 0.0) AS effectiveness_pct,
       1.0 * successful_shared / nullif(shared_matches, 0) AS success_ratio,
       1.0 - 1.0 * successful_shared / nullif(shared_matches, 0) AS unsuccessful_ratio
FROM c"""

LOCATION_ACTIVITY_SQL = "WITH " + MERGED_ROWS_SQL + """,
pu AS (SELECT PULocationID AS id, CAST(count(*) AS BIGINT) AS PUcount FROM merged GROUP BY 1),
dn AS (SELECT DOLocationID AS id, CAST(count(*) AS BIGINT) AS DOcount FROM merged GROUP BY 1)
SELECT coalesce(pu.id, dn.id) AS LocationID, PUcount, DOcount
FROM pu FULL OUTER JOIN dn ON pu.id = dn.id"""

HOURLY_ACTIVITY_SQL = "WITH " + MERGED_ROWS_SQL + """,
pu AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS h, count(*) AS n FROM merged GROUP BY 1),
dn AS (SELECT CAST(hour(dropoff_datetime) AS INTEGER) AS h, count(*) AS n FROM merged GROUP BY 1)
SELECT coalesce(pu.h, dn.h) AS hour, CAST(coalesce(pu.n, 0) AS BIGINT) AS PUcount,
       CAST(coalesce(dn.n, 0) AS BIGINT) AS DOcount
FROM pu FULL OUTER JOIN dn ON pu.h = dn.h ORDER BY 1"""

_LOCATION_ACTIVITY_CTE = MERGED_ROWS_SQL + """,
pu AS (SELECT PULocationID AS id, CAST(count(*) AS BIGINT) AS PUcount FROM merged GROUP BY 1),
dn AS (SELECT DOLocationID AS id, CAST(count(*) AS BIGINT) AS DOcount FROM merged GROUP BY 1),
la AS (SELECT coalesce(pu.id, dn.id) AS LocationID, PUcount, DOcount
       FROM pu FULL OUTER JOIN dn ON pu.id = dn.id)"""

TOP_PICKUP_LOCATIONS_SQL = "WITH " + _LOCATION_ACTIVITY_CTE + """
SELECT LocationID, PUcount, DOcount,
       CAST(row_number() OVER (ORDER BY PUcount DESC NULLS LAST, LocationID ASC NULLS LAST) AS INTEGER) AS rank
FROM la ORDER BY rank"""

TOP_DROPOFF_LOCATIONS_SQL = "WITH " + _LOCATION_ACTIVITY_CTE + """
SELECT LocationID, PUcount, DOcount,
       CAST(row_number() OVER (ORDER BY DOcount DESC NULLS LAST, LocationID ASC NULLS LAST) AS INTEGER) AS rank
FROM la ORDER BY rank"""


# Building blocks of the reports above, each usable on its own.

def fare_inputs(rows: DataFrame) -> DataFrame:
    """Miles and base fare of rows where both are above zero (input of the fare chart)."""
    return rows.select("trip_miles", "base_passenger_fare").where(
        (F.col("trip_miles") > 0) & (F.col("base_passenger_fare") > 0))


def shared_trips(rows: DataFrame) -> DataFrame:
    """Rows that requested a shared ride, with ``matched`` telling whether one was matched."""
    return (rows.where(flag_set("shared_request_flag"))
            .withColumn("matched", flag_set("shared_match_flag")))


# Spark SQL over the merged rows, passed to ``spark.sql`` as a DataFrame argument.
PICKUPS_BY_LOCATION_QUERY = """
SELECT PULocationID AS LocationID, COUNT(*) AS PUcount FROM {rows} GROUP BY PULocationID"""
DROPOFFS_BY_LOCATION_QUERY = """
SELECT DOLocationID AS LocationID, COUNT(*) AS DOcount FROM {rows} GROUP BY DOLocationID"""
PICKUPS_BY_HOUR_QUERY = """
SELECT HOUR(pickup_datetime) AS hour, COUNT(*) AS PUcount FROM {rows} GROUP BY HOUR(pickup_datetime)"""
DROPOFFS_BY_HOUR_QUERY = """
SELECT HOUR(dropoff_datetime) AS hour, COUNT(*) AS DOcount FROM {rows} GROUP BY HOUR(dropoff_datetime)"""
SHARED_COUNTS_QUERY = """
SELECT COUNT_IF(shared_request_flag = 'Y') AS TotalSharedRequests,
       COUNT_IF(shared_match_flag = 'Y') AS TotalSharedMatches,
       COUNT_IF(shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS SuccessfulSharedTrips
FROM {rows}"""


def sql_over(rows: DataFrame, query: str) -> DataFrame:
    """Run ``query`` with ``{rows}`` bound to ``rows`` as a temporary view."""
    return rows.sparkSession.sql(query, rows=rows)


def shared_counts(rows: DataFrame) -> DataFrame:
    """Requests, matches and both in one row, by Spark SQL conditional counts (0 on no rows)."""
    counts = sql_over(rows, SHARED_COUNTS_QUERY)
    return counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])


def shared_request_share(rows: DataFrame) -> DataFrame:
    """Percentage of rows that requested a shared ride, and its complement."""
    return shared_ride_report(rows).select("request_pct", "not_requested_pct")


def shared_effectiveness(rows: DataFrame) -> DataFrame:
    """Percentage of shared-ride requests that were matched (0 with no requests)."""
    return shared_ride_report(rows).select("effectiveness_pct")


def shared_success_ratio(rows: DataFrame) -> DataFrame:
    """Fraction of matches that had been requested, and its complement."""
    return shared_ride_report(rows).select(
        F.col("success_ratio").alias("ProportionOfSuccessfulSharedTrips"),
        F.col("unsuccessful_ratio").alias("ProportionOfUnsuccessfulSharedTrips"))


def fare_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles and base fare of rows where both are above zero (input of the fare chart);
    reads the tables of ``data_dir``.
    """
    return fare_inputs(merged(spark, data_dir))


def shared_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that requested a shared ride, with ``matched`` telling whether one was matched;
    reads the tables of ``data_dir``.
    """
    return shared_trips(merged(spark, data_dir))


def pickups_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per location id of the merged rows, by Spark SQL over a view."""
    return sql_over(merged(spark, data_dir), PICKUPS_BY_LOCATION_QUERY)


def dropoffs_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per location id of the merged rows, by Spark SQL over a view."""
    return sql_over(merged(spark, data_dir), DROPOFFS_BY_LOCATION_QUERY)


def pickups_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per wall-clock hour of the merged rows, by Spark SQL over a view."""
    return sql_over(merged(spark, data_dir), PICKUPS_BY_HOUR_QUERY)


def dropoffs_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per wall-clock hour of the merged rows, by Spark SQL over a view."""
    return sql_over(merged(spark, data_dir), DROPOFFS_BY_HOUR_QUERY)


def shared_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, matches and both in one row, by Spark SQL conditional counts (0 on no rows);
    reads the tables of ``data_dir``.
    """
    return shared_counts(merged(spark, data_dir))


def shared_request_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of rows that requested a shared ride, and its complement;
    reads the tables of ``data_dir``.
    """
    return shared_request_share(merged(spark, data_dir))


def shared_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of shared-ride requests that were matched (0 with no requests);
    reads the tables of ``data_dir``.
    """
    return shared_effectiveness(merged(spark, data_dir))


def shared_success_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of matches that had been requested, and its complement; reads the tables of ``data_dir``."""
    return shared_success_ratio(merged(spark, data_dir))


FARE_INPUTS_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT trip_miles, base_passenger_fare FROM merged WHERE trip_miles > 0 AND base_passenger_fare > 0"""

SHARED_TRIPS_SQL = "WITH m AS (" + MERGED_TRIPS_SQL + """)
SELECT *, coalesce(shared_match_flag = 'Y', false) AS matched FROM m WHERE shared_request_flag = 'Y'"""

PICKUPS_BY_LOCATION_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT PULocationID AS LocationID, CAST(count(*) AS BIGINT) AS PUcount FROM merged GROUP BY 1"""

DROPOFFS_BY_LOCATION_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT DOLocationID AS LocationID, CAST(count(*) AS BIGINT) AS DOcount FROM merged GROUP BY 1"""

PICKUPS_BY_HOUR_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS PUcount FROM merged GROUP BY 1"""

DROPOFFS_BY_HOUR_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CAST(hour(dropoff_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS DOcount FROM merged GROUP BY 1"""

SHARED_COUNTS_SQL = "WITH " + MERGED_ROWS_SQL + """
SELECT CAST(count(*) FILTER (WHERE shared_request_flag = 'Y') AS BIGINT) AS TotalSharedRequests,
       CAST(count(*) FILTER (WHERE shared_match_flag = 'Y') AS BIGINT) AS TotalSharedMatches,
       CAST(count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS BIGINT)
         AS SuccessfulSharedTrips
FROM merged"""

SHARED_REQUEST_SHARE_SQL = "WITH " + MERGED_ROWS_SQL + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE shared_request_flag = 'Y') AS r FROM merged)
SELECT 100.0 * r / nullif(n, 0) AS request_pct, 100.0 - 100.0 * r / nullif(n, 0) AS not_requested_pct FROM c"""

SHARED_EFFECTIVENESS_SQL = "WITH " + MERGED_ROWS_SQL + """,
c AS (SELECT count(*) FILTER (WHERE shared_request_flag = 'Y') AS r,
             count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS b FROM merged)
SELECT coalesce(100.0 * b / nullif(r, 0), 0.0) AS effectiveness_pct FROM c"""

SHARED_SUCCESS_RATIO_SQL = "WITH " + MERGED_ROWS_SQL + """,
c AS (SELECT count(*) FILTER (WHERE shared_match_flag = 'Y') AS m,
             count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS b FROM merged)
SELECT 1.0 * b / nullif(m, 0) AS ProportionOfSuccessfulSharedTrips,
       1.0 - 1.0 * b / nullif(m, 0) AS ProportionOfUnsuccessfulSharedTrips FROM c"""
