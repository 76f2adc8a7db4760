"""Operational reports over valid trips: companies, zones, boroughs, hours,
days and weeks, plus side-by-side views of high-volume and legacy records.

Every report is one aggregation plan over the trips (map-side partial
aggregation absorbs hot zones and companies), optionally followed by small
joins or windows over the aggregated rows, whose size is bounded by the
number of zones, companies, hours or days rather than by the trip count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvane.functions.trips import (
    base_number, calendar_date, count_where, exact_seconds_between, finite, flag_set,
    hour_of_day, hour_start, iso_weekday, month_start, safe_ratio, week_start,
)
from tripvane.operators.enrich import with_borough
from tripvane.operators.lineage import materialize
from tripvane.plans.common import VALID_TRIPS_SQL, legacy_trips, trips, valid, zones
from tripvane.sources.schemas import column_name

# Main reporting period of the trip tables, inclusive dates.
PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2023, 3, 31)

FARE_PARTS = ["base_passenger_fare", "tolls", "bcf", "sales_tax",
              "congestion_surcharge", "airport_fee", "tips"]


def _request_counts(req: Column, match: Column) -> list[Column]:
    """Requests and successful requests (both flags set) as aggregate columns."""
    return [
        count_where(req).alias("requests"),
        count_where(req & match).alias("successful"),
    ]


def _with_request_ratios(df: DataFrame, keys: list[str]) -> DataFrame:
    """Request share of trips and effectiveness (0.0 when nothing was requested)."""
    return df.select(
        *keys, "trips", "requests", "successful",
        safe_ratio(F.col("requests") * 100, F.col("trips")).alias("request_pct"),
        F.coalesce(safe_ratio(F.col("successful") * 100, F.col("requests")), F.lit(0.0))
        .alias("effectiveness_pct"))


def borough_flows(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips, total fare and mean miles between pickup and drop-off boroughs."""
    rows = (valid_trips.transform(lambda t: with_borough(t, zone_lookup, "PULocationID", "pu_borough"))
            .transform(lambda t: with_borough(t, zone_lookup, "DOLocationID", "do_borough")))
    return rows.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("total_fare"),
        F.avg("trip_miles").alias("avg_miles"))


def zone_hourly_demand(valid_trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and wall-clock hour; hours without trips give no row."""
    return valid_trips.groupBy("PULocationID", hour_start("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def weekday_hour_profile(valid_trips: DataFrame, start: dt.date = PERIOD_START,
                         end: dt.date = PERIOD_END) -> DataFrame:
    """Average pickups per ISO weekday and hour over the days of the period.

    All 168 weekday-hour cells are present: the calendar (one row per day of
    the period, derived from the parameters) gives the day counts, and the
    trip counts are joined onto it.
    """
    spark = valid_trips.sparkSession
    in_period = valid_trips.where(
        (calendar_date("pickup_datetime") >= F.lit(start)) & (calendar_date("pickup_datetime") <= F.lit(end)))
    counts = in_period.groupBy(iso_weekday("pickup_datetime").alias("weekday"),
                               hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    days = (spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
            .groupBy(iso_weekday(F.col("d")).alias("weekday")).agg(F.count(F.lit(1)).alias("days")))
    grid = days.select("weekday", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
                    (F.coalesce("trips", F.lit(0)) / F.col("days")).alias("avg_trips")))


def company_monthly_summary(valid_trips: DataFrame) -> DataFrame:
    """Monthly trips, miles, fares, tips and driver pay per licensed company."""
    return valid_trips.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("total_miles"),
        F.sum("base_passenger_fare").alias("total_fare"),
        F.sum("tips").alias("total_tips"),
        F.sum("driver_pay").alias("total_driver_pay"))


def driver_pay_share(valid_trips: DataFrame) -> DataFrame:
    """Share of everything riders paid (NULL parts as 0) that went to drivers."""
    rider_total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_PARTS[1:]),
                      F.coalesce(F.col(FARE_PARTS[0]), F.lit(0.0)))
    agg = valid_trips.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(rider_total).alias("rider_total"),
        F.sum("driver_pay").alias("driver_pay"))
    return agg.withColumn("pay_share", safe_ratio(F.col("driver_pay"), F.col("rider_total")))


def fare_components_by_borough(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips and the sum of each fare component per pickup borough."""
    rows = with_borough(valid_trips, zone_lookup, "PULocationID", "pu_borough")
    return rows.groupBy("pu_borough").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in FARE_PARTS])


def tip_rate_by_zone(valid_trips: DataFrame) -> DataFrame:
    """How often riders tip and the mean tip percentage of tipped trips, per pickup zone."""
    tipped = F.col("tips") > 0
    agg = valid_trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(tipped).alias("tipped_trips"),
        F.avg(F.when(tipped, F.col("tips") * 100 / F.col("base_passenger_fare"))).alias("avg_tip_pct"))
    return agg.select("PULocationID", "trips", "tipped_trips",
                      safe_ratio(F.col("tipped_trips"), F.col("trips")).alias("tipped_share"),
                      "avg_tip_pct")


def airport_daily_trips(valid_trips: DataFrame) -> DataFrame:
    """Per pickup date: trips that paid an airport fee and the fees collected."""
    return (valid_trips.where(F.col("airport_fee") > 0)
            .groupBy(calendar_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("airport_trips"), F.sum("airport_fee").alias("airport_fees")))


def request_wait_by_zone(valid_trips: DataFrame) -> DataFrame:
    """Trips and mean request-to-pickup wait in minutes per pickup zone."""
    return valid_trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(exact_seconds_between("request_datetime", "pickup_datetime") / 60.0).alias("avg_wait_min"))


def accessible_ride_report(valid_trips: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, provisions and effectiveness per company."""
    req, match = flag_set("wav_request_flag"), flag_set("wav_match_flag")
    agg = valid_trips.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(req).alias("wav_requests"),
        count_where(match).alias("wav_matches"),
        count_where(req & match).alias("wav_both"))
    return agg.select(
        "hvfhs_license_num", "trips", "wav_requests", "wav_matches", "wav_both",
        safe_ratio(F.col("wav_requests") * 100, F.col("trips")).alias("request_pct"),
        F.coalesce(safe_ratio(F.col("wav_both") * 100, F.col("wav_requests")), F.lit(0.0))
        .alias("effectiveness_pct"))


def shared_ride_by_zone(valid_trips: DataFrame) -> DataFrame:
    """Shared-ride requests and matching success per pickup zone."""
    req, match = flag_set("shared_request_flag"), flag_set("shared_match_flag")
    agg = valid_trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *_request_counts(req, match))
    return _with_request_ratios(agg, ["PULocationID"])


def shared_ride_by_hour(valid_trips: DataFrame) -> DataFrame:
    """Shared-ride requests and matching success per pickup hour of day."""
    req, match = flag_set("shared_request_flag"), flag_set("shared_match_flag")
    agg = valid_trips.groupBy(hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), *_request_counts(req, match))
    return _with_request_ratios(agg, ["hour"])


def peak_hour_per_zone(valid_trips: DataFrame) -> DataFrame:
    """Busiest pickup hour (lowest on ties), its trips, and all trips per zone.

    Two aggregations: per zone and hour, then per zone, taking the maximum of
    (trips, -hour) so ties go to the earliest hour without a window.
    """
    per_hour = valid_trips.groupBy("PULocationID", hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    best = per_hour.groupBy("PULocationID").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("n").alias("trips"))
    return best.select("PULocationID", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                       F.col("best.n").alias("peak_trips"), F.col("trips").cast("long"))


def top_zones_per_borough(valid_trips: DataFrame, zone_lookup: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough, ties by lower id.

    Trips are counted per zone first; the ranking window then runs over one
    row per zone, partitioned by borough.
    """
    per_zone = (valid_trips.where(F.col("PULocationID").isNotNull())
                .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips")))
    with_b = with_borough(per_zone, zone_lookup, "PULocationID", "pu_borough")
    w = Window.partitionBy("pu_borough").orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    return (with_b.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("pu_borough", "rank", "PULocationID", "trips"))


def daily_trips_running_total(valid_trips: DataFrame) -> DataFrame:
    """Daily trips per company and the running total from its first day."""
    daily = valid_trips.groupBy("hvfhs_license_num", calendar_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"))
    w = (Window.partitionBy("hvfhs_license_num").orderBy("pickup_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_trips", F.sum("trips").over(w).cast("long"))


def zone_week_over_week(valid_trips: DataFrame) -> DataFrame:
    """Weekly pickups per zone (weeks start Monday) against the week before."""
    weekly = materialize(valid_trips.groupBy("PULocationID", week_start("pickup_datetime").alias("week")).agg(
        F.count(F.lit(1)).alias("trips")))
    prev = weekly.select(F.col("PULocationID").alias("p_id"),
                         F.date_add("week", 7).alias("p_week"), F.col("trips").alias("prev_trips"))
    joined = weekly.join(prev, weekly["PULocationID"].eqNullSafe(prev["p_id"])
                         & (weekly["week"] == prev["p_week"]), "left")
    return joined.select("PULocationID", "week", "trips",
                         F.coalesce("prev_trips", F.lit(0)).cast("long").alias("prev_trips"),
                         (F.col("trips") - F.coalesce("prev_trips", F.lit(0))).cast("long").alias("change"))


def fare_per_mile_by_hour(valid_trips: DataFrame) -> DataFrame:
    """Mean fare per mile by pickup hour, over trips with finite miles."""
    return (valid_trips.where(finite("trip_miles"))
            .groupBy(hour_of_day("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("base_passenger_fare") / F.col("trip_miles")).alias("avg_fare_per_mile")))


def hourly_speed_profile(valid_trips: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Average trip speed by pickup hour, a congestion profile of the day.

    Speed is filed miles over filed trip time; trips with non-finite miles
    or a speed above ``max_mph`` (implausible records) are left out.
    ``avg_mph`` is total miles over total hours, so long trips weigh more;
    ``mean_trip_mph`` is the plain mean of per-trip speeds.
    """
    mph = F.col("trip_miles") / (F.col("trip_time") / F.lit(3600.0))
    rows = valid_trips.where(finite("trip_miles") & (mph <= max_mph))
    return rows.groupBy(hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_miles") / (F.sum("trip_time") / F.lit(3600.0))).alias("avg_mph"),
        F.avg(mph).alias("mean_trip_mph"))


def borough_hourly_pickups(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Valid pickups per pickup borough and hour of day (NULL borough for unknown zones)."""
    rows = with_borough(valid_trips, zone_lookup, "PULocationID", "pu_borough")
    return rows.groupBy("pu_borough", hour_of_day("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def base_dispatch_gap(raw_trips: DataFrame) -> DataFrame:
    """Per company and pickup month: how often the base that took the request is not
    the base that dispatched the trip.

    Base numbers are compared after trimming and upper-casing. Records with
    no originating base are counted apart and left out of the share.
    """
    origin, dispatch = base_number("originating_base_num"), base_number("dispatching_base_num")
    agg = raw_trips.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(origin.isNull()).alias("no_origin"),
        count_where(origin.isNotNull() & (origin != dispatch)).alias("differing"))
    return agg.withColumn("differing_share",
                          safe_ratio(F.col("differing"), F.col("trips") - F.col("no_origin")))


def _both_sources(hv: DataFrame, legacy: DataFrame, cols: dict[str, str]) -> DataFrame:
    """High-volume and legacy rows as one frame with a ``source`` column.

    ``cols`` maps output names to source column names, matched regardless
    of case in each table.
    """
    a = hv.select(*[F.col(column_name(hv, c)).alias(o) for o, c in cols.items()],
                  F.lit("high_volume").alias("source"))
    b = legacy.select(*[F.col(column_name(legacy, c)).alias(o) for o, c in cols.items()],
                      F.lit("legacy").alias("source"))
    return a.unionByName(b)


def for_hire_daily_volume(hv: DataFrame, legacy: DataFrame) -> DataFrame:
    """Daily rows of high-volume and legacy records side by side."""
    both = _both_sources(hv, legacy, {"pickup_datetime": "pickup_datetime"})
    return both.groupBy(calendar_date("pickup_datetime").alias("pickup_date"), "source").agg(
        F.count(F.lit(1)).alias("trips"))


def base_monthly_activity(hv: DataFrame, legacy: DataFrame) -> DataFrame:
    """Monthly trips per normalised dispatching base, per record type."""
    both = _both_sources(hv, legacy, {"base": "dispatching_base_num", "pickup_datetime": "pickup_datetime"})
    hv_row = F.col("source") == "high_volume"
    return both.groupBy(base_number("base").alias("base_num"),
                        month_start("pickup_datetime").alias("month")).agg(
        count_where(hv_row).alias("hv_trips"), count_where(~hv_row).alias("legacy_trips"))


def hv_legacy_zone_share(hv: DataFrame, legacy: DataFrame) -> DataFrame:
    """Pickups per zone by high-volume and legacy services and the high-volume share."""
    both = _both_sources(hv, legacy, {"LocationID": "PULocationID"})
    hv_row = F.col("source") == "high_volume"
    agg = (both.where(F.col("LocationID").isNotNull()).groupBy("LocationID")
           .agg(count_where(hv_row).alias("hv_trips"), count_where(~hv_row).alias("legacy_trips")))
    return agg.withColumn("hv_share", safe_ratio(F.col("hv_trips"),
                                                 F.col("hv_trips") + F.col("legacy_trips")))


def legacy_shared_share(legacy: DataFrame) -> DataFrame:
    """Monthly share of legacy trips that were part of a shared ride, per base."""
    agg = legacy.groupBy(base_number(column_name(legacy, "dispatching_base_num")).alias("base_num"),
                         month_start(column_name(legacy, "pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        count_where(F.col(column_name(legacy, "SR_Flag")) == 1).alias("shared_trips"))
    return agg.withColumn("shared_pct", safe_ratio(F.col("shared_trips") * 100, F.col("trips")))


def borough_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total fare and mean miles between pickup and drop-off boroughs;
    reads the tables of ``data_dir``.
    """
    return borough_flows(valid(spark, data_dir), zones(spark, data_dir))


def zone_hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and wall-clock hour; hours without trips give no row;
    reads the tables of ``data_dir``.
    """
    return zone_hourly_demand(valid(spark, data_dir))


def weekday_hour_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average pickups per ISO weekday and hour over the days of the period;
    reads the tables of ``data_dir``.
    """
    return weekday_hour_profile(valid(spark, data_dir))


def company_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, miles, fares, tips and driver pay per licensed company;
    reads the tables of ``data_dir``.
    """
    return company_monthly_summary(valid(spark, data_dir))


def driver_pay_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of everything riders paid (NULL parts as 0) that went to drivers;
    reads the tables of ``data_dir``.
    """
    return driver_pay_share(valid(spark, data_dir))


def fare_components_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and the sum of each fare component per pickup borough; reads the tables of ``data_dir``."""
    return fare_components_by_borough(valid(spark, data_dir), zones(spark, data_dir))


def tip_rate_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often riders tip and the mean tip percentage of tipped trips, per pickup zone;
    reads the tables of ``data_dir``.
    """
    return tip_rate_by_zone(valid(spark, data_dir))


def airport_daily_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips that paid an airport fee and the fees collected;
    reads the tables of ``data_dir``.
    """
    return airport_daily_trips(valid(spark, data_dir))


def request_wait_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean request-to-pickup wait in minutes per pickup zone; reads the tables of ``data_dir``."""
    return request_wait_by_zone(valid(spark, data_dir))


def accessible_ride_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wheelchair-accessible requests, provisions and effectiveness per company;
    reads the tables of ``data_dir``.
    """
    return accessible_ride_report(valid(spark, data_dir))


def shared_ride_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-ride requests and matching success per pickup zone; reads the tables of ``data_dir``."""
    return shared_ride_by_zone(valid(spark, data_dir))


def shared_ride_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-ride requests and matching success per pickup hour of day; reads the tables of ``data_dir``."""
    return shared_ride_by_hour(valid(spark, data_dir))


def peak_hour_per_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest pickup hour (lowest on ties), its trips, and all trips per zone;
    reads the tables of ``data_dir``.
    """
    return peak_hour_per_zone(valid(spark, data_dir))


def top_zones_per_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough, ties by lower id; reads the tables of ``data_dir``."""
    return top_zones_per_borough(valid(spark, data_dir), zones(spark, data_dir))


def daily_trips_running_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per company and the running total from its first day; reads the tables of ``data_dir``."""
    return daily_trips_running_total(valid(spark, data_dir))


def zone_week_over_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pickups per zone (weeks start Monday) against the week before;
    reads the tables of ``data_dir``.
    """
    return zone_week_over_week(valid(spark, data_dir))


def fare_per_mile_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per mile by pickup hour, over trips with finite miles; reads the tables of ``data_dir``."""
    return fare_per_mile_by_hour(valid(spark, data_dir))


def hourly_speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trip speed by pickup hour, a congestion profile of the day;
    reads the tables of ``data_dir``.
    """
    return hourly_speed_profile(valid(spark, data_dir))


def borough_hourly_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickups per pickup borough and hour of day (NULL borough for unknown zones);
    reads the tables of ``data_dir``.
    """
    return borough_hourly_pickups(valid(spark, data_dir), zones(spark, data_dir))


def base_dispatch_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the requesting base differs from the dispatching base, per company and month."""
    return base_dispatch_gap(trips(spark, data_dir))


def for_hire_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of high-volume and legacy records side by side; reads the tables of ``data_dir``."""
    return for_hire_daily_volume(trips(spark, data_dir), legacy_trips(spark, data_dir))


def base_monthly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per normalised dispatching base, per record type; reads the tables of ``data_dir``."""
    return base_monthly_activity(trips(spark, data_dir), legacy_trips(spark, data_dir))


def hv_legacy_zone_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone by high-volume and legacy services and the high-volume share;
    reads the tables of ``data_dir``.
    """
    return hv_legacy_zone_share(trips(spark, data_dir), legacy_trips(spark, data_dir))


def legacy_shared_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of legacy trips that were part of a shared ride, per base;
    reads the tables of ``data_dir``.
    """
    return legacy_shared_share(legacy_trips(spark, data_dir))


# DuckDB statements of the same reports over the raw tables.
_BOROUGH = """zb AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY 1)"""

BOROUGH_FLOWS_SQL = "WITH " + VALID_TRIPS_SQL + ",\n" + _BOROUGH + """
SELECT p.borough AS pu_borough, d.borough AS do_borough, CAST(count(*) AS BIGINT) AS trips,
       sum(base_passenger_fare) AS total_fare, avg(trip_miles) AS avg_miles
FROM valid v LEFT JOIN zb p ON v.PULocationID = p.LocationID LEFT JOIN zb d ON v.DOLocationID = d.LocationID
GROUP BY 1, 2"""

ZONE_HOURLY_DEMAND_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT PULocationID, date_trunc('hour', pickup_datetime) AS pickup_hour, CAST(count(*) AS BIGINT) AS trips
FROM valid GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = "WITH " + VALID_TRIPS_SQL + """,
days AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n
         FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY)) AS d) GROUP BY 1),
hrs AS (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)),
c AS (SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
             count(*) AS trips
      FROM valid WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31' GROUP BY 1, 2)
SELECT days.weekday, hrs.hour, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips,
       coalesce(c.trips, 0) / days.n AS avg_trips
FROM days JOIN hrs ON TRUE LEFT JOIN c ON c.weekday = days.weekday AND c.hour = hrs.hour"""

COMPANY_MONTHLY_SUMMARY_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS trips, sum(trip_miles) AS total_miles, sum(base_passenger_fare) AS total_fare,
       sum(tips) AS total_tips, sum(driver_pay) AS total_driver_pay
FROM valid GROUP BY 1, 2"""

DRIVER_PAY_SHARE_SQL = "WITH " + VALID_TRIPS_SQL + """,
a AS (SELECT hvfhs_license_num, CAST(count(*) AS BIGINT) AS trips,
             sum(coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
                 + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(tips, 0)) AS rider_total,
             sum(driver_pay) AS driver_pay
      FROM valid GROUP BY 1)
SELECT *, driver_pay / nullif(rider_total, 0) AS pay_share FROM a"""

FARE_COMPONENTS_BY_BOROUGH_SQL = "WITH " + VALID_TRIPS_SQL + ",\n" + _BOROUGH + """
SELECT p.borough AS pu_borough, CAST(count(*) AS BIGINT) AS trips, sum(base_passenger_fare) AS base_passenger_fare,
       sum(tolls) AS tolls, sum(bcf) AS bcf, sum(sales_tax) AS sales_tax,
       sum(congestion_surcharge) AS congestion_surcharge, sum(airport_fee) AS airport_fee, sum(tips) AS tips
FROM valid v LEFT JOIN zb p ON v.PULocationID = p.LocationID GROUP BY 1"""

TIP_RATE_BY_ZONE_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE tips > 0) AS BIGINT) AS tipped_trips,
       count(*) FILTER (WHERE tips > 0) / count(*) AS tipped_share,
       avg(100 * tips / base_passenger_fare) FILTER (WHERE tips > 0) AS avg_tip_pct
FROM valid GROUP BY 1"""

AIRPORT_DAILY_TRIPS_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS airport_trips,
       sum(airport_fee) AS airport_fees
FROM valid WHERE airport_fee > 0 GROUP BY 1"""

REQUEST_WAIT_BY_ZONE_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips,
       avg(date_diff('microsecond', request_datetime, pickup_datetime) / 1e6 / 60) AS avg_wait_min
FROM valid GROUP BY 1"""

ACCESSIBLE_RIDE_REPORT_SQL = "WITH " + VALID_TRIPS_SQL + """,
a AS (SELECT hvfhs_license_num, CAST(count(*) AS BIGINT) AS trips,
             CAST(count(*) FILTER (WHERE wav_request_flag = 'Y') AS BIGINT) AS wav_requests,
             CAST(count(*) FILTER (WHERE wav_match_flag = 'Y') AS BIGINT) AS wav_matches,
             CAST(count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS BIGINT) AS wav_both
      FROM valid GROUP BY 1)
SELECT *, 100.0 * wav_requests / trips AS request_pct,
       coalesce(100.0 * wav_both / nullif(wav_requests, 0), 0.0) AS effectiveness_pct FROM a"""

_SHARED_CELLS = """CAST(count(*) AS BIGINT) AS trips,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y') AS BIGINT) AS requests,
             CAST(count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS BIGINT) AS successful"""

_SHARED_RATIOS = """100.0 * requests / trips AS request_pct,
       coalesce(100.0 * successful / nullif(requests, 0), 0.0) AS effectiveness_pct"""

SHARED_RIDE_BY_ZONE_SQL = "WITH " + VALID_TRIPS_SQL + """,
a AS (SELECT PULocationID, """ + _SHARED_CELLS + """ FROM valid GROUP BY 1)
SELECT *, """ + _SHARED_RATIOS + " FROM a"

SHARED_RIDE_BY_HOUR_SQL = "WITH " + VALID_TRIPS_SQL + """,
a AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, """ + _SHARED_CELLS + """ FROM valid GROUP BY 1)
SELECT *, """ + _SHARED_RATIOS + " FROM a"

PEAK_HOUR_PER_ZONE_SQL = "WITH " + VALID_TRIPS_SQL + """,
h AS (SELECT PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n FROM valid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY PULocationID) AS total FROM h)
SELECT PULocationID, hour AS peak_hour, CAST(n AS BIGINT) AS peak_trips, CAST(total AS BIGINT) AS trips
FROM r WHERE rn = 1"""

TOP_ZONES_PER_BOROUGH_SQL = "WITH " + VALID_TRIPS_SQL + ",\n" + _BOROUGH + """,
z AS (SELECT PULocationID, count(*) AS trips FROM valid WHERE PULocationID IS NOT NULL GROUP BY 1),
r AS (SELECT p.borough AS pu_borough, z.PULocationID, z.trips,
             row_number() OVER (PARTITION BY p.borough ORDER BY z.trips DESC, z.PULocationID) AS rank
      FROM z LEFT JOIN zb p ON z.PULocationID = p.LocationID)
SELECT pu_borough, CAST(rank AS INTEGER) AS rank, PULocationID, CAST(trips AS BIGINT) AS trips FROM r WHERE rank <= 5"""

DAILY_TRIPS_RUNNING_TOTAL_SQL = "WITH " + VALID_TRIPS_SQL + """,
d AS (SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM valid GROUP BY 1, 2)
SELECT hvfhs_license_num, pickup_date, CAST(trips AS BIGINT) AS trips,
       CAST(sum(trips) OVER (PARTITION BY hvfhs_license_num ORDER BY pickup_date) AS BIGINT) AS running_trips
FROM d"""

ZONE_WEEK_OVER_WEEK_SQL = "WITH " + VALID_TRIPS_SQL + """,
w AS (SELECT PULocationID, CAST(date_trunc('week', pickup_datetime) AS DATE) AS week, count(*) AS trips
      FROM valid GROUP BY 1, 2)
SELECT a.PULocationID, a.week, CAST(a.trips AS BIGINT) AS trips, CAST(coalesce(b.trips, 0) AS BIGINT) AS prev_trips,
       CAST(a.trips - coalesce(b.trips, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON a.PULocationID IS NOT DISTINCT FROM b.PULocationID AND b.week = a.week - INTERVAL 7 DAY"""

FARE_PER_MILE_BY_HOUR_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
       avg(base_passenger_fare / trip_miles) AS avg_fare_per_mile
FROM valid WHERE isfinite(trip_miles) GROUP BY 1"""

FOR_HIRE_DAILY_VOLUME_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, 'high_volume' AS source, CAST(count(*) AS BIGINT) AS trips
FROM fhvhv_trips GROUP BY 1
UNION ALL
SELECT CAST(pickup_datetime AS DATE), 'legacy', CAST(count(*) AS BIGINT) FROM fhv_trips GROUP BY 1"""

BASE_MONTHLY_ACTIVITY_SQL = """
WITH u AS (SELECT upper(trim(dispatching_base_num)) AS base_num,
                  CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, 1 AS hv FROM fhvhv_trips
           UNION ALL
           SELECT upper(trim(dispatching_base_num)), CAST(date_trunc('month', pickup_datetime) AS DATE), 0
           FROM fhv_trips)
SELECT base_num, month, CAST(sum(hv) AS BIGINT) AS hv_trips, CAST(sum(1 - hv) AS BIGINT) AS legacy_trips
FROM u GROUP BY 1, 2"""

HV_LEGACY_ZONE_SHARE_SQL = """
WITH u AS (SELECT PULocationID AS id, 1 AS hv FROM fhvhv_trips
           UNION ALL SELECT PUlocationID, 0 FROM fhv_trips),
a AS (SELECT id AS LocationID, CAST(sum(hv) AS BIGINT) AS hv_trips, CAST(sum(1 - hv) AS BIGINT) AS legacy_trips
      FROM u WHERE id IS NOT NULL GROUP BY 1)
SELECT *, hv_trips / (hv_trips + legacy_trips) AS hv_share FROM a"""

LEGACY_SHARED_SHARE_SQL = """
WITH a AS (SELECT upper(trim(dispatching_base_num)) AS base_num,
                  CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
                  CAST(count(*) AS BIGINT) AS trips,
                  CAST(count(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS shared_trips
           FROM fhv_trips GROUP BY 1, 2)
SELECT *, 100.0 * shared_trips / trips AS shared_pct FROM a"""

COMPANY_DAILY_REVENUE_SQL = "WITH " + VALID_TRIPS_SQL + """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       sum(base_passenger_fare) AS total_fare
FROM valid GROUP BY 1, 2"""

VALID_LOCATION_ACTIVITY_SQL = "WITH " + VALID_TRIPS_SQL + """,
pu AS (SELECT PULocationID AS id, CAST(count(*) AS BIGINT) AS PUcount FROM valid GROUP BY 1),
dn AS (SELECT DOLocationID AS id, CAST(count(*) AS BIGINT) AS DOcount FROM valid GROUP BY 1)
SELECT coalesce(pu.id, dn.id) AS LocationID, PUcount, DOcount
FROM pu FULL OUTER JOIN dn ON pu.id = dn.id"""

HOURLY_SPEED_PROFILE_SQL = "WITH " + VALID_TRIPS_SQL + """,
s AS (SELECT *, trip_miles / (trip_time / 3600.0) AS mph FROM valid WHERE isfinite(trip_miles))
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_miles) / (sum(trip_time) / 3600.0) AS avg_mph, avg(mph) AS mean_trip_mph
FROM s WHERE mph <= 80 GROUP BY 1"""

BOROUGH_HOURLY_PICKUPS_SQL = "WITH " + VALID_TRIPS_SQL + ",\n" + _BOROUGH + """
SELECT p.borough AS pu_borough, CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM valid v LEFT JOIN zb p ON v.PULocationID = p.LocationID GROUP BY 1, 2"""

BASE_DISPATCH_GAP_SQL = """
WITH a AS (SELECT hvfhs_license_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
                  CAST(count(*) AS BIGINT) AS trips,
                  CAST(count(*) FILTER (WHERE originating_base_num IS NULL) AS BIGINT) AS no_origin,
                  CAST(count(*) FILTER (WHERE upper(trim(originating_base_num)) <> upper(trim(dispatching_base_num)))
                       AS BIGINT) AS differing
           FROM fhvhv_trips GROUP BY 1, 2)
SELECT *, 1.0 * differing / nullif(trips - no_origin, 0) AS differing_share FROM a"""
