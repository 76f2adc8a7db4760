"""Summary tables: fares with all subtotals, counts fit for publication, and distinct routes of any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.functions.trips import calendar_date, month_start
from tripvane.operators.cleaning import distinct_rows
from tripvane.operators.enrich import with_borough
from tripvane.operators.lineage import materialize
from tripvane.plans.common import VALID_TRIPS_SQL, valid, zones
from tripvane.plans.operations import PERIOD_END, PERIOD_START
from tripvane.session import job_folder
from tripvane.sources.files import write_parquet

# Base-two logarithm of a sketch's size; the estimate's standard error is 0.8 %.
SKETCH_BITS = 14


def fare_subtotals(valid_trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips and fares by company, pickup borough and month, with every subtotal and the grand total.

    ``all_companies``, ``all_boroughs`` and ``all_months`` tell a total apart from
    a group whose value is NULL, such as trips from zones without a borough.
    """
    per_zone = (valid_trips.groupBy("hvfhs_license_num", "PULocationID", month_start("pickup_datetime").alias("month"))
                .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("total_fare")))
    keys = {"hvfhs_license_num": "all_companies", "borough": "all_boroughs", "month": "all_months"}
    return (with_borough(per_zone, zone_lookup, "PULocationID", "borough").cube(*keys)
            .agg(*[(F.grouping(key) == 1).alias(name) for key, name in keys.items()],
                 F.sum("trips").alias("trips"), F.sum("total_fare").alias("total_fare")))


def public_trip_release(valid_trips: DataFrame, smallest: int = 5) -> DataFrame:
    """Trips and mean fares of groups of at least ``smallest`` trips, from the finest level that reaches it.

    Level 1 is a day and route, level 2 a day and pickup zone, level 3 a day. Trips of smaller groups
    go on to the next level; what is left after the last is withheld. Records equal in every column count once.
    """
    left = (distinct_rows(valid_trips).groupBy(calendar_date("pickup_datetime").alias("pickup_date"), "PULocationID", "DOLocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fare")))
    levels = []
    for level, keys in enumerate((["PULocationID", "DOLocationID"], ["PULocationID"], []), 1):
        # Sums of groups add up, so each level starts from the one before instead of the trips.
        groups = materialize(left.groupBy("pickup_date", *keys).agg(F.sum("trips").alias("trips"), F.sum("fare").alias("fare")))
        ids = [F.col(c) if c in keys else F.lit(None).cast(valid_trips.schema[c].dataType).alias(c) for c in ("PULocationID", "DOLocationID")]
        levels.append(groups.where(F.col("trips") >= smallest).select(
            F.lit(level).alias("level"), "pickup_date", *ids, "trips", (F.col("fare") / F.col("trips")).alias("mean_fare")))
        left = groups.where(F.col("trips") < smallest)
    return levels[0].union(levels[1]).union(levels[2])


def store_route_summaries(valid_trips: DataFrame, path: str) -> None:
    """Store a sketch of the distinct routes of each pickup date in ``valid_trips`` below ``path``.

    A date stored before is replaced; the others stay.
    """
    routes = valid_trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    route = F.col("PULocationID").cast("long") * (1 << 32) + F.col("DOLocationID")
    summaries = (routes.select(calendar_date("pickup_datetime").alias("pickup_date"), route.alias("route"))
                 .groupBy("pickup_date").agg(F.hll_sketch_agg("route", SKETCH_BITS).alias("routes")))
    write_parquet(summaries.repartition("pickup_date"), path, ["pickup_date"], only_present_partitions=True)


def distinct_routes_by_period(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated number of distinct routes in each of ``periods``, from the summaries below ``path``.

    A period is its first and last date and may overlap others; one without trips has 0 routes. By default each
    calendar month with trips and the main reporting period are answered.
    """
    stored = spark.read.schema("routes binary, pickup_date date").parquet(path)
    if periods is None:
        months = stored.select(F.trunc("pickup_date", "month").alias("first")).distinct().select("first", F.last_day("first"))
        periods = [*map(tuple, months.collect()), (PERIOD_START, PERIOD_END)]
    wanted = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    holding = F.filter(F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in sorted(set(periods))]),
                       lambda period: F.col("pickup_date").between(period["first_day"], period["last_day"]))
    merged = (stored.select("routes", F.inline(holding)).groupBy("first_day", "last_day")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes")))
    return wanted.join(merged, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("routes", F.lit(0)).alias("routes"))


def fare_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares by company, borough and month with every subtotal."""
    return fare_subtotals(valid(spark, data_dir), zones(spark, data_dir))


def public_trip_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and fares in which no small group can give a rider away."""
    return public_trip_release(valid(spark, data_dir))


def distinct_routes_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes per month and over the main period, from daily summaries stored first."""
    path = job_folder(spark, "route_summaries", data_dir)
    store_route_summaries(valid(spark, data_dir), path)
    return distinct_routes_by_period(spark, path)


FARE_SUBTOTALS_SQL = "WITH " + VALID_TRIPS_SQL + """,
b AS (SELECT LocationID, min(borough) AS borough FROM taxi_zones GROUP BY 1),
t AS (SELECT hvfhs_license_num, borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, base_passenger_fare AS fare
      FROM valid LEFT JOIN b ON PULocationID = LocationID)
SELECT hvfhs_license_num, borough, month, grouping(hvfhs_license_num) = 1 AS all_companies, grouping(borough) = 1 AS all_boroughs,
       grouping(month) = 1 AS all_months, CAST(count(*) AS BIGINT) AS trips, sum(fare) AS total_fare
FROM t GROUP BY CUBE (hvfhs_license_num, borough, month)"""

PUBLIC_TRIP_RELEASE_SQL = "WITH " + VALID_TRIPS_SQL + """,
t AS (SELECT CAST(pickup_datetime AS DATE) AS day, PULocationID AS p, DOLocationID AS d, base_passenger_fare AS fare
      FROM (SELECT DISTINCT * FROM valid)),
a AS (SELECT *, count(*) OVER (PARTITION BY day, p, d) AS n FROM t),
b AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY day, p) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY day) AS n FROM b WHERE n < 5)
SELECT 1 AS level, day AS pickup_date, p AS PULocationID, d AS DOLocationID, CAST(count(*) AS BIGINT) AS trips, avg(fare) AS mean_fare
FROM a WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 2, day, p, NULL, count(*), avg(fare) FROM b WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 3, day, NULL, NULL, count(*), avg(fare) FROM c WHERE n >= 5 GROUP BY ALL"""
