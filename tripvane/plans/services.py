"""How high-volume companies and legacy bases work beside each other: who picked
up last, when bases are at work, and what companies charge for like trips.

A zone or base with a large share of all trips makes no large task: pickups are
first filed under zone and hour, and only one row per hour is put in order
over the whole period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvane.functions.trips import base_number, clock_micros, hour_of_day
from tripvane.operators.lineage import stored
from tripvane.plans.common import VALID_TRIPS_SQL, legacy_trips, trips, valid
from tripvane.sources.schemas import column_name

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def last_high_volume_pickup(valid_trips: DataFrame, legacy: DataFrame) -> DataFrame:
    """``legacy`` rows with ``last_hv_pickup``: when a high-volume trip last began in the same zone before them.

    A pickup at the very same moment is not before. The column is NULL
    without a zone id or an earlier pickup. Within an hour the pickups of a zone are put
    in order; what came before the hour is carried over from the zone's earlier hours.
    """

    def filed(rows: DataFrame, zone: str) -> DataFrame:
        at = F.col("pickup_datetime")
        return rows.select(F.col(column_name(rows, zone)).alias("zone"), at.alias("at"),
                           F.floor(clock_micros(at) / HOUR_MICROS).alias("hour"), F.struct("*").alias("row"))

    pickups = stored(filed(valid_trips, "PULocationID").where("zone IS NOT NULL").select("zone", "hour", "at").distinct(), "pickups")
    waiting = filed(legacy, "PUlocationID")
    hours = (pickups.groupBy("zone", "hour").agg(F.max("at").alias("last"))
             .unionByName(waiting.select("zone", "hour").distinct(), allowMissingColumns=True)
             .groupBy("zone", "hour").agg(F.max("last").alias("last")))
    earlier = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("zone", "hour", F.max("last").over(earlier).alias("carried"))
    events = waiting.unionByName(pickups.withColumn("pickup", F.col("at")), allowMissingColumns=True)
    # At equal times the legacy trip comes first, so it does not see that pickup.
    so_far = Window.partitionBy("zone", "hour").orderBy("at", F.col("pickup").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("seen", F.max("pickup").over(so_far)).where("row IS NOT NULL")
    return seen.join(carried, ["zone", "hour"], "left").select("row.*", F.coalesce("seen", "carried").alias("last_hv_pickup"))


def base_sessions(pickups: DataFrame, minutes: int = 60) -> DataFrame:
    """Stretches in which a base kept picking up riders with at most ``minutes`` from one to the next.

    ``pickups`` holds ``base_num`` and ``pickup_datetime``. Pickups in one slot of
    ``minutes`` always belong together, so only the slots are put in order.
    """
    span = minutes * MINUTE_MICROS
    at = clock_micros("pickup_datetime")
    slots = (pickups.groupBy("base_num", F.floor(at / span).alias("slot"))
             .agg(F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"), F.count(F.lit(1)).alias("trips")))
    in_order = Window.partitionBy("base_num").orderBy("slot")
    pause = clock_micros("first") - clock_micros(F.lag("last").over(in_order))
    return (slots.withColumn("starts", F.coalesce(pause > span, F.lit(False)).cast("int"))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy("base_num", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("trips").alias("trips"))
            .drop("session"))


def company_price_index(valid_trips: DataFrame) -> DataFrame:
    """What each company's riders paid against what the other companies charge for the same routes and hours.

    A market is a pickup zone, a drop-off zone and an hour of the day. A trip's expected fare is the
    mean fare of the other companies in its market; trips in markets with one company are left out.
    """
    known = valid_trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    offers = (known.groupBy("PULocationID", "DOLocationID", hour_of_day("pickup_datetime").alias("hour"), "hvfhs_license_num")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fare")))
    # One entry per company, so the lists stay short.
    markets = (offers.groupBy("PULocationID", "DOLocationID", "hour")
               .agg(F.collect_list(F.struct("hvfhs_license_num", "trips", "fare")).alias("offers")).where(F.size("offers") > 1))

    def others(field: str, start: float | int):
        rest = F.filter("offers", lambda offer: offer["hvfhs_license_num"] != F.col("own.hvfhs_license_num"))
        return F.aggregate(rest, F.lit(start).cast("double"), lambda total, offer: total + offer[field])

    return (markets.select("offers", F.explode("offers").alias("own"))
            .select("own.*", (F.col("own.trips") * others("fare", 0) / others("trips", 0)).alias("expected"))
            .groupBy("hvfhs_license_num")
            .agg(F.sum("trips").alias("compared_trips"), F.sum("fare").alias("total_fare"), F.sum("expected").alias("expected_fare"))
            .withColumn("price_index", 100 * F.col("total_fare") / F.col("expected_fare")))


def last_high_volume_pickup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legacy trip with the last high-volume pickup in its zone before it."""
    return last_high_volume_pickup(valid(spark, data_dir), legacy_trips(spark, data_dir))


def base_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working sessions of each base over high-volume and legacy trips."""
    rows = [table(spark, data_dir).select(base_number().alias("base_num"), "pickup_datetime") for table in (trips, legacy_trips)]
    return base_sessions(rows[0].union(rows[1]))


def company_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dear each company is against the others on like-for-like trips."""
    return company_price_index(valid(spark, data_dir))


LAST_HIGH_VOLUME_PICKUP_SQL = "WITH " + VALID_TRIPS_SQL + """,
h AS (SELECT DISTINCT PULocationID AS id, pickup_datetime AS ts FROM valid WHERE PULocationID IS NOT NULL)
SELECT f.*, h.ts AS last_hv_pickup FROM fhv_trips f ASOF LEFT JOIN h ON f.PUlocationID = h.id AND f.pickup_datetime > h.ts"""

BASE_SESSIONS_SQL = """
WITH p AS (SELECT upper(trim(dispatching_base_num)) AS b, pickup_datetime AS ts FROM fhvhv_trips
           UNION ALL SELECT upper(trim(dispatching_base_num)), pickup_datetime FROM fhv_trips),
n AS (SELECT b, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY b ORDER BY ts) > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS fresh FROM p),
s AS (SELECT b, ts, sum(fresh) OVER (PARTITION BY b ORDER BY ts) AS k FROM n)
SELECT b AS base_num, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS trips FROM s GROUP BY b, k"""

COMPANY_PRICE_INDEX_SQL = "WITH " + VALID_TRIPS_SQL + """,
m AS (SELECT PULocationID AS p, DOLocationID AS d, hour(pickup_datetime) AS h, hvfhs_license_num AS c, count(*) AS n,
             sum(base_passenger_fare) AS f FROM valid WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL),
e AS (SELECT a.p, a.d, a.h, a.c, any_value(a.n) AS n, any_value(a.f) AS f, any_value(a.n) * sum(o.f) / sum(o.n) AS e
      FROM m a JOIN m o ON a.p = o.p AND a.d = o.d AND a.h = o.h AND a.c <> o.c GROUP BY ALL)
SELECT c AS hvfhs_license_num, CAST(sum(n) AS BIGINT) AS compared_trips, sum(f) AS total_fare, sum(e) AS expected_fare,
       100 * sum(f) / sum(e) AS price_index FROM e GROUP BY 1"""
