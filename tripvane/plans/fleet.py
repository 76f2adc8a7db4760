"""Fleet planning: trips under way at once, trips that could have shared a car,
cars needed in each zone, and hours with unusual demand.

The trips are first reduced to counts per moment, ten-minute slot or hour, so
the windows that follow order those counts and not the trips. A company or
route that holds a large share of all trips therefore makes no large task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvane.functions.trips import clock_micros, count_where, flag_set, hour_of_day, hour_start, iso_weekday, ntz_literal
from tripvane.operators.cleaning import distinct_rows
from tripvane.plans.common import VALID_TRIPS_SQL, valid, zones
from tripvane.plans.operations import PERIOD_END, PERIOD_START
from tripvane.sources.schemas import column_name

HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * HOUR_MICROS


def trips_in_progress(valid_trips: DataFrame) -> DataFrame:
    """Pickups and the most trips under way at one moment, per company and hour with a pickup.

    A trip is under way from its pickup until ``trip_time`` seconds later, that
    moment excluded. Records equal in every column count once. What is under
    way when an hour begins is the running total of the earlier hours' changes.
    """
    start = clock_micros("pickup_datetime")
    changes = distinct_rows(valid_trips).select("hvfhs_license_num", F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct((start + F.col("trip_time") * 1_000_000).alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("hvfhs_license_num", "at").agg(
        F.sum("change").alias("change"), count_where(F.col("change") > 0).alias("pickups"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS).cast("int"))
    within = Window.partitionBy("hvfhs_license_num", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("running", F.sum("change").over(within))
             .groupBy("hvfhs_license_num", "hour")
             .agg(F.sum("pickups").alias("pickups"), F.sum("change").alias("change"), F.max("running").alias("most"),
                  F.min("at").alias("first")))
    earlier = Window.partitionBy("hvfhs_license_num").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # Without a change at the full hour itself, what was under way before it counts too.
    most = F.when(F.col("first") > F.col("hour").cast("long") * HOUR_MICROS, F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    return (hours.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
            .where(F.col("pickups") > 0)
            .select("hvfhs_license_num",
                    F.timestamp_add("HOUR", F.col("hour"), ntz_literal(dt.datetime(1970, 1, 1))).alias("pickup_hour"),
                    "pickups", (F.col("before") + most).alias("peak_trips")))


def pooling_potential(valid_trips: DataFrame, zone_lookup: DataFrame, minutes: int = 10) -> DataFrame:
    """Per pickup zone: trips with another on the same route at most ``minutes`` apart, and failed requests among them.

    Both zones must be known, and records equal in every column count once.
    Trips are counted per route and slot of ``minutes``. Two trips in one slot
    are partners; a trip alone in its slot can only have one in the slots
    next to it, whose first and last pickups are known.
    """
    span = minutes * MINUTE_MICROS
    known = zone_lookup.select(F.col(column_name(zone_lookup, "LocationID")).alias("known")).distinct()
    rows = distinct_rows(valid_trips)
    for column in ("PULocationID", "DOLocationID"):
        rows = rows.join(known, rows[column] == known["known"], "left_semi")
    at = clock_micros("pickup_datetime")
    slots = (rows.select("PULocationID", "DOLocationID", at.alias("at"), F.floor(at / span).alias("slot"),
                         (flag_set("shared_request_flag") & ~flag_set("shared_match_flag")).alias("unmatched"))
             .groupBy("PULocationID", "DOLocationID", "slot")
             .agg(F.count(F.lit(1)).alias("trips"), count_where(F.col("unmatched")).alias("unmatched"),
                  F.min("at").alias("first"), F.max("at").alias("last")))
    route = Window.partitionBy("PULocationID", "DOLocationID").orderBy("slot")
    close = ((F.col("trips") > 1) | (F.col("first") - F.lag("last").over(route) <= span)
             | (F.lead("first").over(route) - F.col("last") <= span))
    return (slots.withColumn("poolable", F.coalesce(close, F.lit(False)))
            .groupBy("PULocationID")
            .agg(F.sum("trips").alias("trips"),
                 F.sum(F.when(F.col("poolable"), F.col("trips")).otherwise(0)).alias("poolable_trips"),
                 F.sum("unmatched").alias("unmatched_requests"),
                 F.sum(F.when(F.col("poolable"), F.col("unmatched")).otherwise(0)).alias("missed_matches")))


def demand_anomalies(valid_trips: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
                     threshold: float = 3.0) -> DataFrame:
    """Hours in which a zone had far more or fewer pickups than usual at that time of the week.

    ``usual`` is the median over the same weekday and hour in the period,
    hours without pickups included. The score is the difference in units of the
    square root of ``usual`` (at least 1); hours beyond ``threshold`` are returned.
    """
    first = dt.datetime.combine(start, dt.time())
    last = dt.datetime.combine(end, dt.time(23))
    counts = (valid_trips.where(F.col("PULocationID").isNotNull() & (F.col("pickup_datetime") >= ntz_literal(first))
                                & (F.col("pickup_datetime") < ntz_literal(last + dt.timedelta(hours=1))))
              .groupBy("PULocationID", hour_start("pickup_datetime").alias("pickup_hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    # Each zone's counts and a zero for every hour of the period, summed: no second pass over the trips.
    hours = F.sequence(ntz_literal(first), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))
    zeros = F.transform(hours, lambda h: F.struct(h.alias("pickup_hour"), F.lit(0).cast("long").alias("trips")))
    filled = (counts.groupBy("PULocationID").agg(F.collect_list(F.struct("pickup_hour", "trips")).alias("counts"))
              .select("PULocationID", F.inline(F.concat("counts", zeros)))
              .groupBy("PULocationID", "pickup_hour").agg(F.sum("trips").alias("trips")))
    same_time = Window.partitionBy("PULocationID", iso_weekday("pickup_hour"), hour_of_day("pickup_hour"))
    return (filled.withColumn("usual", F.median("trips").over(same_time))
            .withColumn("score", (F.col("trips") - F.col("usual")) / F.sqrt(F.greatest("usual", F.lit(1.0))))
            .where(F.abs("score") > threshold))


def zone_car_balance(valid_trips: DataFrame) -> DataFrame:
    """Cars that each company needs standing in each zone at midnight if none drives there empty.

    A trip takes a car from its pickup zone and leaves it at its drop-off zone ``trip_time`` seconds later,
    where it can serve a pickup at once. Trips need both zone ids; records equal in every column count once.
    """
    start = clock_micros("pickup_datetime")
    known = distinct_rows(valid_trips).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    moves = known.select("hvfhs_license_num", F.inline(F.array(
        F.struct(F.col("PULocationID").alias("LocationID"), start.alias("at"), F.lit(1).alias("pickup")),
        F.struct(F.col("DOLocationID").alias("LocationID"), (start + F.col("trip_time") * 1_000_000).alias("at"), F.lit(0).alias("pickup")))))
    moments = (moves.groupBy("hvfhs_license_num", "LocationID", "at")
               .agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("arrivals"))
               .withColumn("day", F.floor(F.col("at") / DAY_MICROS).cast("int")))
    zone_day = ["hvfhs_license_num", "LocationID", "day"]
    so_far = Window.partitionBy(*zone_day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("missing", F.sum(F.col("pickups") - F.col("arrivals")).over(so_far))
            .groupBy(*zone_day)
            .agg(F.sum("pickups").alias("pickups"), F.sum("arrivals").alias("arrivals"),
                 F.greatest(F.max("missing"), F.lit(0)).alias("cars_at_start"))
            .withColumn("day", F.date_from_unix_date("day"))
            .withColumn("cars_at_end", F.col("cars_at_start") + F.col("arrivals") - F.col("pickups")))


def trips_in_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips each company had under way at one moment, per hour, to size fleets."""
    return trips_in_progress(valid(spark, data_dir))


def pooling_potential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone that could have shared a car, and failed requests that had a partner."""
    return pooling_potential(valid(spark, data_dir), zones(spark, data_dir))


def zone_car_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars needed at midnight and left at the end of the day, per company, zone and day."""
    return zone_car_balance(valid(spark, data_dir))


def demand_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a zone had unusually many or few pickups."""
    return demand_anomalies(valid(spark, data_dir))


TRIPS_IN_PROGRESS_SQL = "WITH " + VALID_TRIPS_SQL + """,
t AS (SELECT hvfhs_license_num AS c, pickup_datetime AS s, pickup_datetime + to_seconds(trip_time) AS e
      FROM (SELECT DISTINCT * FROM valid)),
m AS (SELECT c, ts, sum(d) AS d FROM (SELECT c, s AS ts, 1 AS d FROM t UNION ALL SELECT c, e, -1 FROM t
                                      UNION ALL SELECT DISTINCT c, date_trunc('hour', s), 0 FROM t) GROUP BY 1, 2),
r AS (SELECT c, ts, sum(d) OVER (PARTITION BY c ORDER BY ts) AS n FROM m),
p AS (SELECT c, date_trunc('hour', ts) AS h, max(n) AS peak FROM r GROUP BY 1, 2)
SELECT t.c AS hvfhs_license_num, p.h AS pickup_hour, CAST(count(*) AS BIGINT) AS pickups, CAST(any_value(peak) AS BIGINT) AS peak_trips
FROM t JOIN p ON p.c = t.c AND p.h = date_trunc('hour', t.s) GROUP BY 1, 2"""

POOLING_POTENTIAL_SQL = "WITH " + VALID_TRIPS_SQL + """,
t AS (SELECT PULocationID AS p, DOLocationID AS d, pickup_datetime AS ts,
             coalesce(shared_request_flag = 'Y', false) AND NOT coalesce(shared_match_flag = 'Y', false) AS failed
      FROM (SELECT DISTINCT * FROM valid)
      WHERE PULocationID IN (SELECT LocationID FROM taxi_zones) AND DOLocationID IN (SELECT LocationID FROM taxi_zones)),
n AS (SELECT p, failed, coalesce(ts - lag(ts) OVER w <= INTERVAL 10 MINUTE, false)
                        OR coalesce(lead(ts) OVER w - ts <= INTERVAL 10 MINUTE, false) AS pooled
      FROM t WINDOW w AS (PARTITION BY p, d ORDER BY ts))
SELECT p AS PULocationID, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE pooled) AS BIGINT) AS poolable_trips,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS unmatched_requests,
       CAST(count(*) FILTER (WHERE failed AND pooled) AS BIGINT) AS missed_matches
FROM n GROUP BY 1"""

DEMAND_ANOMALIES_SQL = "WITH " + VALID_TRIPS_SQL + """,
c AS (SELECT PULocationID AS id, date_trunc('hour', pickup_datetime) AS h, count(*) AS n FROM valid
      WHERE PULocationID IS NOT NULL AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-04-01'
      GROUP BY 1, 2),
g AS (SELECT id, h, coalesce(n, 0) AS n FROM (SELECT DISTINCT id FROM c)
      CROSS JOIN (SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-04-01', INTERVAL 1 HOUR)) AS h)
      LEFT JOIN c USING (id, h)),
u AS (SELECT id, h, n, median(n) OVER (PARTITION BY id, dayofweek(h), hour(h)) AS usual FROM g)
SELECT id AS PULocationID, h AS pickup_hour, CAST(n AS BIGINT) AS trips, CAST(usual AS DOUBLE) AS usual,
       (n - usual) / sqrt(greatest(usual, 1)) AS score
FROM u WHERE abs((n - usual) / sqrt(greatest(usual, 1))) > 3"""

ZONE_CAR_BALANCE_SQL = "WITH " + VALID_TRIPS_SQL + """,
t AS (SELECT * FROM (SELECT DISTINCT * FROM valid) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
m AS (SELECT hvfhs_license_num AS c, PULocationID AS z, pickup_datetime AS ts, 1 AS p, 0 AS a FROM t
      UNION ALL SELECT hvfhs_license_num, DOLocationID, pickup_datetime + to_seconds(trip_time), 0, 1 FROM t),
r AS (SELECT *, CAST(ts AS DATE) AS day, sum(p - a) OVER (PARTITION BY c, z, CAST(ts AS DATE) ORDER BY ts) AS missing FROM m)
SELECT c AS hvfhs_license_num, z AS LocationID, day, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(greatest(max(missing), 0) AS BIGINT) AS cars_at_start,
       CAST(greatest(max(missing), 0) + sum(a) - sum(p) AS BIGINT) AS cars_at_end FROM r GROUP BY 1, 2, 3"""
