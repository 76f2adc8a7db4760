"""Wall-clock time handling: results do not move with the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripvane.functions.trips import (
    calendar_date, duration_minutes, exact_seconds_between, hour_start, week_start,
)
from tripvane.plans import operations


def test_duration_across_spring_change_is_wall_clock(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 50, 0, 900000),
                                     dt.datetime(2023, 3, 12, 3, 10, 1, 100000),
                                     dt.datetime(2023, 3, 12, 2, 30, 15, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
        r = df.select(duration_minutes("a", "b").alias("d"), exact_seconds_between("a", "c").alias("s"),
                      hour_start("c").alias("h"), week_start("c").alias("w"), calendar_date("c").alias("day")).first()
        assert r.d == 80.02  # 01:50:00 to 03:10:01 after cutting fractions: 4801 s
        assert r.s == 2414.6  # 01:50:00.9 to 02:30:15.5 on the wall clock
        assert r.h == dt.datetime(2023, 3, 12, 2, 0)
        assert r.w == dt.date(2023, 3, 6)
        assert r.day == dt.date(2023, 3, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sub_second_ends_are_cut_before_the_difference(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 0, 0, 900000),
                                 dt.datetime(2023, 1, 1, 0, 0, 2, 100000))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(duration_minutes("a", "b")).first()[0] == round(2 / 60, 2)


def test_reports_same_in_any_session_zone(spark, sf0001):
    utc = sorted(operations.zone_hourly_demand_job(spark, sf0001).collect(), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = sorted(operations.zone_hourly_demand_job(spark, sf0001).collect(), key=repr)
        ny_wow = sorted(operations.zone_week_over_week_job(spark, sf0001).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny
    assert sorted(operations.zone_week_over_week_job(spark, sf0001).collect(), key=repr) == ny_wow


def test_hour_start_keeps_ntz_type(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 5, 59, 59),)], "t timestamp_ntz")
    assert dict(df.select(hour_start("t").alias("h")).dtypes)["h"] == "timestamp_ntz"
    assert df.select(F.hour(hour_start("t"))).first()[0] == 5


def test_duration_in_a_zone_is_elapsed_time(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 12, 1, 50), dt.datetime(2023, 3, 12, 3, 10)),
                                (dt.datetime(2023, 11, 5, 1, 10), dt.datetime(2023, 11, 5, 1, 50))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("a", "b", tz="America/New_York")).collect()]
    wall = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert wall == [80.0, 40.0]
    assert got[0] == 20.0
