"""Operational reports on five made-up trips and three made-up legacy trips, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from tripvane.plans import etl, operations as ops

T, D = dt.datetime, dt.date
JAN, FEB = D(2023, 1, 1), D(2023, 2, 1)
# The Mondays on which most of the trips begin.
MON, NEXT = D(2023, 1, 2), D(2023, 1, 9)

TRIP_COLUMNS = (
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, request_datetime timestamp_ntz, "
    "pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_miles double, trip_time long, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, congestion_surcharge double, airport_fee double, "
    "tips double, driver_pay double, shared_request_flag string, shared_match_flag string, wav_request_flag string, "
    "wav_match_flag string")
TRIPS = [
    ("HV1", "B00001", " b00001", T(2023, 1, 2, 8, 4), T(2023, 1, 2, 8, 10), 1, 2, 2.0, 600,
     10.0, 1.0, 0.0, 0.0, 0.0, None, 2.0, 8.0, "Y", "Y", "N", "N"),
    ("HV1", "B00001", None, T(2023, 1, 2, 8, 48), T(2023, 1, 2, 8, 50), 1, 3, 4.0, 1200,
     20.0, 0.0, 0.0, 0.0, 0.0, 2.5, 0.0, 15.0, "Y", "N", "Y", "Y"),
    ("HV1", "B00001", "B00002", T(2023, 1, 9, 8, 59), T(2023, 1, 9, 9), 1, 1, 10.0, 1800,
     30.0, None, 0.0, 0.0, 0.0, 2.5, 3.0, 20.0, "N", "N", "N", "Y"),
    ("HV2", "B00001", None, T(2023, 1, 9, 7, 50), T(2023, 1, 9, 8), 2, 1, 5.0, 3600,
     40.0, 5.0, 0.0, 0.0, 0.0, 0.0, 4.0, 30.0, "N", "Y", "Y", "N"),
    ("HV2", "b00001 ", None, T(2023, 2, 7, 23, 59, 29, 500000), T(2023, 2, 7, 23, 59, 59, 500000), None, 9, 1.0, 60,
     5.0, None, None, None, None, None, None, None, None, None, None, None),
]
LEGACY = [("b00001 ", T(2023, 1, 2, 10), 1, 1), ("B00001", T(2023, 1, 2, 11), 1, None), ("B00009", T(2023, 2, 1), None, None)]


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(TRIPS, TRIP_COLUMNS)


@pytest.fixture(scope="module")
def legacy(spark):
    return spark.createDataFrame(LEGACY, "dispatching_base_num string, pickup_datetime timestamp_ntz, PUlocationID int, SR_Flag int")


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "LocationID int, borough string")


@pytest.mark.parametrize("report, expected", [
    (ops.zone_hourly_demand, [(1, T(2023, 1, 2, 8), 2), (1, T(2023, 1, 9, 9), 1), (2, T(2023, 1, 9, 8), 1),
                              (None, T(2023, 2, 7, 23), 1)]),
    (ops.company_monthly_summary, [("HV1", JAN, 3, 16.0, 60.0, 5.0, 43.0), ("HV2", JAN, 1, 5.0, 40.0, 4.0, 30.0),
                                   ("HV2", FEB, 1, 1.0, 5.0, None, None)]),
    (ops.driver_pay_share, [("HV1", 3, 71.0, 43.0, 43 / 71), ("HV2", 2, 54.0, 30.0, 30 / 54)]),
    (ops.tip_rate_by_zone, [(1, 3, 2, 2 / 3, 15.0), (2, 1, 1, 1.0, 10.0), (None, 1, 0, 0.0, None)]),
    (ops.airport_daily_trips, [(MON, 1, 2.5), (NEXT, 1, 2.5)]),
    (ops.request_wait_by_zone, [(1, 3, 3.0), (2, 1, 10.0), (None, 1, 0.5)]),
    (ops.accessible_ride_report, [("HV1", 3, 1, 2, 1, 100 / 3, 100.0), ("HV2", 2, 1, 0, 0, 50.0, 0.0)]),
    (ops.shared_ride_by_zone, [(1, 3, 2, 1, 200 / 3, 50.0), (2, 1, 0, 0, 0.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)]),
    (ops.shared_ride_by_hour, [(8, 3, 2, 1, 200 / 3, 50.0), (9, 1, 0, 0, 0.0, 0.0), (23, 1, 0, 0, 0.0, 0.0)]),
    (ops.peak_hour_per_zone, [(1, 8, 2, 3), (2, 8, 1, 1), (None, 23, 1, 1)]),
    (ops.daily_trips_running_total, [("HV1", MON, 2, 2), ("HV1", NEXT, 1, 3), ("HV2", NEXT, 1, 1), ("HV2", D(2023, 2, 7), 1, 2)]),
    (ops.zone_week_over_week, [(1, MON, 2, 0, 2), (1, NEXT, 1, 2, -1), (2, NEXT, 1, 0, 1), (None, D(2023, 2, 6), 1, 0, 1)]),
    (ops.fare_per_mile_by_hour, [(8, 3, 6.0), (9, 1, 3.0), (23, 1, 5.0)]),
    (ops.hourly_speed_profile, [(8, 3, 11 / 1.5, 29 / 3), (9, 1, 20.0, 20.0), (23, 1, 60.0, 60.0)]),
    (ops.base_dispatch_gap, [("HV1", JAN, 3, 1, 1, 0.5), ("HV2", JAN, 1, 1, 0, None), ("HV2", FEB, 1, 1, 0, None)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_reports_of_trips(trips, report, expected):
    assert_same_rows(report(trips).collect(), expected)


@pytest.mark.parametrize("report, expected", [
    (ops.borough_flows, [("North", "North", 3, 80.0, 17 / 3), ("North", "South", 1, 20.0, 4.0), (None, None, 1, 5.0, 1.0)]),
    (ops.fare_components_by_borough, [("North", 4, 100.0, 6.0, 0.0, 0.0, 0.0, 5.0, 9.0), (None, 1, 5.0, *[None] * 6)]),
    (ops.borough_hourly_pickups, [("North", 8, 3), ("North", 9, 1), (None, 23, 1)]),
    (ops.top_zones_per_borough, [("North", 1, 1, 3), ("North", 2, 2, 1)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_reports_by_borough(trips, zones, report, expected):
    assert_same_rows(report(trips, zones).collect(), expected)


@pytest.mark.parametrize("report, expected", [
    (ops.for_hire_daily_volume, [(MON, "high_volume", 2), (NEXT, "high_volume", 2), (D(2023, 2, 7), "high_volume", 1),
                                 (MON, "legacy", 2), (FEB, "legacy", 1)]),
    (ops.base_monthly_activity, [("B00001", JAN, 4, 2), ("B00001", FEB, 1, 0), ("B00009", FEB, 0, 1)]),
    (ops.hv_legacy_zone_share, [(1, 3, 2, 0.6), (2, 1, 0, 1.0)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_reports_of_both_services(trips, legacy, report, expected):
    assert_same_rows(report(trips, legacy).collect(), expected)


def test_shared_share_of_legacy_trips(legacy):
    assert_same_rows(ops.legacy_shared_share(legacy).collect(), [("B00001", JAN, 2, 1, 50.0), ("B00009", FEB, 1, 0, 0.0)])


def test_weekday_profile_averages_over_all_days(trips):
    rows = ops.weekday_hour_profile(trips, MON, D(2023, 1, 15)).collect()
    assert len(rows) == 168
    assert_same_rows([row for row in rows if row.trips], [(1, 8, 3, 1.5), (1, 9, 1, 0.5)])


def test_zone_names_keep_line_breaks(spark, scratch):
    rows = [(1, "Old\nTown, \"East\"", "North"), (2, " blank ", "")]
    lookup = spark.createDataFrame(rows, "LocationID int, zone string, borough string")
    assert_same_rows(etl.clean_zones_to_csv(spark, lookup, f"{scratch}/zones", num_files=2).collect(), rows)


def test_a_broken_trip_row_stops_the_job(spark, scratch):
    trips = spark.createDataFrame([("HV1\nHV2", 1)], "hvfhs_license_num string, PULocationID int")
    with pytest.raises(Exception, match="MALFORMED"):
        etl.convert_trips_to_csv(spark, trips, f"{scratch}/trips").collect()
