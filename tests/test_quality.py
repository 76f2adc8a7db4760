"""Quality checks on four made-up trips at the limits of each check, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from tripvane.plans import quality

T = dt.datetime
NAN = float("nan")
LATE_2022, EARLY_2022, APRIL = T(2022, 12, 31, 23, 59, 59), T(2022, 12, 1, 10), T(2023, 4, 1)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [(90.0, 3600, LATE_2022, T(2023, 1, 1, 0, 59, 59), 1, 7), (80.0, 3600, T(2023, 1, 1), T(2023, 1, 1, 1, 5), 1, 2),
            (NAN, 60, APRIL, T(2023, 4, 1, 0, 6, 1), None, 1), (1.0, 600, EARLY_2022, T(2022, 12, 1, 9, 59), 7, None)]
    return spark.createDataFrame(rows, "trip_miles double, trip_time long, pickup_datetime timestamp_ntz, "
                                       "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int")


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (2, "B"), (3, "c"), (4, "z")], "LocationID int, zone string")


def test_speeds_above_the_limit_or_unknown(trips):
    assert_same_rows(quality.speed_outliers(trips).select("trip_miles", "speed_mph").collect(), [(90.0, 90.0), (NAN, NAN)])


def test_clock_gaps_above_five_minutes_either_way(trips):
    assert_same_rows(quality.duration_mismatch(trips).select("trip_time", "gap_seconds").collect(), [(60, 301), (600, -660)])


def test_trips_outside_the_period(trips):
    assert_same_rows(quality.out_of_span_trips(trips).collect(),
                     [(dt.date(2022, 12, 1), 2, EARLY_2022, LATE_2022), (dt.date(2023, 4, 1), 1, APRIL, APRIL)])


def test_unknown_repeated_and_idle_zones(trips, zones):
    assert_same_rows(quality.unknown_zone_trips(trips, zones).collect(),
                     [("pickup", None, 1), ("pickup", 7, 1), ("dropoff", 7, 1), ("dropoff", None, 1)])
    assert_same_rows(quality.duplicate_zone_ids(zones).collect(), [(2, 2, ["B", "b"])])
    assert_same_rows(quality.idle_zones(trips, zones).collect(), [(3, "c"), (4, "z")])
