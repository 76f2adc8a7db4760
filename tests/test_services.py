"""Sessions, last pickups, price index, car balance and summaries on small made-up trips with worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripvane.plans import fleet, services, summaries
from tripvane.plans.common import valid

DAY = dt.datetime(2023, 1, 31)


def at(hours: float = 0, seconds: float = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours, seconds=seconds)


@pytest.fixture(scope="module")
def ride(spark):
    """Builds trips from (company, pickup, seconds, from, to, fare)."""

    def build(*rows: tuple):
        schema = ("hvfhs_license_num string, pickup_datetime timestamp_ntz, trip_time long, PULocationID int, DOLocationID int, "
                  "base_passenger_fare double")
        return spark.createDataFrame(list(rows), schema)
    return build


def test_a_gap_of_the_limit_continues_a_session(spark):
    times = [("A", at(22)), ("A", at(23)), ("A", at(24)), ("A", at(25, 0.000001)), ("A", at(25, 0.000001)), ("B", at(23)), (None, at(1))]
    got = services.base_sessions(spark.createDataFrame(times, "base_num string, pickup_datetime timestamp_ntz"))
    assert_same_rows(got.collect(), [("A", at(22), at(24), 3), ("A", at(25, 0.000001), at(25, 0.000001), 2),
                                     ("B", at(23), at(23), 1), (None, at(1), at(1), 1)])
    # The sessions' slots are cut at full hours; a session may begin anywhere in one.
    times = [("A", at(0, 59 * 60)), ("A", at(1, 59 * 60)), ("A", at(3))]
    got = services.base_sessions(spark.createDataFrame(times, "base_num string, pickup_datetime timestamp_ntz"))
    assert_same_rows(got.collect(), [("A", at(0, 3540), at(1, 3540), 2), ("A", at(3), at(3), 1)])


def test_last_pickup_is_strictly_earlier_and_carried_over(spark, ride):
    high = ride(("X", at(1), 1, 7, 1, 1.0), ("X", at(1), 1, 7, 1, 1.0), ("X", at(5), 1, 7, 1, 1.0), ("Y", at(5, 0.5), 1, 7, 1, 1.0),
                ("Y", at(2), 1, None, 1, 1.0), ("Y", at(2), 1, 9, 1, 1.0))
    rows = [(at(1), 7), (at(1, 1), 7), (at(1, 1), 7), (at(4), 7), (at(5), 7), (at(5, 0.5), 7), (at(5, 0.6), 7), (at(900), 7), (at(3), None), (at(1), 9)]
    legacy = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PUlocationID int")
    seen = [None, at(1), at(1), at(1), at(1), at(5), at(5, 0.5), at(5, 0.5), None, None]
    assert_same_rows(services.last_high_volume_pickup(high, legacy).collect(), [(*row, last) for row, last in zip(rows, seen)])


def test_price_index_compares_with_the_others_only(ride):
    trips = ride(("X", at(8), 1, 1, 2, 30.0), ("X", at(32), 1, 1, 2, 10.0), ("Y", at(8.5), 1, 1, 2, 16.0), ("Z", at(8), 1, 1, 2, 8.0),
                 ("Z", at(9), 1, 1, 2, 99.0), ("Z", at(8), 1, 1, None, 99.0))
    got = services.company_price_index(trips).collect()
    assert_same_rows(got, [("X", 2, 40.0, 24.0, 100 * 40 / 24), ("Y", 1, 16.0, 16.0, 100.0), ("Z", 1, 8.0, 56 / 3, 100 * 8 * 3 / 56)])


def test_cars_wait_for_pickups_and_arrive_next_day(ride):
    # The second pickup in zone 1 takes the car that arrives at that very moment.
    trips = ride(("X", at(8), 3600, 1, 2, 1.0), ("X", at(9), 3600, 2, 1, 1.0), ("X", at(10), 1, 1, 1, 1.0), ("X", at(10), 1, 1, 1, 1.0),
                 ("X", at(23), 7200, 1, 3, 1.0), ("X", at(12), 5, None, 3, 1.0))
    assert_same_rows(fleet.zone_car_balance(trips).collect(), [
        ("X", 1, DAY.date(), 3, 2, 1, 0), ("X", 2, DAY.date(), 1, 1, 0, 0), ("X", 3, at(24).date(), 0, 1, 0, 1)])


def test_small_groups_are_merged_or_withheld(ride):
    def trips(day, start, end, n, first=0):
        return [("X", at(24 * day, first + i), 1, start, end, 2.0 * i) for i in range(n)]

    rows = [*trips(0, 1, 2, 5), *trips(0, 1, 3, 3), *trips(0, 1, None, 2), *trips(0, 4, 1, 4), *trips(0, None, 1, 1), *trips(1, 1, 2, 4)]
    got = summaries.public_trip_release(ride(*rows, rows[0], rows[-1])).collect()
    assert_same_rows(got, [(1, DAY.date(), 1, 2, 5, 4.0), (2, DAY.date(), 1, None, 5, 8 / 5), (3, DAY.date(), None, None, 5, 12 / 5)])


def test_subtotals_tell_totals_from_unknown_boroughs(spark, ride):
    lookup = spark.createDataFrame([(1, "North"), (1, "East")], "LocationID int, borough string")
    got = summaries.fare_subtotals(ride(("X", at(1), 1, 1, 1, 5.0), ("X", at(30), 1, 9, 1, 7.0)), lookup)
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in got.collect()}
    jan, feb = DAY.date().replace(day=1), dt.date(2023, 2, 1)
    assert rows["X", "East", jan, False, False, False] == (1, 5.0)
    assert rows[None, None, None, True, False, True] == (1, 7.0)
    assert rows[None, None, None, True, True, True] == (2, 12.0)
    assert rows[None, None, feb, True, True, False] == (1, 7.0)


def test_stored_routes_answer_any_period(spark, sf001, ride, scratch):
    trips = valid(spark, sf001)
    path = f"{scratch}/routes"
    summaries.store_route_summaries(trips, path)
    periods = [(dt.date(2023, 1, 5), dt.date(2023, 1, 5)), (dt.date(2023, 1, 20), dt.date(2023, 3, 2)), (dt.date(1990, 1, 1), dt.date(1990, 2, 1))]
    got = {(r.first_day, r.last_day): r.routes for r in summaries.distinct_routes_by_period(spark, path, periods).collect()}
    for first, last in periods:
        days = trips.where(F.to_date("pickup_datetime").between(F.lit(first), F.lit(last))).dropna(subset=["PULocationID", "DOLocationID"])
        exact = days.select("PULocationID", "DOLocationID").distinct().count()
        assert abs(got[first, last] - exact) <= 0.05 * exact
    # Loading a date again replaces its summary and leaves the others.
    summaries.store_route_summaries(ride(("X", dt.datetime(2023, 1, 5), 1, 1, 2, 1.0)), path)
    again = {(r.first_day, r.last_day): r.routes for r in summaries.distinct_routes_by_period(spark, path, periods).collect()}
    assert again[periods[0]] == 1 and again[periods[1]] == got[periods[1]]
    by_default = summaries.distinct_routes_by_period(spark, path).collect()
    assert (dt.date(2023, 1, 1), dt.date(2023, 3, 31)) in {(r.first_day, r.last_day) for r in by_default}
