"""A hand-sized case with known answers: bin edges, the 30-mile threshold,
midnight, an unknown zone, a trip ending before it starts, zero miles, zero
time, a refund, NULL miles, and a repeated zone id. The rows are made up for
this test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripvane.operators.cleaning import clean_trips, valid_trips
from tripvane.operators.enrich import enrich_trips
from tripvane.plans import maps, reports

T = dt.datetime


@pytest.fixture(scope="module")
def edge_trips(spark):
    rows = [
        (1, T(2024, 1, 1, 8, 0), T(2024, 1, 1, 8, 10, 30), 1, 2, 2.5, 630, 12.0, "N", "N"),
        (2, T(2024, 1, 1, 8, 50), T(2024, 1, 1, 9, 20, 20), 1, 3, 10.0, 1820, 30.0, "Y", "Y"),
        (3, T(2024, 1, 1, 23, 40), T(2024, 1, 2, 0, 25, 40), 2, 1, 30.0, 2740, 80.0, "Y", "N"),
        (4, T(2024, 1, 1, 9, 0), T(2024, 1, 1, 10, 0), 2, 264, 42.5, 3600, 100.0, "N", "Y"),
        (5, T(2024, 1, 1, 9, 30), T(2024, 1, 1, 9, 29), 3, 3, 7.5, 60, 18.0, "Y", None),
        (6, T(2024, 1, 1, 12, 0), T(2024, 1, 1, 12, 5), 1, 2, 0.0, 300, 9.0, "N", "N"),
        (7, T(2024, 1, 1, 12, 0), T(2024, 1, 1, 12, 5), 1, 2, 1.0, 0, 9.0, "N", "N"),
        (8, T(2024, 1, 1, 12, 0), T(2024, 1, 1, 12, 5), 1, 2, 1.0, 300, -5.0, "N", "N"),
        (9, T(2024, 1, 1, 12, 0), T(2024, 1, 1, 12, 5), 1, 2, None, 300, 9.0, "N", "N"),
    ]
    schema = ("trip_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "PULocationID int, DOLocationID int, trip_miles double, trip_time bigint, "
              "base_passenger_fare double, shared_request_flag string, shared_match_flag string")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def edge_zones(spark):
    rows = [(1.0, 2.0, "Alpha", 1, "North"), (1.0, 2.0, "Beta", 2, "North"),
            (1.0, 2.0, "Gamma East", 3, "South"), (1.0, 2.0, "Gamma West", 3, "South"),
            (1.0, 2.0, "Delta", 4, "South")]
    return spark.createDataFrame(rows, "Shape_Leng double, Shape_Area double, zone string, LocationID int, borough string")


@pytest.fixture(scope="module")
def cleaned(edge_trips):
    return clean_trips(edge_trips)


def test_validity_keeps_trips_one_to_five(edge_trips):
    assert sorted(r.trip_id for r in valid_trips(edge_trips).collect()) == [1, 2, 3, 4, 5]


def test_duration_minutes(cleaned):
    got = {r.trip_id: r.duration for r in cleaned.collect()}
    assert got == {1: 10.5, 2: 30.33, 3: 45.67, 4: 60.0, 5: -1.0}


def test_zone_lookups_multiply_repeated_ids(cleaned, edge_zones):
    rows = enrich_trips(cleaned, edge_zones).collect()
    assert len(rows) == 9
    per_trip = {}
    for r in rows:
        per_trip[r.trip_id] = per_trip.get(r.trip_id, 0) + 1
    assert per_trip == {1: 1, 2: 2, 3: 1, 4: 1, 5: 4}
    trip4 = [r for r in rows if r.trip_id == 4][0]
    assert trip4.PU_zone == "Beta" and trip4.DO_zone is None and trip4.DO_ShapeLength is None
    assert {"PU_ShapeLength", "PU_ShapeArea", "PU_zone", "PU_borough",
            "DO_ShapeLength", "DO_ShapeArea", "DO_zone", "DO_borough"} <= set(rows[0].asDict())


def test_fare_by_distance(cleaned):
    got = [(r.mile_bin, r.avg_fare) for r in reports.fare_by_distance(cleaned).collect()]
    assert got == [(0, 15.0), (10, 30.0), (30, 80.0), (40, 100.0)]


def test_distance_bin_axis(cleaned):
    assert [r.bin_start for r in reports.distance_bin_axis(cleaned).orderBy("bin_start").collect()] == [
        0, 10, 20, 30, 40, 50]


def test_shared_ride_report(cleaned):
    r = reports.shared_ride_report(cleaned).first()
    assert (r.total_trips, r.shared_requests, r.shared_matches, r.successful_shared) == (5, 3, 2, 1)
    assert r.request_pct == pytest.approx(60.0)
    assert r.not_requested_pct == pytest.approx(40.0)
    assert r.effectiveness_pct == pytest.approx(33.333333, abs=1e-6)
    assert r.success_ratio == pytest.approx(0.5)
    assert r.unsuccessful_ratio == pytest.approx(0.5)


def test_trip_classes(cleaned):
    got = {r.trip_type: r["count"] for r in reports.trip_class_counts(cleaned).collect()}
    assert got == {"Short Trip (<= 30 miles)": 4, "Long Trip (> 30 miles)": 1}


def test_distance_summary(cleaned):
    r = reports.distance_summary(cleaned).first()
    assert r["count"] == 5 and r["mean"] == pytest.approx(18.5)
    assert r["stddev"] == pytest.approx(17.011026, abs=1e-6)
    assert (r["min"], r["max"]) == (2.5, 42.5)


def test_distance_histogram(cleaned):
    rows = reports.distance_histogram(cleaned).collect()
    assert [r["index"] for r in rows] == list(range(20))
    assert all(r.bin == pytest.approx(2.5 + 2.0 * r["index"]) for r in rows)
    assert rows[19].upper == 42.5
    freq = {r["index"]: r.frequency for r in rows}
    assert {i for i, f in freq.items() if f} == {0, 2, 3, 13, 19}
    assert sum(freq.values()) == 5


def test_location_activity(cleaned):
    got = {r.LocationID: (r.PUcount, r.DOcount) for r in reports.location_activity(cleaned).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (1, 2), 264: (None, 1)}


def test_hourly_activity(cleaned):
    got = [(r.hour, r.PUcount, r.DOcount) for r in reports.hourly_activity(cleaned).collect()]
    assert got == [(0, 0, 1), (8, 2, 1), (9, 2, 2), (10, 0, 1), (23, 1, 0)]


def test_pickup_heat_scales_between_counts(cleaned, edge_zones):
    heat = maps.zone_heat(edge_zones, reports.location_activity(cleaned), "PUcount").collect()
    got = sorted((r.LocationID, r.heat) for r in heat)
    assert got == [(1, 1.0), (2, 1.0), (3, 0.0), (3, 0.0), (4, -1.0)]


def test_top_pickup_ranks_break_ties_by_id(cleaned):
    rows = reports.top_pickup_locations(cleaned).orderBy("rank").collect()
    assert [(r.rank, r.LocationID) for r in rows] == [(1, 1), (2, 2), (3, 3), (4, 264)]
    top2 = reports.top_pickup_locations(cleaned, k=2).orderBy("rank").collect()
    assert [(r.rank, r.LocationID) for r in top2] == [(1, 1), (2, 2)]


def test_flags_count_only_exact_y(spark):
    # Made-up flags with lower case, blanks and NULL.
    rows = [("Y", "Y"), ("y", "Y"), (" Y", "N "), (None, "Y"), ("Y", None)]
    df = spark.createDataFrame(rows, "shared_request_flag string, shared_match_flag string")
    r = reports.shared_ride_report(df).first()
    assert (r.shared_requests, r.shared_matches, r.successful_shared) == (2, 3, 1)


def test_empty_input(spark, edge_trips):
    empty = edge_trips.where(F.lit(False))
    assert reports.fare_by_distance(empty).count() == 0
    assert reports.distance_bin_axis(empty).count() == 0
    assert reports.distance_histogram(empty).count() == 0
    s = reports.distance_summary(empty).first()
    assert s["count"] == 0 and s["mean"] is None
    r = reports.shared_ride_report(empty).first()
    assert r.total_trips == 0 and r.request_pct is None and r.effectiveness_pct == 0.0 and r.success_ratio is None


def test_repeated_zone_ids_can_be_refused(cleaned, edge_zones):
    from tripvane.operators.enrich import RepeatedZoneIds
    with pytest.raises(RepeatedZoneIds, match=r"\[3\]"):
        enrich_trips(cleaned, edge_zones, require_unique_zones=True)
    assert enrich_trips(cleaned, edge_zones.where("zone != 'Gamma West'"), require_unique_zones=True).count() == 5


def test_edge_labels_have_two_decimals(spark):
    from tripvane.functions.trips import edge_label
    rng = random.Random(1)
    edges = [2.5, 10.0, 438.75347, 0.125, 0.375, 2.675, 1.005, 0.0, 99.995, 99.999, -0.5, 1e9 + 0.125]
    edges += [i / 8 for i in range(200)] + [round(rng.uniform(0, 900), 3) for _ in range(2000)] + [rng.uniform(0, 1e6) for _ in range(500)]
    df = spark.createDataFrame([(x,) for x in edges], "x double")
    assert [r[0] for r in df.select(edge_label("x")).collect()] == [f"{x:.2f}" for x in edges]


def test_nan_miles_fall_through_to_long(spark):
    df = spark.createDataFrame([(float("nan"),), (30.0,), (30.000001,)], "trip_miles double")
    got = {r.trip_type: r["count"] for r in reports.trip_class_counts(df).collect()}
    assert got == {"Short Trip (<= 30 miles)": 1, "Long Trip (> 30 miles)": 2}


def test_null_timestamps_keep_their_own_hour_rows(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 0, 5), None), (None, T(2024, 1, 1, 0, 9))],
                               "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = sorted((r.hour is None, r.hour, r.PUcount, r.DOcount) for r in reports.hourly_activity(df).collect())
    assert got == [(False, 0, 1, 1), (True, None, 0, 1), (True, None, 1, 0)]


def test_equal_heat_bounds_scale_to_zero(spark, edge_zones):
    activity = spark.createDataFrame([(1, 4, None), (2, 4, 1), (None, None, 3)],
                                     "LocationID int, PUcount long, DOcount long")
    got = sorted((r.LocationID, r["count"], r.heat) for r in maps.zone_heat(edge_zones, activity, "PUcount").collect())
    assert got == [(1, 4, 0.0), (2, 4, 0.0), (3, None, 0.0), (3, None, 0.0), (4, None, 0.0)]


def test_histogram_labels_have_two_decimals(spark):
    rows = spark.createDataFrame([(0.5,), (1.25,), (40.5,)], "trip_miles double")
    got = [(r["index"], r.label, r.frequency) for r in reports.distance_histogram_labels(rows, buckets=4).orderBy("index").collect()]
    assert got == [(0, "0.50", 2), (1, "10.50", 0), (2, "20.50", 0), (3, "30.50", 1)]
