"""Fleet reports, the column profile, the reporting run and CSV exports on hand-worked rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tripvane.functions.trips import edge_label
from tripvane.plans import fleet, quality, reporting_run
from tripvane.plans.common import shapes, trips, zones
from tripvane.sources.files import read_csv_by_name, read_parquet
from tripvane.sources.schemas import SchemaMismatch

TRIPS = ("hvfhs_license_num string, pickup_datetime timestamp_ntz, trip_time bigint, PULocationID int, DOLocationID int, "
         "shared_request_flag string, shared_match_flag string")


def at(hour: int, minute: int, second: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, 2, hour, minute, second, micros)


@pytest.fixture(scope="module")
def few_trips(spark):
    return spark.createDataFrame([
        ("A", at(8, 0), 600, 1, 2, "Y", "N"), ("A", at(8, 0), 600, 1, 2, "Y", "N"),
        ("A", at(8, 10), 7800, 1, 2, "N", "N"), ("A", at(10, 5), 60, 1, 2, "Y", None),
        ("A", at(10, 15, 0, 1), 60, 1, 2, "N", "N"), ("B", at(10, 25), 60, 1, 2, "Y", "Y"),
        ("B", at(10, 26), 60, 2, 1, "Y", "N"), ("B", at(10, 26), 60, 2, 9, "Y", "N")], TRIPS)


def test_trips_in_progress(few_trips):
    got = {(r.hvfhs_license_num, r.pickup_hour.hour): (r.pickups, r.peak_trips)
           for r in fleet.trips_in_progress(few_trips).collect()}
    assert got == {("A", 8): (2, 1), ("A", 10): (2, 2), ("B", 10): (3, 2)}


def test_pooling_potential(spark, few_trips):
    lookup = spark.createDataFrame([(1,), (2,), (2,)], "LocationID int")
    got = {r[0]: tuple(r)[1:] for r in fleet.pooling_potential(few_trips, lookup).collect()}
    # 8:00 and 8:10 are partners, 10:15:00.000001 and 10:25 too; 10:05 misses the next trip by a microsecond.
    assert got == {1: (5, 4, 2, 1), 2: (1, 0, 1, 0)}


def test_demand_anomalies(spark):
    rows = [(dt.datetime(2023, 1, day, 9, minute), 5) for day in (2, 9, 16) for minute in range(4)]
    rows += [(dt.datetime(2023, 1, 23, 9, minute), 5) for minute in range(16)] + [(dt.datetime(2023, 2, 1), 5)]
    frame = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, PULocationID int")
    got = fleet.demand_anomalies(frame, dt.date(2023, 1, 1), dt.date(2023, 1, 29)).collect()
    assert [tuple(r) for r in got] == [(5, dt.datetime(2023, 1, 23, 9), 16, 4.0, 6.0)]


def test_column_profile(spark):
    rows = [(1.5, "a", None), (-0.0, "a ", None), (0.0, "A", None), (float("nan"), None, None), (float("nan"), "a", None)]
    frame = spark.createDataFrame(rows, "x double, `odd name` string, n int")
    got = {r.column_name: tuple(r)[2:] for r in quality.column_profile(frame, "t").collect()}
    assert got == {"x": (5, 0, 3, 2, 0.0, 1.5), "odd name": (5, 1, 3, 2, None, None), "n": (5, 5, 0, 0, None, None)}
    assert {tuple(r)[2:] for r in quality.column_profile(frame.limit(0), "t").collect()} == {(0, 0, 0, 0, None, None)}


def test_reporting_run_stores_and_lists_figures(spark, odd, scratch):
    for _ in range(2):
        got = reporting_run.run_reports(spark, trips(spark, odd), zones(spark, odd), shapes(spark, odd), scratch)
    fares = {(str(r.mile_bin) if r.mile_bin is not None else None, "avg_fare", r.avg_fare)
             for r in read_parquet(spark, f"{scratch}/fare_by_distance").collect()}
    assert {(r.item, r.measure, r.value) for r in got.where("report = 'fare_by_distance'").collect()} == fares
    total = got.where("report = 'shared_ride_report' AND measure = 'total_trips' AND item IS NULL").first().value
    assert total == read_parquet(spark, f"{scratch}/merged_trips").count()
    assert got.where("report = 'distance_histogram'").count() == 20
    rounded = spark.createDataFrame([(0.015,), (2.5,), (None,)], "x double").select(edge_label("x")).collect()
    assert [r[0] for r in rounded] == ["0.01", "2.50", None]


def test_csv_exports_are_bound_by_header(spark, tmp_path):
    schema = spark.createDataFrame([], "id int, name string, size double").schema
    (tmp_path / "a.csv").write_text('ID,name,Size\n1," Zoë ""x"", y\n/ \\ ",0.1\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("size,extra,id,NAME\n1e300,z,2,b\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_csv_by_name(spark, str(tmp_path), schema).collect())
    assert got == [(1, ' Zoë "x", y\n/ \\ ', 0.1), (2, "b", 1e300)]
    (tmp_path / "b.csv").write_text("size,id,name\nmany,2,b\n", encoding="utf-8")
    with pytest.raises(PySparkException):
        read_csv_by_name(spark, str(tmp_path), schema).collect()
    (tmp_path / "b.csv").write_text("id,name\n2,b\n", encoding="utf-8")
    with pytest.raises(SchemaMismatch):
        read_csv_by_name(spark, str(tmp_path), schema)
