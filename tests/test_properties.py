"""Laws that hold on any input: counts add up, cleaning is idempotent, results do
not depend on partitioning, and the histogram equals a brute-force count."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripvane.operators.cleaning import clean_trips, distinct_rows, valid_trips
from tripvane.operators.histogram import equal_width_histogram
from tripvane.plans import common, reports
from tripvane.sources.files import read_table


def test_class_hour_and_location_counts_sum_to_rows(spark, odd):
    rows = common.merged(spark, odd).cache()
    n = rows.count()
    assert sum(r["count"] for r in reports.trip_class_counts(rows).collect()) == n
    hours = reports.hourly_activity(rows).collect()
    assert sum(r.PUcount for r in hours) == n and sum(r.DOcount for r in hours) == n
    loc = reports.location_activity(rows).collect()
    assert sum(r.PUcount or 0 for r in loc) == n and sum(r.DOcount or 0 for r in loc) == n
    rows.unpersist()


def test_cleaning_is_idempotent(spark, odd):
    once = valid_trips(read_table(spark, odd, "fhvhv_trips"))
    twice = valid_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_unique_zone_lookup_keeps_row_count(spark, odd):
    trips = read_table(spark, odd, "fhvhv_trips")
    zones = read_table(spark, odd, "taxi_zones").dropDuplicates(["LocationID"])
    from tripvane.operators.enrich import merged_rows
    assert merged_rows(trips, zones).count() == clean_trips(trips).count()


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, odd, parts):
    rows = common.merged(spark, odd)
    base = sorted(reports.fare_by_distance(rows).collect(), key=repr)
    split = sorted(reports.fare_by_distance(rows.repartition(parts)).collect(), key=repr)
    assert [r.mile_bin for r in base] == [r.mile_bin for r in split]
    assert all(math.isclose(a.avg_fare, b.avg_fare, rel_tol=1e-9) for a, b in zip(base, split))
    r1 = reports.top_pickup_locations(rows).orderBy("rank").collect()
    r2 = reports.top_pickup_locations(rows.repartition(parts)).orderBy("rank").collect()
    assert r1 == r2


def test_histogram_matches_brute_force(spark, odd):
    rows = common.merged(spark, odd)
    xs = np.array([r.trip_miles for r in rows.select("trip_miles").collect()
                   if r.trip_miles is not None and not math.isnan(r.trip_miles)])
    lo, hi = xs.min(), xs.max()
    w = (hi - lo) / 20
    idx = np.minimum(np.floor((xs - lo) / w), 19).astype(int)
    expected = np.bincount(idx, minlength=20)
    got = reports.distance_histogram(rows).collect()
    assert [r.frequency for r in got] == expected.tolist()
    assert sum(r.frequency for r in got) == len(xs)


def test_histogram_constant_and_infinite_values(spark):
    const = spark.createDataFrame([(3.0,), (3.0,), (None,), (float("nan"),)], "x double")
    rows = equal_width_histogram(F.col("x"), const).collect()
    assert [(r["index"], r.bin, r.upper, r.frequency) for r in rows] == [(0, 3.0, 3.0, 2)]
    bad = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    with pytest.raises(Exception, match="infinite"):
        equal_width_histogram(F.col("x"), bad).collect()


def test_nan_and_infinite_miles_get_null_bin(spark):
    df = spark.createDataFrame([(float("nan"), 5.0), (float("inf"), 7.0), (12.0, 9.0)],
                               "trip_miles double, base_passenger_fare double")
    got = {r.mile_bin: r.avg_fare for r in reports.fare_by_distance(df).collect()}
    assert got == {None: 6.0, 10: 9.0}
    axis = [r.bin_start for r in reports.distance_bin_axis(df).collect()]
    assert axis == [0, 10, 20]  # starts below floor(12) + 10


def test_nan_miles_pass_validity_and_sort_high(spark):
    df = spark.createDataFrame([(float("nan"), 1, 1.0), (None, 1, 1.0), (2.0, 1, 1.0)],
                               "trip_miles double, trip_time bigint, base_passenger_fare double")
    assert valid_trips(df).count() == 2
    s = reports.distance_summary(valid_trips(df)).first()
    assert s["count"] == 2 and math.isnan(s["max"]) and s["min"] == 2.0 and math.isnan(s["mean"])


def test_dedup_keeps_one_copy_of_each_row(spark, odd):
    trips = read_table(spark, odd, "fhvhv_trips")
    out = distinct_rows(trips)
    assert out.count() == out.distinct().count()
    assert trips.subtract(out).count() == 0  # set difference treats NULL as equal to NULL
