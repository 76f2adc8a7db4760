"""Properties on generated trips (made up for these tests): the Spark results equal
plain-Python computations of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripvane.functions.trips import duration_minutes, hour_start, is_valid_trip
from tripvane.operators.histogram import equal_width_histogram
from tripvane.plans import reports

SCHEMA = ("PULocationID int, DOLocationID int, trip_miles double, trip_time bigint, "
          "base_passenger_fare double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6), st.just(264))
miles = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(30.0),
                  st.floats(min_value=-5, max_value=200, allow_nan=False))
times = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2023, 12, 31))
trip = st.tuples(ids, ids, miles, st.one_of(st.none(), st.integers(-10, 5000)),
                 st.one_of(st.none(), st.floats(min_value=-20, max_value=300, allow_nan=False)),
                 times, st.timedeltas(min_value=dt.timedelta(hours=-2), max_value=dt.timedelta(days=2)))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(pu, do, m, t, f, start, start + d) for pu, do, m, t, f, start, d in rows]
    return spark.createDataFrame(data, SCHEMA)


def _valid(row):
    pu, do, m, t, f, start, end = row
    return all(v is not None for v in (m, t, f)) and t > 0 and f > 0 and (math.isnan(m) or m > 0)


@SETTINGS
@given(rows=st.lists(trip, max_size=40))
def test_validity_and_duration(spark, rows):
    df = _frame(spark, rows)
    got = df.where(is_valid_trip()).select(duration_minutes().alias("d")).collect()
    data = [(pu, do, m, t, f, s, s + d) for pu, do, m, t, f, s, d in rows]
    expected = []
    for r in data:
        if _valid(r):
            secs = int((r[6].replace(microsecond=0) - r[5].replace(microsecond=0)).total_seconds())
            minutes = (Decimal(secs) / Decimal(60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            expected.append(float(minutes))
    assert sorted(r.d for r in got) == sorted(expected)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.just(float("nan")),
                                 st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), max_size=50))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = sorted(equal_width_histogram(df["x"], df).collect(), key=lambda r: r["index"])
    xs = [v for v in values if v is not None and not math.isnan(v)]
    if not xs:
        assert rows == []
        return
    lo, hi = min(xs), max(xs)
    assert rows[0].bin == lo and rows[-1].upper == hi
    assert sum(r.frequency for r in rows) == len(xs)
    if lo == hi:
        assert len(rows) == 1
        return
    w = (hi - lo) / 20
    expected = collections.Counter(min(math.floor((x - lo) / w), 19) for x in xs)
    assert {r["index"]: r.frequency for r in rows if r.frequency} == dict(expected)


@SETTINGS
@given(rows=st.lists(trip, max_size=40))
def test_location_counts_keep_null_ids_apart(spark, rows):
    df = _frame(spark, rows)
    got = {(r.LocationID, r.PUcount is None, r.DOcount is None): (r.PUcount, r.DOcount)
           for r in reports.location_activity(df).collect()}
    pu = collections.Counter(r[0] for r in rows)
    do = collections.Counter(r[1] for r in rows)
    expected = {}
    for k in set(pu) | set(do):
        if k is None:
            if pu[None]:
                expected[(None, False, True)] = (pu[None], None)
            if do[None]:
                expected[(None, True, False)] = (None, do[None])
        else:
            p, d = pu.get(k) or None, do.get(k) or None
            expected[(k, p is None, d is None)] = (p, d)
    assert got == expected


@SETTINGS
@given(stamps=st.lists(times, min_size=1, max_size=20))
def test_hour_start_is_wall_clock(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = sorted(r[0] for r in df.select(hour_start("t")).collect())
    assert got == sorted(t.replace(minute=0, second=0, microsecond=0) for t in stamps)
