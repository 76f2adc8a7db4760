"""Streaming jobs over trip files landing in a folder: the final sinks equal
the batch results whatever the micro-batch split, restarts included."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows
from tripvane.operators.cleaning import distinct_rows
from tripvane.operators.enrich import merged_rows
from tripvane.plans import operations, reports
from tripvane.operators.cleaning import valid_trips
from tripvane.sources.files import read_table, stream_source_path
from tripvane.sources.schemas import LEGACY_TRIP_SCHEMA, TRIP_SCHEMA
from tripvane.streaming import jobs


def _land(spark, trips, folder, parts, start=0):
    """Write ``trips`` as ``parts`` files named in arrival order.

    Rows go to files by a hash of the whole row, so every file mixes early
    and late pickups and exact copies land together.
    """
    os.makedirs(folder, exist_ok=True)
    bucket = F.pmod(F.xxhash64(*trips.columns), F.lit(parts))
    pieces = [trips.where(bucket == i) for i in range(parts)]
    for i, piece in enumerate(pieces):
        tmp = f"{folder}/../staging-{start + i}"
        piece.coalesce(1).write.mode("overwrite").parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                os.rename(os.path.join(tmp, f), os.path.join(folder, f"part-{start + i:03d}.parquet"))


def test_ingest_with_restart_equals_merged(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    zones = read_table(spark, odd, "taxi_zones")
    half = F.pmod(F.xxhash64(*trips.columns), F.lit(2))
    halves = [trips.where(half == 0), trips.where(half == 1)]
    landing = f"{scratch}/landing"
    _land(spark, halves[0], landing, 3)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    first = jobs.ingest_trips(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1), zones, sink, ck)
    assert first.count() == merged_rows(halves[0], zones).count()
    _land(spark, halves[1], landing, 2, start=3)
    again = jobs.ingest_trips(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=2), zones, sink, ck)
    expected = merged_rows(trips, zones)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    rerun = jobs.ingest_trips(spark, jobs.trip_stream(spark, landing), zones, sink, ck)
    assert rerun.count() == expected.count()


def test_dedup_drops_late_repeats(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    landing = f"{scratch}/landing"
    _land(spark, trips, landing, 2)
    _land(spark, trips.limit(50), landing, 1, start=2)
    out = jobs.dedup_trips(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1),
                           f"{scratch}/sink", f"{scratch}/ck")
    expected = distinct_rows(trips)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_live_aggregates_equal_batch(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    landing = f"{scratch}/landing"
    _land(spark, trips, landing, 4)
    stream = jobs.trip_stream(spark, landing, max_files_per_trigger=1)
    hourly = jobs.zone_hourly_pickups(spark, stream, f"{scratch}/h", f"{scratch}/hck")
    assert_same_rows(hourly.collect(), operations.zone_hourly_demand(valid_trips(trips)).collect())
    stream = jobs.trip_stream(spark, landing, max_files_per_trigger=1)
    loc = jobs.location_activity(spark, stream, f"{scratch}/l", f"{scratch}/lck")
    assert_same_rows(loc.collect(), reports.location_activity(valid_trips(trips)).collect())
    stream = jobs.trip_stream(spark, landing, max_files_per_trigger=2)
    rev = jobs.company_daily_revenue(spark, stream, f"{scratch}/r", f"{scratch}/rck")
    assert rev.count() == valid_trips(trips).select("hvfhs_license_num", "pickup_datetime").selectExpr(
        "hvfhs_license_num", "to_date(pickup_datetime)").distinct().count()


def test_quarantine_stream(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    landing = f"{scratch}/landing"
    _land(spark, trips, landing, 3)
    cleaned, quarantined = jobs.quarantine_trips(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1),
                                                 f"{scratch}/q", f"{scratch}/qck")
    assert cleaned.count() == valid_trips(trips).count()
    assert cleaned.count() + quarantined.count() == trips.count()


def test_live_counts_survive_a_restart_with_new_files(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    half = F.pmod(F.xxhash64(*trips.columns), F.lit(2))
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/h", f"{scratch}/hck"
    _land(spark, trips.where(half == 0), landing, 2)
    jobs.zone_hourly_pickups(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1), sink, ck)
    _land(spark, trips.where(half == 1), landing, 2, start=2)
    again = jobs.zone_hourly_pickups(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1), sink, ck)
    assert_same_rows(again.collect(), operations.zone_hourly_demand(valid_trips(trips)).collect())


def test_streams_over_an_empty_folder_return_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    stream = jobs.trip_stream(spark, f"{scratch}/empty")
    assert jobs.dedup_trips(spark, stream, f"{scratch}/d", f"{scratch}/dck").count() == 0
    stream = jobs.trip_stream(spark, f"{scratch}/empty")
    assert jobs.zone_hourly_pickups(spark, stream, f"{scratch}/h", f"{scratch}/hck").count() == 0


def test_continuous_run_picks_up_new_files(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    half = F.pmod(F.xxhash64(*trips.columns), F.lit(2))
    landing = f"{scratch}/landing"
    _land(spark, trips.where(half == 0), landing, 1)
    job = jobs.dedup_stream(spark, jobs.trip_stream(spark, landing), f"{scratch}/sink", f"{scratch}/ck")
    query = jobs.run_every(job, "1 second")
    try:
        query.processAllAvailable()
        _land(spark, trips.where(half == 1), landing, 1, start=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == distinct_rows(trips).count()


def test_compacted_changelog_reads_the_same(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    half = F.pmod(F.xxhash64(*trips.columns), F.lit(2))
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/h", f"{scratch}/hck"
    _land(spark, trips.where(half == 0), landing, 2)
    job = jobs.zone_hourly_pickups_stream(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1), sink, ck)
    jobs.run_available(job)
    job.compact()
    _land(spark, trips.where(half == 1), landing, 2, start=2)
    job = jobs.zone_hourly_pickups_stream(spark, jobs.trip_stream(spark, landing, max_files_per_trigger=1), sink, ck)
    out = jobs.run_available(job)
    assert_same_rows(out.collect(), operations.zone_hourly_demand(valid_trips(trips)).collect())


def test_single_file_tables_stream_from_any_path_form(spark, odd):
    path = f"{odd}/fhvhv_trips.parquet"
    for form in (path, f"file://{path}"):
        assert stream_source_path(spark, form) == (form.rpartition("/")[0], "fhvhv_trips.parquet")
    assert stream_source_path(spark, f"file://{odd}") == (f"file://{odd}", None)


def test_dedup_takes_both_zeros_as_one(spark, odd, scratch):
    row = read_table(spark, odd, "fhvhv_trips").limit(1)
    both = row.withColumn("tips", F.lit(0.0)).union(row.withColumn("tips", F.lit(-0.0)))
    both.coalesce(1).write.parquet(f"{scratch}/landing")
    out = jobs.dedup_trips(spark, jobs.trip_stream(spark, f"{scratch}/landing"), f"{scratch}/sink", f"{scratch}/ck")
    assert out.count() == 1


def test_interrupted_compaction_changes_nothing(spark, odd, scratch):
    trips, landing, sink = read_table(spark, odd, "fhvhv_trips"), f"{scratch}/landing", f"{scratch}/sink"

    def job():
        stream = jobs.trip_stream(spark, landing, max_files_per_trigger=1)
        return jobs.company_daily_revenue_stream(spark, stream, sink, f"{scratch}/ck")

    _land(spark, trips, landing, 3)
    jobs.run_available(job())
    job().compact()
    _land(spark, trips, landing, 2, start=3)
    jobs.run_available(job())
    expected = (valid_trips(trips.union(trips)).groupBy("hvfhs_license_num", F.to_date("pickup_datetime").alias("day"))
                .agg(F.count(F.lit(1)), F.sum("base_passenger_fare")).collect())
    assert_same_rows(job().read().collect(), expected)
    # A newer base without the mark of a finished write, as a crash leaves it.
    job().compact()
    newest = max(os.listdir(f"{sink}-base"), key=lambda name: int(name.split("=")[1]))
    os.remove(f"{sink}-base/{newest}/_SUCCESS")
    part = next(f for f in os.listdir(f"{sink}-base/{newest}") if f.endswith(".parquet"))
    os.remove(f"{sink}-base/{newest}/{part}")
    assert_same_rows(job().read().collect(), expected)


SECOND_RUN = """
import sys
from tripvane.session import build_session
from tripvane.sources.schemas import LEGACY_TRIP_SCHEMA, TRIP_SCHEMA
from tripvane.streaming import jobs
spark = build_session("local[2]", checkpoint_dir=sys.argv[1])
print("ROWS", jobs.trip_stream_ingest_job(spark, sys.argv[2]).count())
"""


def test_a_second_application_resumes_the_stream(spark, odd, scratch):
    os.makedirs(f"{scratch}/data")
    trips = read_table(spark, odd, "fhvhv_trips")
    read_table(spark, odd, "taxi_zones").write.parquet(f"{scratch}/data/taxi_zones.parquet")

    def run() -> int:
        done = subprocess.run([sys.executable, "-c", SECOND_RUN, f"{scratch}/shared", f"{scratch}/data"],
                              capture_output=True, text=True, timeout=300, check=True)
        return int(done.stdout.rpartition("ROWS")[2])

    _land(spark, trips, f"{scratch}/data/fhvhv_trips.parquet", 2)
    assert run() == merged_rows(trips, read_table(spark, odd, "taxi_zones")).count()
    # The files read before go away; only a resumed stream still has their rows.
    for name in os.listdir(f"{scratch}/data/fhvhv_trips.parquet"):
        os.remove(f"{scratch}/data/fhvhv_trips.parquet/{name}")
    _land(spark, trips, f"{scratch}/data/fhvhv_trips.parquet", 1, start=2)
    assert run() == 2 * merged_rows(trips, read_table(spark, odd, "taxi_zones")).count()


def test_contested_pickups_in_any_order(spark, odd, scratch):
    trips, legacy = read_table(spark, odd, "fhvhv_trips"), read_table(spark, odd, "fhv_trips")
    expected = duck_rows(odd, jobs.CONTESTED_PICKUPS_SQL)
    # Whole tables in one batch each are covered elsewhere: here either table runs ahead, a file at a time, with a restart.
    for first, second in (("high", "old"), ("old", "high")):
        root = f"{scratch}/{first}"
        _land(spark, trips if first == "high" else legacy, f"{root}/{first}", 3)
        _land(spark, (legacy if first == "high" else trips).limit(1), f"{root}/{second}", 1)

        def run():
            streams = [jobs.trip_stream(spark, f"{root}/{name}", schema, 1)
                       for name, schema in (("high", TRIP_SCHEMA), ("old", LEGACY_TRIP_SCHEMA))]
            return jobs.run_available(jobs.contested_pickups_stream(spark, *streams, f"{root}/sink", f"{root}/ck"))

        run()
        one = spark.read.parquet(f"{root}/{second}")
        rest = legacy if first == "high" else trips
        _land(spark, rest.exceptAll(one), f"{root}/{second}", 2, start=1)
        assert_same_rows(run().collect(), expected)


def test_contest_limit_is_exact(spark):
    minute = 60_000_000
    rows = [(1, 100 * minute, False), (1, 105 * minute, True), (1, 95 * minute, True), (1, 105 * minute + 1, True), (1, 95 * minute - 1, True),
            (2, 100 * minute, True), (1, 100 * minute, True), (1, 100 * minute, True)]
    facts = jobs.pickup_facts(spark.createDataFrame(rows, "zone int, at long, legacy boolean"))
    got = {r.LocationID: (r.legacy_pickups, r.contested_pickups) for r in jobs.contested_pickups(facts).collect()}
    assert got == {1: (6, 4), 2: (1, 0)}
