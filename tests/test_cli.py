"""The command-line runner finds every job by name."""

from __future__ import annotations

from tripvane.__main__ import find_jobs, main


def test_jobs_are_found_by_name():
    jobs = find_jobs()
    for name in ("merged_trips", "fare_by_distance", "zone_flow_pagerank", "stream_trip_dedup", "tip_model"):
        assert name in jobs
    assert all(callable(f) for f in jobs.values())


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "distance_histogram" in capsys.readouterr().out.split()


def test_run_writes_a_job_result(spark, sf0001, scratch):
    assert main(["fare_by_distance", sf0001, "--out", f"{scratch}/out"]) == 0
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["mile_bin", "avg_fare"] and back.count() > 0
