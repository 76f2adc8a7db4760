"""Physical plans: filters and columns reach the scan, zone lookups broadcast,
and the merged table is built without shuffling the trips."""

from __future__ import annotations

import contextlib
import io

from tripvane.plans import common, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_valid_trip_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(common.valid(spark, sf0001).select("trip_miles"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for f in ("GreaterThan(trip_time,0)", "GreaterThan(base_passenger_fare,0.0)", "GreaterThan(trip_miles,0.0)"):
        assert f in pushed


def test_report_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.fare_by_distance(common.merged(spark, sf0001)))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    schema = [s for s in schemas if "trip_miles" in s][0]
    assert "trip_miles" in schema and "base_passenger_fare" in schema
    assert "tips" not in schema and "hvfhs_license_num" not in schema


def test_merged_rows_broadcast_zones_without_shuffling_trips(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(common.merged(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("BroadcastHashJoin LeftOuter") == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_no_job_plans_a_cross_join_or_python_rows(spark, sf0001):
    from tripvane.__main__ import find_jobs
    skip_modules = ("tripvane.plans.learning", "tripvane.streaming.jobs")
    jobs = {name: job for name, job in find_jobs().items() if job.__module__ not in skip_modules}
    assert len(jobs) > 60
    for name, job in sorted(jobs.items()):
        plan = _plan(job(spark, sf0001))
        for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, f"{name} plans {node}"
