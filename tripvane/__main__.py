"""Run one job from the command line.

    python -m tripvane <job> <data_dir> [--out PATH] [--show N]
    python -m tripvane --list

``<job>`` is a job name such as ``fare_by_distance`` or ``merged_trips``.
With ``--out`` the result is written as Parquet (replacing PATH); otherwise
the first rows are shown. Under spark-submit the session's own settings
(master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from tripvane.operators.lineage import delete_stored

JOB_MODULES = [
    "tripvane.plans.etl", "tripvane.plans.reports", "tripvane.plans.operations",
    "tripvane.plans.quality", "tripvane.plans.fleet", "tripvane.plans.reporting_run",
    "tripvane.plans.approximate", "tripvane.plans.maps", "tripvane.plans.geography",
    "tripvane.plans.services", "tripvane.plans.summaries",
    "tripvane.plans.network", "tripvane.plans.learning", "tripvane.streaming.jobs",
]


def find_jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` function of the job modules, by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripvane", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = find_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = (SparkSession.builder.appName(f"tripvane {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    delete_stored(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
