"""Computing a small intermediate result once for several consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripvane.session import checkpoint_root, fresh_folder
from tripvane.sources.files import remove_folder

# Tables that this process has written with ``stored`` and not deleted since.
_written: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Spark re-runs a DataFrame's plan for every branch that reads it, because
    the optimizer prunes each branch differently and the shuffles no longer
    match. For a small aggregate (per zone, per route, per bucket) read by
    two branches, writing it once is far cheaper than scanning the trips
    again, and the reliable checkpoint survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of this run in the shared checkpoint folder and read it back.

    Like :func:`materialize`, for results that grow with the input: columnar
    compression keeps them small, readers prune columns, and Spark knows the
    table's size when it picks a join.
    """
    path = fresh_folder(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_stored(spark: SparkSession) -> int:
    """Delete the tables that :func:`stored` wrote in this process; returns their number.

    Results that have not been written elsewhere still read those tables, so
    call this after the last result is saved, and not while other jobs of the process run.
    """
    count = len(_written)
    while _written:
        remove_folder(spark, _written[-1])
        _written.pop()
    return count
