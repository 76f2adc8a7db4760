"""Corrected deliveries: a trip file that was loaded earlier arrives again with changes.

The stored table is a folder of versions, and readers take the newest complete
one. A delivery with changes becomes the next version, so a stop midway leaves
the earlier version in force, and a mistaken delivery can be looked into later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.operators.lineage import stored
from tripvane.sources.files import read_parquet, versions

VERSION = "delivery"


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct records that ``before`` and ``after`` hold in different numbers.

    All columns of ``before``, then ``stored_copies`` and ``delivered_copies``,
    0 where a table lacks the record. Records are the same when every column
    is equal, NULL equal to NULL and NaN to NaN. Both tables are counted in one
    aggregation, so copies are added up before the shuffle.
    """
    both = (before.select("*", F.lit(1).alias("stored_copies"), F.lit(0).alias("delivered_copies"))
            .unionByName(after.select("*", F.lit(0).alias("stored_copies"), F.lit(1).alias("delivered_copies"))))
    return (both.groupBy(*before.columns)
            .agg(F.sum("stored_copies").alias("stored_copies"), F.sum("delivered_copies").alias("delivered_copies"))
            .where(F.col("stored_copies") != F.col("delivered_copies")))


def current_delivery(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the table holds now."""
    complete = versions(spark, table, VERSION)
    return read_parquet(spark, complete[max(complete)])


def store_delivery(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the table's newest version; unfinished ones before it are skipped."""
    number = max(versions(spark, table, VERSION, complete=False), default=0) + 1
    rows.write.parquet(f"{table}/{VERSION}={number}")


def take_redelivery(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """Bring the table up to date with a new delivery of its file; return the :func:`changed_records`.

    Without changes nothing is written, so a delivery can be taken in again after a stop.
    """
    changes = stored(changed_records(current_delivery(spark, table), delivered), "changed-records")
    if not changes.isEmpty():
        store_delivery(spark, table, delivered)
    return changes
