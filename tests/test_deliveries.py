"""Corrected deliveries of a trip file, and deleting intermediate tables, on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripvane.operators import lineage
from tripvane.plans.deliveries import changed_records, current_delivery, store_delivery, take_redelivery

SCHEMA = "base string, miles double"
NAN = float("nan")
LOADED = [("B1", 1.0), ("B1", 1.0), ("b1 ", 1.0), (None, NAN), (None, None), ("B2", 2.0)]
DELIVERED = [("B1", 1.0), (None, NAN), (None, None), ("B3", 2.0), ("B3", 2.0)]
CHANGES = [("B1", 1.0, 2, 1), ("b1 ", 1.0, 1, 0), ("B2", 2.0, 1, 0), ("B3", 2.0, 0, 2)]


def test_records_in_other_numbers_are_changes(spark):
    before, after = spark.createDataFrame(LOADED, SCHEMA), spark.createDataFrame(DELIVERED, SCHEMA)
    assert_same_rows(changed_records(before, after).collect(), CHANGES)
    assert changed_records(before, before.orderBy(F.desc("miles"))).isEmpty()
    assert changed_records(before.limit(0), after.limit(0)).isEmpty()


def test_a_delivery_replaces_the_table_once(spark, scratch):
    delivered = spark.createDataFrame(DELIVERED, SCHEMA)
    store_delivery(spark, scratch, spark.createDataFrame(LOADED, SCHEMA))
    assert_same_rows(take_redelivery(spark, scratch, delivered).collect(), CHANGES)
    assert_same_rows(current_delivery(spark, scratch).collect(), DELIVERED)
    assert take_redelivery(spark, scratch, delivered).isEmpty()
    assert sorted(os.listdir(scratch)) == ["delivery=1", "delivery=2"]


def test_an_unfinished_delivery_is_passed_over(spark, scratch):
    store_delivery(spark, scratch, spark.createDataFrame(LOADED, SCHEMA))
    # What a write that was stopped leaves behind: a folder without the mark of success.
    os.makedirs(f"{scratch}/delivery=2/_temporary")
    assert_same_rows(current_delivery(spark, scratch).collect(), LOADED)
    take_redelivery(spark, scratch, spark.createDataFrame(DELIVERED, SCHEMA))
    assert_same_rows(current_delivery(spark, scratch).collect(), DELIVERED)


def test_only_own_intermediate_tables_are_deleted(spark, scratch):
    lineage.delete_stored(spark)
    other = f"{scratch}/other"
    spark.range(3).write.parquet(other)
    path = lineage.stored(spark.range(5), "numbers").inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert lineage.delete_stored(spark) == 1
    assert not os.path.exists(path) and os.path.exists(other)
    assert lineage.delete_stored(spark) == 0
