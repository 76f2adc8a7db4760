"""CSV and Parquet sinks, the batch job stages, reruns, monthly loads and validation."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripvane.operators.cleaning import clean_trips, clean_zones
from tripvane.operators.enrich import enrich_trips, merged_rows
from tripvane.plans import etl
from tripvane.sources.files import read_csv, read_table, table_path, write_csv, write_parquet
from tripvane.sources.schemas import SchemaMismatch


def _csv_files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".csv")]


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    rows = [(" Y", "N ", None, "", float("nan"), dt.datetime(2023, 1, 1, 0, 0, 0, 123456), float("inf"),
             1.0000000000000002, 'a,b"c', "Zoë / Est "),
            ("y", " ", "x", "\\N-like", -0.5, None, float("-inf"), None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e double, t timestamp_ntz, "
                                     "f double, g double, h string, z string")
    write_csv(df, f"{scratch}/c", num_files=2)
    back = read_csv(spark, f"{scratch}/c", schema=df.schema)
    assert_same_rows(back.collect(), df.collect())
    assert len(_csv_files(f"{scratch}/c")) == 2


def test_conversion_writes_sixteen_files_and_round_trips(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    back = etl.convert_trips_to_csv(spark, trips, f"{scratch}/conv")
    assert len(_csv_files(f"{scratch}/conv")) == 16
    assert back.schema == trips.schema
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_zone_cleaning_keeps_every_row_and_exact_text(spark, odd, scratch):
    zones = read_table(spark, odd, "taxi_zones")
    back = etl.clean_zones_to_csv(spark, zones, f"{scratch}/zones")
    assert back.columns == ["Shape_Leng", "Shape_Area", "zone", "LocationID", "borough"]
    expected = zones.drop("OBJECTID", "the_geom")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_rerun_replaces_output(spark, sf0001, scratch):
    target = f"{scratch}/merged"
    trips = clean_trips(read_table(spark, sf0001, "fhvhv_trips"))
    zones = clean_zones(read_table(spark, sf0001, "taxi_zones"))
    first = etl.build_merged_table(spark, trips.limit(10), zones, target).count()
    assert first >= 10
    again = etl.build_merged_table(spark, trips, zones, target)
    assert again.count() == enrich_trips(trips, zones).count()


def test_etl_run_equals_merged_rows_and_cleans_up(spark, odd, scratch):
    out = etl.run_trip_etl(spark, table_path(odd, "fhvhv_trips"), table_path(odd, "taxi_zones"),
                           f"{scratch}/final", f"{scratch}/work")
    expected = merged_rows(read_table(spark, odd, "fhvhv_trips"), read_table(spark, odd, "taxi_zones"))
    assert out.columns == expected.columns
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert os.listdir(f"{scratch}/work") == []


def test_etl_run_stops_at_a_failing_stage(spark, sf0001, scratch):
    with pytest.raises(Exception):
        etl.run_trip_etl(spark, table_path(sf0001, "fhvhv_trips"), f"{scratch}/no_such_zones.parquet",
                         f"{scratch}/final", f"{scratch}/work")
    assert os.listdir(f"{scratch}/work") == ["converted"]
    assert not os.path.exists(f"{scratch}/final")
    out = etl.run_trip_etl(spark, table_path(sf0001, "fhvhv_trips"), table_path(sf0001, "taxi_zones"),
                           f"{scratch}/final", f"{scratch}/work")
    assert os.listdir(f"{scratch}/work") == []
    expected = merged_rows(read_table(spark, sf0001, "fhvhv_trips"), read_table(spark, sf0001, "taxi_zones"))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_monthly_load_in_batches_any_order_with_reruns(spark, sf0001, scratch):
    trips, zones = read_table(spark, sf0001, "fhvhv_trips"), read_table(spark, sf0001, "taxi_zones")
    table = f"{scratch}/monthly"
    month = F.date_format("pickup_datetime", "yyyy-MM")
    months = sorted(r[0] for r in trips.select(month).distinct().collect())
    batches = [months[i::3] for i in range(3)]
    for batch in reversed(batches):
        etl.load_months(spark, trips.where(month.isin(batch)), zones, table)
    out = etl.load_months(spark, trips.where(month.isin(batches[1])), zones, table)
    expected = etl.with_pickup_month(merged_rows(trips, zones))
    assert out.columns[-2:] == ["pickup_year", "pickup_month"]
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_etl_takes_zone_columns_in_any_order_and_from_csv(spark, sf0001, scratch):
    zones = read_table(spark, sf0001, "taxi_zones")
    turned = zones.select(*reversed(zones.columns))
    turned.write.parquet(f"{scratch}/turned.parquet")
    write_csv(turned, f"{scratch}/turned.csv")
    expected = merged_rows(read_table(spark, sf0001, "fhvhv_trips"), zones)
    for kind in ("parquet", "csv"):
        out = etl.run_trip_etl(spark, table_path(sf0001, "fhvhv_trips"), f"{scratch}/turned.{kind}",
                               f"{scratch}/final-{kind}", f"{scratch}/work").select(*expected.columns)
        assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_a_month_whose_rows_became_invalid_is_emptied(spark, sf0001, scratch):
    trips, zones = read_table(spark, sf0001, "fhvhv_trips"), read_table(spark, sf0001, "taxi_zones")
    table, march = f"{scratch}/months", F.date_format("pickup_datetime", "yyyy-MM") == "2023-03"
    before = etl.load_months(spark, trips, zones, table)
    others = before.where("NOT (pickup_year = 2023 AND pickup_month = 3)").count()
    assert before.count() > others
    after = etl.load_months(spark, trips.where(march).withColumn("trip_time", F.lit(0).cast("long")), zones, table)
    assert after.where("pickup_year = 2023 AND pickup_month = 3").count() == 0 and after.count() == others


def test_validation_splits_rows_with_reasons(spark, odd, scratch):
    trips = read_table(spark, odd, "fhvhv_trips")
    cleaned, quarantined = etl.validate_and_split(spark, trips, f"{scratch}/v")
    assert cleaned.count() + quarantined.count() == trips.count()
    reasons = {tuple(r.reasons) for r in quarantined.select("reasons").distinct().collect()}
    order = ["trip_time", "base_passenger_fare", "trip_miles"]
    assert all(list(r) == sorted(r, key=order.index) and r for r in reasons)
    assert os.path.isdir(f"{scratch}/v/outcome=cleaned") and os.path.isdir(f"{scratch}/v/outcome=quarantined")


@pytest.mark.parametrize("change", ["drop", "retype", "rename_case"])
def test_validation_checks_required_columns(spark, sf0001, scratch, change):
    trips = read_table(spark, sf0001, "fhvhv_trips")
    if change == "drop":
        bad = trips.drop("trip_miles")
    elif change == "retype":
        bad = trips.withColumn("trip_time", F.col("trip_time").cast("double"))
    else:
        bad = trips.withColumnRenamed("PULocationID", "pulocationid")
    if change == "rename_case":
        etl.validate_and_split(spark, bad, f"{scratch}/ok")
    else:
        with pytest.raises(SchemaMismatch):
            etl.validate_and_split(spark, bad, f"{scratch}/bad")


def test_zone_csv_is_sixteen_files(spark, odd, scratch):
    etl.clean_zones_to_csv(spark, read_table(spark, odd, "taxi_zones"), f"{scratch}/z")
    assert len(_csv_files(f"{scratch}/z")) == 16


def test_monthly_table_has_one_partition_per_month_present(spark, odd, scratch):
    trips, zones = read_table(spark, odd, "fhvhv_trips"), read_table(spark, odd, "taxi_zones")
    etl.load_months(spark, trips, zones, f"{scratch}/m")
    valid = trips.where("trip_time > 0 AND base_passenger_fare > 0 AND trip_miles > 0")
    months = {(r[0], r[1]) for r in valid.select(F.year("pickup_datetime"), F.month("pickup_datetime"))
              .distinct().collect()}
    dirs = {(int(y.split("=")[1]), int(m.split("=")[1]))
            for y in os.listdir(f"{scratch}/m") if y.startswith("pickup_year=")
            for m in os.listdir(f"{scratch}/m/{y}") if m.startswith("pickup_month=")}
    assert dirs == months
    assert min(months) < (2023, 1)


def test_line_breaks_in_text_need_multi_line(spark, scratch):
    # Made-up text with a line break and a quote inside.
    df = spark.createDataFrame([("a\nb", 1), ('say "hi"', 2)], "t string, n int")
    write_csv(df, f"{scratch}/ml", num_files=1)
    back = read_csv(spark, f"{scratch}/ml", schema=df.schema, multi_line=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_partitioned_writes_need_no_sort(spark, scratch, monkeypatch):
    df = spark.range(1000).selectExpr("id", "id % 7 AS part").coalesce(1)
    conf, used = "spark.sql.maxConcurrentOutputFileWriters", []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (used.append(int(spark.conf.get(conf))), parquet(self, path)))
    before = spark.conf.get(conf)
    write_parquet(df, f"{scratch}/parts", partition_by=["part"])
    assert used[0] >= 7 and spark.conf.get(conf) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/parts").collect())) == [(i, i % 7) for i in range(1000)]


def test_batch_job_passes_compressed_csv_on(spark, sf0001, scratch, monkeypatch):
    passed = []
    monkeypatch.setattr(etl, "remove_folder", lambda _, path: passed.extend(Path(path).glob("part-*")))
    etl.run_trip_etl(spark, table_path(sf0001, "fhvhv_trips"), table_path(sf0001, "taxi_zones"), f"{scratch}/out", f"{scratch}/work")
    trips = [p for p in passed if p.parent.name in ("converted", "cleaned")]
    assert trips and all(p.name.endswith(".csv.gz") for p in trips)
