"""The batch job: convert raw trips, clean trips and zones, build the merged
trip table, and load it by month; plus legacy enrichment and entry validation.

Stages read their input from the previous stage's output and replace their own
output on every run, so a rerun after a stop at any point gives the same final
table. Errors propagate: a failing stage stops the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripvane.functions.trips import base_number, duration_minutes, failing_reasons, flag_set, is_valid_trip
from tripvane.operators.cleaning import clean_trips, clean_zones, valid_trips
from tripvane.operators.enrich import enrich_legacy_trips, enrich_trips, lookup_zone, merged_rows
from tripvane.plans.common import MERGED_ROWS_SQL, TRIPS, ZONES, legacy_trips, trips, zones
from tripvane.session import job_folder
from tripvane.sources.files import (
    read_csv, read_csv_by_name, read_parquet, remove_folder, table_path, write_csv, write_parquet,
)
from tripvane.sources.schemas import (
    REQUIRED_TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA, check_columns, column_name, with_duration_schema,
)

# File count of the CSV conversion outputs, as the downstream tools expect.
CSV_FILES = 16
# The batch job's own CSV folders, which it removes at the end, are compressed; rows of one file at most in the
# second, so that more tasks than the first has files can merge.
PASSING_CSV = "gzip"
PASSING_ROWS = 1_000_000


def convert_trips_to_csv(spark: SparkSession, trips_df: DataFrame, target: str,
                         num_files: int | None = CSV_FILES, compression: str = "none") -> DataFrame:
    """Write every trip row to a CSV folder with a header; return it read back typed.

    The folder is read back with the source's schema declared, so values,
    types, blanks, NULLs and microseconds survive the text hop.
    """
    write_csv(trips_df, target, num_files, compression)
    return read_csv(spark, target, schema=trips_df.schema)


def clean_zones_to_csv(spark: SparkSession, zones_df: DataFrame, target: str,
                       num_files: int | None = CSV_FILES) -> DataFrame:
    """Drop the geometry text and export row number, write CSV, return it read back."""
    cleaned = clean_zones(zones_df)
    write_csv(cleaned, target, num_files)
    # Zone names may hold line breaks, and the lookup is small enough for a task a file.
    return read_csv(spark, target, schema=cleaned.schema, multi_line=True)


def clean_trips_to_csv(spark: SparkSession, trips_df: DataFrame, target: str,
                       num_files: int | None = None, compression: str = "none", max_rows: int = 0) -> DataFrame:
    """Keep valid trips, add duration, write CSV, return it read back typed."""
    cleaned = clean_trips(trips_df)
    write_csv(cleaned, target, num_files, compression, max_rows)
    return read_csv(spark, target, schema=cleaned.schema)


def build_merged_table(spark: SparkSession, cleaned_trips: DataFrame, cleaned_zones: DataFrame,
                       target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Look up pickup and drop-off zones and replace the Parquet table at ``target``."""
    write_parquet(enrich_trips(cleaned_trips, cleaned_zones), target, partition_by)
    return read_parquet(spark, target)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet, or from the CSV export when the path ends in ``.csv``."""
    return read_csv_by_name(spark, path, ZONE_SCHEMA) if path.endswith(".csv") else read_parquet(spark, path)


def run_trip_etl(spark: SparkSession, trips_path: str, zones_path: str, output: str,
                 work: str) -> DataFrame:
    """Convert, clean zones, clean trips and merge, in order; return the merged table.

    Each stage writes its own CSV folder under ``work`` (shared storage, used
    by one run at a time) and replaces what a stopped run left there; the three
    folders are removed after the merge succeeds, and nothing else under
    ``work`` is touched. A failing stage raises and later stages do not run;
    the final table is replaced as a whole, so a rerun never leaves doubled or
    stale rows. ``zones_path`` is a Parquet table or the lookup's CSV export.
    """
    converted, zones_csv, cleaned = (f"{work.rstrip('/')}/{stage}" for stage in ("converted", "zones", "cleaned"))
    raw = read_parquet(spark, trips_path)
    trip_schema = raw.schema
    convert_trips_to_csv(spark, raw, converted, compression=PASSING_CSV)
    zone_rows = clean_zones_to_csv(spark, read_zone_lookup(spark, zones_path), zones_csv)
    clean_trips_to_csv(spark, read_csv(spark, converted, schema=trip_schema), cleaned,
                       compression=PASSING_CSV, max_rows=PASSING_ROWS)
    build_merged_table(
        spark,
        read_csv(spark, cleaned, schema=with_duration_schema(trip_schema)),
        zone_rows,
        output)
    for stage in (converted, zones_csv, cleaned):
        remove_folder(spark, stage)
    return read_parquet(spark, output)


def with_pickup_month(df: DataFrame) -> DataFrame:
    """Append ``pickup_year`` and ``pickup_month`` (ints) of the pickup time."""
    return (df.withColumn("pickup_year", F.year("pickup_datetime").cast("int"))
            .withColumn("pickup_month", F.month("pickup_datetime").cast("int")))


def load_months(spark: SparkSession, batch: DataFrame, zones_df: DataFrame, table: str) -> DataFrame:
    """Merge a batch of raw trips and replace exactly the months it holds in ``table``.

    The table is partitioned by pickup year and month. Dynamic partition
    overwrite replaces the partitions with valid rows and leaves every other
    month untouched; months of the batch without a valid row are then
    overwritten with an empty partition. So reruns and late months never
    duplicate rows, and rows that became invalid do not stay.
    """
    keys = ["pickup_year", "pickup_month"]
    rows = with_pickup_month(merged_rows(batch, zones_df))
    write_parquet(rows, table, partition_by=keys, only_present_partitions=True)
    months = with_pickup_month(batch).groupBy(*keys).agg(F.max(is_valid_trip()).alias("filled"))
    for month in months.where(~F.coalesce("filled", F.lit(False)) & F.col("pickup_year").isNotNull()).collect():
        write_parquet(rows.drop(*keys).limit(0), f"{table}/pickup_year={month.pickup_year}/pickup_month={month.pickup_month}")
    return read_monthly_table(spark, table, rows.schema)


def read_monthly_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The month-partitioned table with its declared schema (partition columns last)."""
    return spark.read.schema(schema).parquet(table)


def validate_and_split(spark: SparkSession, trips_df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw trips and write cleaned and quarantined rows in one pass.

    Raises ``SchemaMismatch`` before any work when a required column is
    missing or mistyped. Rows are written once, partitioned by outcome:
    ``outcome=cleaned`` holds valid rows with duration, ``outcome=quarantined``
    the failing rows with their reasons. Returns (cleaned, quarantined), each
    read back with partition pruning on the outcome.
    """
    check_columns(trips_df, REQUIRED_TRIP_COLUMNS, TRIP_SCHEMA)
    ok = F.size("reasons") == 0
    tagged = (trips_df.withColumn("reasons", failing_reasons())
              .withColumn("duration", F.when(ok, duration_minutes()))
              .withColumn("outcome", F.when(ok, F.lit("cleaned")).otherwise(F.lit("quarantined"))))
    write_parquet(tagged, target, partition_by=["outcome"])
    stored = spark.read.schema(tagged.schema).parquet(target)
    good = stored.where(F.col("outcome") == "cleaned").select(*trips_df.columns, "duration")
    bad = stored.where(F.col("outcome") == "quarantined").select(*trips_df.columns, "reasons")
    return good, bad


def for_hire_history(hv: DataFrame, legacy: DataFrame) -> DataFrame:
    """High-volume and legacy records in one table with common columns, every row of both.

    ``duration`` is NULL without a drop-off time, and fields that legacy
    records lack are NULL there.
    """
    legacy = legacy.select(*[F.col(column_name(legacy, name)).alias(name) for name in (
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "SR_Flag")])

    def common(rows: DataFrame, service: str, shared: Column) -> DataFrame:
        own = [F.col(name) if name in rows.columns else F.lit(None).cast(TRIP_SCHEMA[name].dataType).alias(name)
               for name in ("hvfhs_license_num", "trip_miles", "trip_time", "base_passenger_fare")]
        return rows.select(F.lit(service).alias("service"), own[0], base_number().alias("base_num"), "pickup_datetime",
                           "dropoff_datetime", "PULocationID", "DOLocationID", duration_minutes().alias("duration"),
                           shared.alias("shared"), *own[1:])

    return (common(hv, "high_volume", flag_set("shared_match_flag"))
            .union(common(legacy, "legacy", F.coalesce(F.col("SR_Flag") == 1, F.lit(False)))))


def trip_file_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips to a 16-file CSV folder, read back with the trip schema."""
    return convert_trips_to_csv(spark, trips(spark, data_dir),
                                job_folder(spark, "trip_file_conversion", data_dir))


def zone_lookup_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup without geometry and row number, as a 16-file CSV folder, read back."""
    return clean_zones_to_csv(spark, zones(spark, data_dir),
                              job_folder(spark, "zone_lookup_cleaning", data_dir))


def trip_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with duration as a CSV folder, read back."""
    return clean_trips_to_csv(spark, trips(spark, data_dir), job_folder(spark, "trip_cleaning", data_dir))


def merged_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged trip table written as Parquet in one plan, read back."""
    return build_merged_table(spark, clean_trips(trips(spark, data_dir)), clean_zones(zones(spark, data_dir)),
                              job_folder(spark, "merged_trips", data_dir))


def trip_etl_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job from raw files to the merged table."""
    return run_trip_etl(spark, table_path(data_dir, TRIPS), table_path(data_dir, ZONES),
                        job_folder(spark, "trip_etl_run", data_dir), job_folder(spark, "trip_etl_work", data_dir))


def legacy_trip_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy trips with duration and zone columns, written as Parquet, read back."""
    target = job_folder(spark, "legacy_trip_enrichment", data_dir)
    write_parquet(enrich_legacy_trips(legacy_trips(spark, data_dir), zones(spark, data_dir)), target)
    return read_parquet(spark, target)


def for_hire_trip_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All for-hire records in one Parquet table, replaced on each run, read back."""
    target = job_folder(spark, "for_hire_trip_history", data_dir)
    write_parquet(for_hire_history(trips(spark, data_dir), legacy_trips(spark, data_dir)), target)
    return read_parquet(spark, target)


def monthly_trip_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trips loaded as one batch into the month-partitioned merged table."""
    return load_months(spark, trips(spark, data_dir), zones(spark, data_dir),
                       job_folder(spark, "monthly_trip_load", data_dir))


def trip_schema_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw trips with their reasons; valid rows go to the cleaned output."""
    _, quarantined = validate_and_split(spark, trips(spark, data_dir),
                                        job_folder(spark, "trip_schema_validation", data_dir))
    return quarantined


# DuckDB statements of the same outputs over the raw tables.
_DURATION_SQL = "round(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0, 2) AS duration"

MERGED_TRIPS_SQL = "WITH " + MERGED_ROWS_SQL.replace(
    "SELECT v.* FROM valid v",
    "SELECT v.*, " + _DURATION_SQL.replace("pickup_datetime", "v.pickup_datetime").replace(
        "dropoff_datetime", "v.dropoff_datetime") + """,
         pz.Shape_Leng AS PU_ShapeLength, pz.Shape_Area AS PU_ShapeArea, pz.zone AS PU_zone, pz.borough AS PU_borough,
         dz.Shape_Leng AS DO_ShapeLength, dz.Shape_Area AS DO_ShapeArea, dz.zone AS DO_zone, dz.borough AS DO_borough
  FROM valid v""") + "\nSELECT * FROM merged"

TRIP_ETL_RUN_SQL = MERGED_TRIPS_SQL

TRIP_FILE_CONVERSION_SQL = "SELECT * FROM fhvhv_trips"

ZONE_LOOKUP_CLEANING_SQL = "SELECT Shape_Leng, Shape_Area, zone, LocationID, borough FROM taxi_zones"

TRIP_CLEANING_SQL = """SELECT *, """ + _DURATION_SQL + """ FROM fhvhv_trips
WHERE trip_time > 0 AND base_passenger_fare > 0 AND trip_miles > 0"""

LEGACY_TRIP_ENRICHMENT_SQL = """
SELECT t.*, round(date_diff('second', t.pickup_datetime, t.dropOff_datetime) / 60.0, 2) AS duration,
       pz.Shape_Leng AS PU_ShapeLength, pz.Shape_Area AS PU_ShapeArea, pz.zone AS PU_zone, pz.borough AS PU_borough,
       dz.Shape_Leng AS DO_ShapeLength, dz.Shape_Area AS DO_ShapeArea, dz.zone AS DO_zone, dz.borough AS DO_borough
FROM fhv_trips t
LEFT JOIN taxi_zones pz ON t.PUlocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOlocationID = dz.LocationID"""

MONTHLY_TRIP_LOAD_SQL = "WITH m AS (" + MERGED_TRIPS_SQL + """)
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM m"""

TRIP_SCHEMA_VALIDATION_SQL = """
WITH r AS (SELECT *, list_filter([CASE WHEN NOT coalesce(trip_time > 0, false) THEN 'trip_time' END,
                                   CASE WHEN NOT coalesce(base_passenger_fare > 0, false) THEN 'base_passenger_fare' END,
                                   CASE WHEN NOT coalesce(trip_miles > 0, false) THEN 'trip_miles' END],
                                  lambda x: x IS NOT NULL) AS reasons
           FROM fhvhv_trips)
SELECT * FROM r WHERE len(reasons) > 0"""


def valid_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose trip time, base fare and miles are all above zero."""
    return valid_trips(trips(spark, data_dir))


def pickup_zone_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the four pickup-zone columns only."""
    return lookup_zone(clean_trips(trips(spark, data_dir)), clean_zones(zones(spark, data_dir)),
                       "PULocationID", "PU")


def dropoff_zone_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the four drop-off-zone columns only."""
    return lookup_zone(clean_trips(trips(spark, data_dir)), clean_zones(zones(spark, data_dir)),
                       "DOLocationID", "DO")


VALID_TRIPS_SQL = """SELECT * FROM fhvhv_trips
WHERE trip_time > 0 AND base_passenger_fare > 0 AND trip_miles > 0"""

PICKUP_ZONE_JOIN_SQL = """
SELECT t.*, """ + _DURATION_SQL.replace("pickup_datetime", "t.pickup_datetime").replace(
    "dropoff_datetime", "t.dropoff_datetime") + """,
       z.Shape_Leng AS PU_ShapeLength, z.Shape_Area AS PU_ShapeArea, z.zone AS PU_zone, z.borough AS PU_borough
FROM fhvhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.trip_time > 0 AND t.base_passenger_fare > 0 AND t.trip_miles > 0"""

DROPOFF_ZONE_JOIN_SQL = PICKUP_ZONE_JOIN_SQL.replace("PU_", "DO_").replace(
    "t.PULocationID = z.LocationID", "t.DOLocationID = z.LocationID")

FOR_HIRE_TRIP_HISTORY_SQL = """
SELECT 'high_volume' AS service, hvfhs_license_num, upper(trim(dispatching_base_num)) AS base_num, pickup_datetime,
       dropoff_datetime, PULocationID, DOLocationID,
       round(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime)) / 60.0, 2)
         AS duration,
       coalesce(shared_match_flag = 'Y', false) AS shared, trip_miles, trip_time, base_passenger_fare
FROM fhvhv_trips
UNION ALL
SELECT 'legacy', NULL, upper(trim(dispatching_base_num)), pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID,
       round(date_diff('second', date_trunc('second', pickup_datetime), date_trunc('second', dropOff_datetime)) / 60.0, 2),
       coalesce(SR_Flag = 1, false), NULL, NULL, NULL
FROM fhv_trips"""
