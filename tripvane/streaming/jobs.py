"""Structured Streaming jobs over trip files as they land in a folder.

Every job reads the trip files with a declared schema, keeps its progress in
a checkpoint folder on shared storage, and writes to a Parquet sink that a
restart neither duplicates nor loses: the built-in file sink commits each
micro-batch exactly once, and ``foreachBatch`` writers replace the partition
of their own batch id, so a replayed batch overwrites itself.

Live aggregates keep no watermark, because late records must still be
counted; their state is bounded by the number of keys (zone-hours,
company-days, locations), not by the number of trips. Each micro-batch writes
the keys it changed to a changelog, and the current table is the latest row
of every key.

Contested pickups need both trip streams and no live state: each micro-batch is
reduced to the few facts that decide, and those are joined when the count is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripvane.functions.trips import clock_micros, failing_reasons, is_valid_trip, ntz_literal
from tripvane.operators.enrich import merged_rows
from tripvane.operators.lineage import materialize
from tripvane.plans.common import LEGACY_TRIPS, TRIPS, VALID_TRIPS_SQL, zones
from tripvane.session import job_folder
from tripvane.sources.files import folder_exists, stream_source_path, table_path, versions
from tripvane.sources.schemas import LEGACY_TRIP_SCHEMA, TRIP_SCHEMA


# Files per micro-batch, so a backlog of landed files is taken in bounded steps.
MAX_FILES_PER_TRIGGER = 1000
STATE_ON_DISK = ("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

# Pickups this far apart in one zone compete for the same riders.
CONTEST_MINUTES = 5
HOUR_MICROS = 3_600_000_000
FACT_SCHEMA = T.StructType([T.StructField("zone", T.IntegerType())] + [
    T.StructField(name, T.LongType()) for name in ("slot", "first", "last", "pickups", "batch_id")])


def trip_stream(spark: SparkSession, source: str, schema: T.StructType = TRIP_SCHEMA,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Trip records streamed from the Parquet files of ``source`` with a declared schema."""
    folder, name_filter = stream_source_path(spark, source)
    reader = spark.readStream.schema(schema).format("parquet")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming write, a way to read the table its sink holds, for
    changelog sinks a way to fold the changelog into its base table, and the
    session settings under which the stream starts."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    compact: Callable[[], None] | None = None
    settings: tuple[tuple[str, str], ...] = ()

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream; the session gets its own settings back at once, as a running query keeps those it began with."""
        conf = SparkSession.active().conf
        before = {key: conf.get(key, None) for key, _ in self.settings}
        for key, value in self.settings:
            conf.set(key, value)
        try:
            return self.writer.trigger(**trigger).start()
        finally:
            for key, value in before.items():
                conf.unset(key) if value is None else conf.set(key, value)


def run_available(job: StreamJob) -> DataFrame:
    """Process every file landed so far, in bounded micro-batches, then stop.

    Returns the sink's table. Rerunning resumes from the checkpoint and only
    takes files that arrived since.
    """
    job.start(availableNow=True).awaitTermination()
    return job.read()


def run_every(job: StreamJob, interval: str) -> StreamingQuery:
    """Keep the stream running, starting a micro-batch every ``interval`` (e.g. "1 minute")."""
    return job.start(processingTime=interval)


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows a sink holds, read with their schema; empty when no batch has run yet."""
    if not folder_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


def _file_sink(stream: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", sink))


def ingest_stream(spark: SparkSession, stream: DataFrame, zone_lookup: DataFrame,
               sink: str, checkpoint: str) -> StreamJob:
    """Clean and enrich each landed file as the merged table does, appending to ``sink``.

    The built-in file sink commits each micro-batch exactly once.
    """
    rows = merged_rows(stream, zone_lookup)
    return StreamJob(_file_sink(rows, sink, checkpoint), lambda: read_sink(spark, sink, rows.schema))


def dedup_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> StreamJob:
    """Drop exact repeated records however late they come; the first copy is appended.

    The de-duplication state holds one entry per distinct record, spread over
    the shuffle partitions. It is kept in RocksDB, on disk rather than in
    executor memory.
    """
    # Adding 0.0 makes -0.0 and 0.0 one key; the record itself stays as it came.
    keys = {f"key_{i}": F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for i, f in enumerate(stream.schema.fields)}
    distinct = stream.withColumns(keys).dropDuplicates(list(keys)).select(*stream.columns)
    return StreamJob(_file_sink(distinct, sink, checkpoint),
                     lambda: read_sink(spark, sink, stream.schema), settings=(STATE_ON_DISK,))


def _batch_partition_writer(sink: str, partition_by: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(sink))
    return write


def quarantine_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str,
                   outcome: str = "quarantined") -> StreamJob:
    """Split each micro-batch into cleaned rows and quarantined rows with reasons.

    Both outcomes are written in one pass per batch, partitioned by outcome
    and batch id; a replayed batch replaces its own partitions. The job reads
    back the rows of ``outcome`` ("cleaned" or "quarantined", with reasons).
    """
    ok = F.size("reasons") == 0
    tagged = (stream.withColumn("reasons", failing_reasons())
              .withColumn("outcome", F.when(ok, F.lit("cleaned")).otherwise(F.lit("quarantined"))))
    writer = (tagged.writeStream.foreachBatch(_batch_partition_writer(sink, ["outcome"]))
              .option("checkpointLocation", checkpoint))
    cols = stream.columns
    schema = T.StructType(list(stream.schema.fields) + [
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("outcome", T.StringType()), T.StructField("batch_id", T.LongType())])

    def read() -> DataFrame:
        stored = read_sink(spark, sink, schema).where(F.col("outcome") == outcome)
        return stored.select(*cols) if outcome == "cleaned" else stored.select(*cols, "reasons")
    return StreamJob(writer, read)


def quarantine_trips(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Run the validation stream over the landed files; return (cleaned, quarantined)."""
    quarantined = run_available(quarantine_stream(spark, stream, sink, checkpoint))
    cleaned = quarantine_stream(spark, stream, sink, checkpoint, outcome="cleaned").read()
    return cleaned, quarantined


def changelog_stream(spark: SparkSession, aggregated: DataFrame, sink: str, checkpoint: str,
                  keys: list[str], values: list[str]) -> StreamJob:
    """Write the rows each micro-batch changed, keyed by batch id (update mode).

    The table read back is the latest row of every key.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(_batch_partition_writer(sink, []))
              .option("checkpointLocation", checkpoint))
    return StreamJob(writer, lambda: latest_per_key(spark, sink, aggregated.schema, keys, values),
                     lambda: compact_changelog(spark, sink, aggregated.schema, keys, values))


def _bases(sink: str) -> str:
    """Folder of the compacted tables of a changelog, one version per ``upto`` batch."""
    return f"{sink.rstrip('/')}-base"


def _newest_base(spark: SparkSession, sink: str) -> tuple[int, str] | None:
    """The last batch and the path of the newest complete base; Spark marks a finished write with ``_SUCCESS``."""
    return max(versions(spark, _bases(sink), "upto").items(), default=None)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in [*values, "batch_id"]])


def _changes_since_base(spark: SparkSession, sink: str, full: T.StructType) -> DataFrame:
    """The compacted base (if any) and the changelog batches written after it."""
    log = read_sink(spark, sink, full)
    newest = _newest_base(spark, sink)
    if newest is None:
        return log
    covered, path = newest
    return spark.read.schema(full).parquet(path).unionByName(log.where(F.col("batch_id") > F.lit(covered)))


def latest_per_key(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str],
                   values: list[str]) -> DataFrame:
    """The current table of a changelog: for every key, its row from the latest batch.

    Reads the compacted base and only the changelog batches after it; older
    batch partitions are pruned by their batch id.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return _latest(_changes_since_base(spark, sink, full), keys, values).drop("batch_id")


def compact_changelog(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str],
                      values: list[str]) -> None:
    """Fold the changelog into a new base table: the latest row of every key so far.

    Bases live beside the sink, one folder per last batch covered, and readers
    take the newest complete one and the batches after it. A write that is
    interrupted leaves the base before it in force. Safe while the stream runs: the stream only adds
    batch partitions to the changelog, which this leaves in place.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    current = materialize(_latest(_changes_since_base(spark, sink, full), keys, values))
    covered = current.agg(F.max("batch_id")).first()[0]
    if covered is not None:
        current.select(*[f.name for f in full.fields]).write.mode("overwrite").parquet(f"{_bases(sink)}/upto={covered}")


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(is_valid_trip())


def zone_hourly_pickups_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> StreamJob:
    """Live valid pickups per zone and one-hour event-time window."""
    agg = (_valid(stream).groupBy("PULocationID", F.window("pickup_datetime", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("trips"))
           .select("PULocationID", F.col("w.start").alias("pickup_hour"), "trips"))
    return changelog_stream(spark, agg, sink, checkpoint, ["PULocationID", "pickup_hour"], ["trips"])


def company_daily_revenue_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> StreamJob:
    """Live valid trips and base fares per company and one-day event-time window."""
    agg = (_valid(stream).groupBy("hvfhs_license_num", F.window("pickup_datetime", "1 day").alias("w"))
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("total_fare"))
           .select("hvfhs_license_num", F.to_date(F.col("w.start")).alias("pickup_date"), "trips", "total_fare"))
    return changelog_stream(spark, agg, sink, checkpoint, ["hvfhs_license_num", "pickup_date"],
                         ["trips", "total_fare"])


def location_activity_stream(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> StreamJob:
    """Live valid pickups and drop-offs per location; NULL ids on each side stay apart."""
    sides = _valid(stream).select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("k"), F.lit(0).alias("side")),
        F.struct(F.col("DOLocationID").alias("k"), F.lit(1).alias("side")),
    )).alias("e")).select("e.k", "e.side")
    agg = sides.groupBy(F.col("k").alias("LocationID"),
                        F.when(F.col("k").isNull(), F.col("side")).alias("null_side")).agg(
        F.sum(F.when(F.col("side") == 0, F.lit(1))).cast("long").alias("PUcount"),
        F.sum(F.when(F.col("side") == 1, F.lit(1))).cast("long").alias("DOcount"))
    job = changelog_stream(spark, agg, sink, checkpoint, ["LocationID", "null_side"], ["PUcount", "DOcount"])
    return StreamJob(job.writer, lambda: job.read().drop("null_side"), job.compact)


def contested_pickups(facts: DataFrame, minutes: int = CONTEST_MINUTES) -> DataFrame:
    """Legacy pickups per zone and hour, and how many had a high-volume pickup at most ``minutes`` away.

    ``facts`` are those of :func:`pickup_facts` from any number of batches. A pickup in the same slot is
    always close enough; of the slots beside it only the last and the first pickup matter.
    """
    span = minutes * 60_000_000
    near = (facts.where("pickups IS NULL").groupBy("zone", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("side"))
            .select("zone", (F.col("slot") + F.col("side")).alias("slot"), (F.col("side") == 0).alias("here"),
                    F.when(F.col("side") == 1, F.col("last")).alias("before"), F.when(F.col("side") == -1, F.col("first")).alias("after"))
            .groupBy("zone", "slot").agg(F.max("here").alias("here"), F.max("before").alias("before"), F.min("after").alias("after")))
    close = F.col("here") | (F.col("first") - F.col("before") <= span) | (F.col("after") - F.col("first") <= span)
    return (facts.where("pickups IS NOT NULL").join(near, ["zone", "slot"], "left")
            .withColumn("contested", F.when(close, F.col("pickups")).otherwise(0))
            .groupBy(F.col("zone").alias("LocationID"), F.floor(F.col("first") / HOUR_MICROS).alias("hour"))
            .agg(F.sum("pickups").alias("legacy_pickups"), F.sum("contested").alias("contested_pickups"))
            .select("LocationID", F.timestamp_add("HOUR", F.col("hour").cast("int"), ntz_literal(dt.datetime(1970, 1, 1))).alias("pickup_hour"),
                    "legacy_pickups", "contested_pickups"))


def pickup_facts(pickups: DataFrame, minutes: int = CONTEST_MINUTES) -> DataFrame:
    """What a batch of ``pickups(zone, at, legacy)`` adds: ``at`` in microseconds, slots of ``minutes``.

    High-volume pickups leave their first and last time per zone and slot, with ``pickups`` NULL; legacy
    ones their number per zone and time. More batches only add rows, in any order.
    """
    return (pickups.groupBy("zone", F.floor(F.col("at") / (minutes * 60_000_000)).alias("slot"), "legacy",
                            F.when(F.col("legacy"), F.col("at")).alias("own"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
            .select("zone", "slot", "first", "last", F.when(F.col("legacy"), F.col("n")).alias("pickups")))


def contested_pickups_stream(spark: SparkSession, trips: DataFrame, legacy: DataFrame, sink: str, checkpoint: str,
                             minutes: int = CONTEST_MINUTES) -> StreamJob:
    """Live count of legacy pickups that had a high-volume pickup close by in zone and time.

    Either stream may run ahead and rows may come however late: nothing waits in the
    stream's memory, and the counts read back take in all facts written so far.
    """

    def located(rows: DataFrame, zone: str, is_legacy: bool) -> DataFrame:
        return rows.where(F.col(zone).isNotNull()).select(
            F.col(zone).alias("zone"), clock_micros("pickup_datetime").alias("at"), F.lit(is_legacy).alias("legacy"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_partition_writer(sink, [])(pickup_facts(batch, minutes), batch_id)

    both = located(_valid(trips), "PULocationID", False).union(located(legacy, "PUlocationID", True))
    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamJob(writer, lambda: contested_pickups(read_sink(spark, sink, FACT_SCHEMA), minutes))


def ingest_trips(spark: SparkSession, stream: DataFrame, zone_lookup: DataFrame,
                 sink: str, checkpoint: str) -> DataFrame:
    """Ingest the landed files into the merged table; return the table."""
    return run_available(ingest_stream(spark, stream, zone_lookup, sink, checkpoint))


def dedup_trips(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """De-duplicate the landed files into the store; return the store."""
    return run_available(dedup_stream(spark, stream, sink, checkpoint))


def zone_hourly_pickups(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Update live zone-hour pickups with the landed files; return the current counts."""
    return run_available(zone_hourly_pickups_stream(spark, stream, sink, checkpoint))


def company_daily_revenue(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Update live company-day trips and fares with the landed files; return the current table."""
    return run_available(company_daily_revenue_stream(spark, stream, sink, checkpoint))


def location_activity(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Update live location activity with the landed files; return the current table."""
    return run_available(location_activity_stream(spark, stream, sink, checkpoint))


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    root = job_folder(spark, job, data_dir)
    return f"{root}/sink", f"{root}/checkpoint"


def trip_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` into the merged table; return the table."""
    sink, ck = _paths(spark, "trip_stream_ingest", data_dir)
    return ingest_trips(spark, trip_stream(spark, table_path(data_dir, TRIPS)), zones(spark, data_dir), sink, ck)


def stream_trip_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` through exact dedup; return the store."""
    sink, ck = _paths(spark, "stream_trip_dedup", data_dir)
    return dedup_trips(spark, trip_stream(spark, table_path(data_dir, TRIPS)), sink, ck)


def stream_trip_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` through validation; return the quarantined rows."""
    sink, ck = _paths(spark, "stream_trip_quarantine", data_dir)
    _, quarantined = quarantine_trips(spark, trip_stream(spark, table_path(data_dir, TRIPS)), sink, ck)
    return quarantined


def stream_zone_hourly_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` into live zone-hour pickups; return the counts."""
    sink, ck = _paths(spark, "stream_zone_hourly_pickups", data_dir)
    return zone_hourly_pickups(spark, trip_stream(spark, table_path(data_dir, TRIPS)), sink, ck)


def stream_company_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` into live company-day revenue; return the table."""
    sink, ck = _paths(spark, "stream_company_daily_revenue", data_dir)
    return company_daily_revenue(spark, trip_stream(spark, table_path(data_dir, TRIPS)), sink, ck)


def stream_location_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip files of ``data_dir`` into live location activity; return the table."""
    sink, ck = _paths(spark, "stream_location_activity", data_dir)
    return location_activity(spark, trip_stream(spark, table_path(data_dir, TRIPS)), sink, ck)


def stream_contested_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both trip tables of ``data_dir`` into live counts of contested legacy pickups; return the counts."""
    sink, ck = _paths(spark, "stream_contested_pickups", data_dir)
    trips, legacy = (trip_stream(spark, table_path(data_dir, name), schema)
                     for name, schema in ((TRIPS, TRIP_SCHEMA), (LEGACY_TRIPS, LEGACY_TRIP_SCHEMA)))
    return run_available(contested_pickups_stream(spark, trips, legacy, sink, ck))


CONTESTED_PICKUPS_SQL = "WITH " + VALID_TRIPS_SQL + """,
f AS (SELECT PUlocationID AS z, pickup_datetime AS ts, row_number() OVER () AS k FROM fhv_trips WHERE PUlocationID IS NOT NULL),
c AS (SELECT DISTINCT k FROM f JOIN valid ON PULocationID = z AND pickup_datetime BETWEEN ts - INTERVAL 5 MINUTE AND ts + INTERVAL 5 MINUTE)
SELECT z AS LocationID, date_trunc('hour', ts) AS pickup_hour, CAST(count(*) AS BIGINT) AS legacy_pickups,
       CAST(count(c.k) AS BIGINT) AS contested_pickups FROM f LEFT JOIN c ON f.k = c.k GROUP BY 1, 2"""
