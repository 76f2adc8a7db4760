"""Parquet and CSV scans and sinks.

Tables live in folders (or single files) named ``<name>.parquet`` under a data
folder. CSV is written so that it reads back to the same values: blanks are
kept, NULL is written as ``\\N`` so it stays apart from the empty string, and
timestamps keep their microseconds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripvane.sources.schemas import SchemaMismatch

# CSV options that make a write and a read with a declared schema a round trip.
CSV_ROUND_TRIP = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
}


# Partitions that a task writes at the same time; rows of further ones are sorted first.
OPEN_PARTITIONS = 200
_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of table ``name`` in ``data_dir`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of a file or folder; Spark prunes columns and pushes filters."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  only_present_partitions: bool = False) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    With ``only_present_partitions`` only the partitions that occur in ``df``
    are replaced and all others stay untouched (dynamic partition overwrite).
    A task keeps a file open for each partition it meets, so that its rows are
    not sorted by partition, which would spill large tasks to disk.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_present_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf = df.sparkSession.conf
    before = conf.get(_WRITERS_CONF)
    conf.set(_WRITERS_CONF, str(OPEN_PARTITIONS))
    try:
        writer.parquet(path)
    finally:
        conf.set(_WRITERS_CONF, before)


def write_csv(df: DataFrame, path: str, num_files: int | None = None, compression: str = "none",
              max_rows: int = 0) -> None:
    """Replace the CSV folder at ``path`` with ``df``, header line included.

    ``num_files`` spreads the rows evenly over that many files with a
    round-robin shuffle; ``None`` keeps the input partitioning and writes one
    file per partition, which is what large inputs want. A compressed file is
    read by one task; ``max_rows`` begins a new file after so many rows (0: never).
    """
    if num_files:
        df = df.repartition(num_files)
    (df.write.mode("overwrite").options(**CSV_ROUND_TRIP).option("maxRecordsPerFile", max_rows)
     .csv(path, compression=compression))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer_schema: bool = False, multi_line: bool = False) -> DataFrame:
    """CSV scan of a file, folder or glob with a header line.

    Pass ``schema`` to bind columns to declared types without an inference
    pass; a row that does not fit it stops the job. ``infer_schema`` is only
    for exploring unknown files. Text values
    that contain line breaks are written quoted and need ``multi_line`` to be
    read back whole; it makes each file one task, so it is off by default and
    files stay splittable.
    """
    reader = spark.read.options(**CSV_ROUND_TRIP)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _parsed(raw: Column, field: T.StructField) -> Column:
    """``raw`` text as the field's type; a value that does not parse stops the job."""
    if field.dataType == T.StringType():
        return raw
    value = raw.try_cast(field.dataType)
    problem = F.raise_error(F.concat(F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), raw))
    return F.when(raw.isNotNull() & value.isNull(), problem.cast(field.dataType)).otherwise(value)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV scan of a file, folder or glob that finds the columns of ``schema`` by each file's own header.

    Files may order their columns differently; names match regardless of
    case. Text comes back exactly, line breaks included, with quotes inside a
    value doubled. A file without one of the columns raises ``SchemaMismatch``;
    a row of the wrong length or a value that does not parse stops the job. An
    empty unquoted cell is NULL.

    The first lines of all files are found in one distributed pass, and files
    with equal headers are scanned together.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    headers = (lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "place").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect())
    options = {**CSV_ROUND_TRIP, "multiLine": "true", "escape": '"', "mode": "FAILFAST"}
    parts = []
    for found in headers:
        rows = spark.read.options(**options).csv(found.files)
        names = {name.strip().lower(): name for name in rows.columns}
        missing = [f.name for f in schema.fields if f.name.lower() not in names]
        if missing:
            raise SchemaMismatch(f"no column {', '.join(missing)} in {found.files[0]}")
        parts.append(rows.select(*[_parsed(F.col(f"`{names[f.name.lower()]}`"), f).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def stream_source_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a streamed table.

    A table stored as a single file is watched through its folder with a
    name filter, because a file stream needs a folder.
    """
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return folder or ("/" if path.startswith("/") else "."), name
    return path, None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def versions(spark: SparkSession, folder: str, key: str, complete: bool = True) -> dict[int, str]:
    """The tables ``<key>=<number>`` in ``folder`` by number; ``complete`` ones have the mark of a finished write."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{key}=*" + ("/_SUCCESS" if complete else ""))
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath) or []
    paths = [(status.getPath().getParent() if complete else status.getPath()).toString() for status in found]
    return {int(path.rpartition("=")[2]): path for path in paths}
