"""Exact equal-width histograms between the minimum and the maximum."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("index", T.IntegerType()), T.StructField("bin", T.DoubleType()),
    T.StructField("upper", T.DoubleType()), T.StructField("frequency", T.LongType()),
])


def equal_width_histogram(values: Column, df: DataFrame, buckets: int = 20) -> DataFrame:
    """Histogram of ``values`` in ``buckets`` equal-width buckets from min to max.

    NULL and NaN are skipped; an infinite value fails the job. A value ``x``
    falls in ``min(floor((x - lo) / w), buckets - 1)`` with ``w = (hi - lo) /
    buckets``, so only the last bucket is closed. Empty buckets appear with
    frequency 0. When all values are equal there is one bucket; with no
    values there are no rows.

    Two passes over the values, each an aggregation with map-side partial
    results: the first brings back the three bounds (one row), which the
    second uses as constants to count values per bucket.
    """
    spark = df.sparkSession
    xs = df.select(values.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    lo, hi, n = xs.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if not n:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if math.isinf(lo) or math.isinf(hi):
        raise ValueError("histogram over an infinite value")
    w = (hi - lo) / buckets
    nb = 1 if lo == hi else buckets
    lo_c, w_c = F.lit(lo), F.lit(w)
    index = (F.lit(0) if w == 0 else
             F.least(F.floor((F.col("x") - lo_c) / w_c), F.lit(buckets - 1))).cast("int")
    counts = xs.groupBy(index.alias("index")).agg(F.count(F.lit(1)).alias("frequency"))
    grid = spark.range(nb).select(F.col("id").cast("int").alias("index"))
    return (grid.join(counts, "index", "left").select(
        "index",
        (lo_c + F.col("index") * w_c).alias("bin"),
        F.when(F.col("index") == nb - 1, F.lit(hi)).otherwise(lo_c + (F.col("index") + 1) * w_c).alias("upper"),
        F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency")))
