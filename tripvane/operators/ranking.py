"""Ordering and ranking without moving a whole result into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripvane.operators.lineage import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order``; the order must be total (break ties).

    Rows are range-partitioned and sorted by Spark; each partition's row
    count gives its starting offset, so no task ever holds more than its own
    range. Only the per-partition counts (one row per partition) meet in one
    place. The numbered rows are checkpointed once, so the counts and the
    rows they number come from the same run.
    """
    ordered = materialize(df.orderBy(*order)
                          .withColumn("__part", F.spark_partition_id())
                          .withColumn("__mono", F.monotonically_increasing_id()))
    # Row position inside its partition: the id's low 33 bits.
    ordered = ordered.withColumn("__pos", F.col("__mono").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    ranked = ordered.join(offsets, "__part", "inner")
    return (ranked.withColumn(name, (F.col("__offset") + F.col("__pos") + 1).cast("int"))
            .drop("__part", "__mono", "__pos", "__offset"))


def top_k(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Rows ranked 1..n in ``order``, keeping ranks up to ``k`` when it is given.

    With ``k`` Spark plans a distributed partial top-k (each task keeps its
    best ``k``), and only those ``k`` rows are numbered together.
    """
    if k is None:
        return global_rank(df, order, name)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
