"""Counting rows by two keys side by side in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side_counts(df: DataFrame, left: Column, right: Column, key: str,
                        left_name: str, right_name: str, fill_zero: bool) -> DataFrame:
    """Per key value: rows whose ``left`` equals it and rows whose ``right`` does.

    Each row contributes one entry per side, and a single aggregation (with
    map-side partial counts) gives both columns, so no join is needed. A NULL
    key never matches the other side: NULL left keys and NULL right keys form
    two separate rows. A side with no rows is NULL, or 0 with ``fill_zero``.
    """
    sides = df.select(F.explode(F.array(
        F.struct(left.alias("k"), F.lit(0).alias("side")),
        F.struct(right.alias("k"), F.lit(1).alias("side")),
    )).alias("e")).select("e.k", "e.side")
    null_side = F.when(F.col("k").isNull(), F.col("side"))
    counts = sides.groupBy("k", null_side.alias("null_side")).agg(
        F.sum(F.when(F.col("side") == 0, F.lit(1))).cast("long").alias(left_name),
        F.sum(F.when(F.col("side") == 1, F.lit(1))).cast("long").alias(right_name),
    )
    out = counts.select(F.col("k").alias(key), left_name, right_name)
    if fill_zero:
        out = out.fillna(0, subset=[left_name, right_name])
    return out
