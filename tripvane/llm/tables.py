"""Reading corpora and carrying rows through operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.sources.files import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: one row per document."""
    return read_table(spark, data_dir, DOCUMENTS)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human judgements of some documents: ``quality`` and ``toxic``, 0 or 1."""
    return read_table(spark, data_dir, LABELS)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that must not occur in training text."""
    return read_table(spark, data_dir, BENCHMARK)


def texts(docs: DataFrame) -> DataFrame:
    """Only the id and the whole text, NULL text as the empty string."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the untouched input row as one struct ``row``.

    Operators add columns beside ``row``, so an input column may have any
    name without clashing with theirs.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
