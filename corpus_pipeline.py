"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.decontamination import without_leaks
from tripvane.llm.line_dedup import drop_shared_lines
from tripvane.llm.packing import pack, vocabulary_file
from tripvane.llm.quality import quality_rules
from tripvane.llm.simhash import one_per_group
from tripvane.llm.tables import benchmark, documents, labels, packed
from tripvane.operators.lineage import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, rows unchanged.

    NULL and empty texts fail them; repeated rows are judged alike.
    """
    return quality_rules(packed(docs), labels(spark, data_dir)).where("kept").select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text.

    NULL texts stay NULL, and rows without ``doc_id`` stay as they are. All other columns are unchanged.
    """
    edited = drop_shared_lines(docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row")))
    edited = edited.select("row.*", "text").select(*docs.columns)
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return edited


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, rows unchanged."""
    return one_per_group(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, rows unchanged; NULL texts and rows without ``doc_id`` stay."""
    return without_leaks(docs, benchmark(spark, data_dir))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences, a row per piece; a NULL text is its end mark alone."""
    return pack(docs, vocabulary_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage reads what the one before wrote."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
