"""Licences in documents, looked up by the digest of their canonical text.

A text and a known licence have the same digest when they differ only in case,
punctuation, white space, copyright lines and equivalent spellings. The whole
text of every document is looked up, and each of its lines, since a licence is
often stated as a one-line notice. All of it is DataFrame work; the known
digests are a small table that Spark joins by hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.licence_texts import LICENCE_TEXTS
from tripvane.llm.tables import documents

# Spellings taken as equal, the second one standing for both.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
             ("copyright owner", "copyright holder"), ("authorisation", "authorization"), ("organisation", "organization"),
             ("https", "http")]


# What programs put before and after each line of a comment.
MARKS = r"[ \t\r#*/;%<!>-]*+"


def without_copyright_lines(text: Column) -> Column:
    """``text`` without lines that claim copyright or only reserve all rights, also inside comments.

    A line claims copyright when it begins with that word at the start of a paragraph, or anywhere with a year
    or sign after it. Within a paragraph the bare word may begin a line of the terms.
    """
    claim = rf"{MARKS}copyright\b"
    # Successive claims become one line, which spares the pattern a loop: loops overflow on very long texts.
    joined = F.regexp_replace(text, rf"(?im)^({claim}[^\n]*)\n(?={claim})", "$1\x01")
    opening = F.translate(F.regexp_replace(joined, rf"(?i)(\A{MARKS}\n?|\n{MARKS}\n){claim}[^\n]*", "$1"), "\x01", "\n")
    return F.regexp_replace(opening, rf"(?im)^{MARKS}(?:(?:copyright|\(c\)|©)(?=[ \t]*(?:\(c\)|©|[0-9])).*"
                                     rf"|all rights reserved[.!]?{MARKS})$", "")


def canonical(text: Column) -> Column:
    """Lower-case words with single blanks between them, in one spelling."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, words)


def common_licences(spark: SparkSession) -> DataFrame:
    """The texts that come with the library, as a table ``licence``, ``text``."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in LICENCE_TEXTS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def known_digests(licences: DataFrame) -> DataFrame:
    """Digest and name of each known licence; a digest with several names gets the first."""
    digest = F.sha2(canonical(without_copyright_lines(F.col("text"))), 256)
    return (licences.where(F.col("text").isNotNull()).groupBy(digest.alias("known"))
            .agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences found: ``doc_id``, ``line`` (0: the whole text), ``digest`` and ``licence``.

    Each document has one row for its whole text, with a NULL ``licence``
    when the text is no known licence, and one more for each line that is a
    known notice. Lines are numbered from 1. NULL texts count as empty, and an
    empty text is no licence. Repeated rows are reported once each; other
    input columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    units = F.concat(F.array(without_copyright_lines(text)), F.split(text, "\n"))
    rows = (docs.select("doc_id", F.posexplode(units).alias("line", "unit"))
            .select("doc_id", "line", F.sha2(canonical(F.col("unit")), 256).alias("digest")))
    return (rows.join(known_digests(licences), F.col("digest") == F.col("known"), "left")
            .where((F.col("line") == 0) | F.col("licence").isNotNull())
            .select("doc_id", "line", "digest", "licence"))


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and notices in every document."""
    return scan_licences(documents(spark, data_dir), common_licences(spark))
