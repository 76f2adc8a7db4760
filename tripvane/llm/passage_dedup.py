"""Removing passages that occur earlier in the corpus, by hashing sentences and lines.

Texts are cut into units at line breaks and sentence ends. The digests of the
normalised units are grouped over all documents, and the occurrence with the
lowest rank is the original. Every other occurrence is a repeat, and repeats
that touch are one passage. The original stays and the others go, with the
offsets they had in their texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.tables import documents
from tripvane.operators.lineage import stored

# Words in whole sentences from which on a repeated passage is removed. A passage of 50 words that begins
# and ends in mid-sentence mostly holds as many; stock phrases, which clean documents share, do not.
PASSAGE_WORDS = 15
UNIT = re.compile(r"[^\s.!?][^\n.!?]*[.!?]*")


class Stretch(NamedTuple):
    """Successive units of a text: offsets, the words before its start and its end, and digest."""

    start: int
    end: int
    first_word: int
    last_word: int
    digest: bytes


def text_stretches(text: str, min_words: int) -> Iterator[Stretch]:
    """Every unit of ``min_words`` words or more, and shorter ones with as many neighbours as that takes.

    A short unit is joined to the units after it, and also to those before
    it, so that it is found at either end of a repeated passage. Case and
    white space make no difference to the digests.
    """
    units, before = [], [0]
    for found in UNIT.finditer(text):
        words = found[0].lower().split()
        units.append((found.start(), found.end(), " ".join(words)))
        before.append(before[-1] + len(words))
    ranges = set()
    for i in range(len(units)):
        after = bisect_left(before, before[i] + min_words)
        if after <= len(units):
            ranges.add((i, after))
        if before[i + 1] >= min_words:
            ranges.add((bisect_right(before, before[i + 1] - min_words) - 1, i + 1))
    for i, j in ranges:
        joined = " ".join(unit[2] for unit in units[i:j])
        yield Stretch(units[i][0], units[j - 1][1], before[i], before[j],
                      xxhash.xxh3_128_digest(joined.encode("utf-8", "surrogatepass")))


def repeated_passages(docs: DataFrame, min_words: int = 5, min_passage: int = 0) -> DataFrame:
    """Passages that occur earlier: ``doc_id``, ``start``, ``end``, ``n_words``, ``first_doc_id``, ``first_start``.

    Occurrences are ranked by ``doc_id``, then by place in the text. Every
    unit with an earlier occurrence is reported, successive ones as one
    passage, if that has at least ``min_passage`` words. Units under ``min_words`` words, such as "Mr." or "Yes.", occur
    everywhere; they count as repeated when they are so together with their
    neighbours. Offsets are code points, ``end`` exclusive, and
    ``first_doc_id`` and ``first_start`` point to the original of the
    passage's beginning.

    NULL and empty texts have no units. Rows without ``doc_id`` have no rank
    and are left out. Rows that repeat are occurrences at one and the same
    rank, and none of them is earlier. Other input columns are not read.
    """

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = [(doc_id, *found) for doc_id, text in zip(part["doc_id"], part["text"])
                        for found in text_stretches(text, min_words)]
                yield pd.DataFrame(rows, columns=["doc_id", *Stretch._fields])

    found = stored(docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
                   .select(F.col("doc_id").cast("long"), "text")
                   .mapInPandas(stretches, "doc_id long, start int, end int, first_word int, last_word int, digest binary"),
                   "text-units")
    # Written first, so that the join reads plain shuffles, of which Spark splits those of frequent units.
    firsts = stored(found.groupBy("digest")
                    .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                    .where(F.col("n") > 1).select("digest", "first"), "repeated-units")
    repeats = found.join(firsts, "digest").where(F.struct("doc_id", "start") > F.col("first"))

    @F.pandas_udf("array<struct<start: long, end: long, n_words: long, first_doc_id: long, first_start: long>>")
    def merged(repeats: pd.Series) -> pd.Series:
        return repeats.map(_merged)

    per_document = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list(
        F.struct("first_word", "last_word", "start", "end", "first"))).alias("repeats"))
    return per_document.select("doc_id", F.inline(merged("repeats"))).where(F.col("n_words") >= min_passage)


def _merged(repeats: list[dict]) -> list[dict]:
    """Repeats in order of their first word, those that touch or overlap as one passage."""
    passages, first_word, last_word = [], 0, -1
    for repeat in repeats:
        if repeat["first_word"] > last_word:
            passages.append({"start": repeat["start"], "end": repeat["end"],
                             "first_doc_id": repeat["first"]["doc_id"], "first_start": repeat["first"]["start"]})
            first_word = repeat["first_word"]
        last_word = max(last_word, repeat["last_word"])
        passages[-1]["end"] = max(passages[-1]["end"], repeat["end"])
        passages[-1]["n_words"] = last_word - first_word
    return passages


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` cut out of ``text``, ``removed``: those passages, and ``kept``: what stays.

    Both are in the original offsets and in order. NULL texts stay NULL, and
    documents without passages stay as they are. The new columns replace input
    columns of the same name.
    """
    details = [c for c in passages.columns if c not in ("doc_id", "start", "end")]
    cuts = (passages.groupBy(F.col("doc_id").alias("cut_id"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", *details))).alias("cuts")))

    @F.pandas_udf("text string, kept array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, cuts):
            at, kept = 0, []
            for span in gone:
                if span["start"] > at:
                    kept.append({"start": at, "end": span["start"]})
                at = max(at, span["end"])
            if text is not None and at < len(text):
                kept.append({"start": at, "end": len(text)})
            rows.append((None if text is None else "".join(text[k["start"]:k["end"]] for k in kept), kept))
        return pd.DataFrame(rows, columns=["text", "kept"])

    # The text travels once, inside the row.
    edited = (docs.select(F.struct("*").alias("row")).join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")
              .select("row", F.coalesce("cuts", F.array()).alias("removed"))
              .withColumn("edit", cut("row.text", F.transform("removed", lambda c: F.struct(c["start"], c["end"])))))
    return edited.select(*[F.col("edit.text") if c == "text" else F.col("row").getField(c).alias(c)
                           for c in docs.columns if c not in ("removed", "kept")], "removed", "edit.kept")


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document because it occurs earlier, what stays, and the digest of the text left."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return (without_passages(docs, repeated_passages(docs, min_passage=PASSAGE_WORDS))
            .select("doc_id", "removed", "kept", F.sha2("text", 256).alias("kept_sha256")))
