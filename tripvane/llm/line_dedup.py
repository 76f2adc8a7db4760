"""Dropping lines that many documents share, against levelled runs of line digests.

Digests of lines live in runs: tables sorted by digest, each digest in one run
only. A new batch of documents is anti-joined with the runs; lines never seen
before become the batch's own run, and lines seen before leave a small tally.
When a level holds ``fanout`` runs they are merged into one run of the next
level, so a batch meets a number of runs that grows with the logarithm of
the batches. Text never enters the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.tables import documents, packed
from tripvane.operators.lineage import stored

BLANKS = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def line_key(line: bytes) -> bytes:
    """The line without outer white space and with A-Z in lower case."""
    return line.strip(BLANKS).lower()


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """128-bit digest of the line's key; None when the key has fewer than ``min_chars`` code points."""
    key = line_key(line)
    if len(key) < min_chars or len(key.translate(None, CONTINUATION_BYTES)) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row ``(digest, doc_id)`` per document and distinct long line in it."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(digest, doc_id) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for digest in {line_digest(x, min_chars) for x in bytes(text).split(b"\n")} if digest]
            yield pd.DataFrame(found, columns=["digest", "doc_id"]).astype({"doc_id": "int64"})

    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return (known.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(digests, "digest binary, doc_id long"))


class LineRuns:
    """Levelled runs of line digests with the number of documents and the largest document id of each."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.tallies: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``(digest, doc_id)`` rows."""
        batch = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self.runs():
            batch = stored(batch, "line-batch")
            seen = _union(self.runs()).select("digest")
            self.tallies.append(batch.join(seen, "digest", "left_semi"))
            batch = batch.join(seen, "digest", "left_anti")
        self.levels[0].append(stored(batch.sortWithinPartitions("digest"), "line-run"))
        self._compact()

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                merged = _union(level).repartition("digest").sortWithinPartitions("digest")
                self.levels[depth + 1].append(stored(merged, "line-run"))
                level.clear()

    def frequent(self, min_docs: int) -> DataFrame:
        """Digests found in at least ``min_docs`` documents, with the largest document id."""
        return (_union(self.runs() + self.tallies).groupBy("digest")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
                .where(F.col("n_docs") >= min_docs))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are split at ``\\n`` and compared without outer white space and
    with A-Z in lower case. A line of at least ``min_chars`` code points that
    occurs in at least ``min_docs`` documents loses all its copies except
    those in the largest ``doc_id`` that holds it. The others stay as they are.

    An empty or NULL text has one (empty) line; NULL stays NULL. Rows without
    ``doc_id`` are returned unchanged and do not count. Rows that repeat a
    ``doc_id`` count as one document each and are all edited alike. The two
    new columns replace input columns of the same name. ``batches`` is the
    number of portions in which the documents enter the runs.
    """
    lines = stored(document_lines(docs, min_chars)
                   .withColumn("batch", F.pmod(F.hash("doc_id"), F.lit(batches))), "lines")
    runs = LineRuns()
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number).select("digest", "doc_id"))
    # Written first, so that the join reads plain shuffles, of which Spark splits those of frequent lines.
    frequent = stored(runs.frequent(min_docs), "frequent-lines")
    drops = (lines.join(frequent, "digest").where(F.col("doc_id") < F.col("last_doc"))
             .select("doc_id", "digest").distinct()
             .groupBy(F.col("doc_id").alias("edited")).agg(F.collect_list("digest").alias("drops")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(text: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for value, digests in zip(text, drops):
            parts = (value or "").split("\n")
            kept = parts
            if digests is not None and len(digests):
                gone = {bytes(x) for x in digests}
                kept = [x for x in parts if line_digest(x.encode(), min_chars) not in gone]
            rows.append((None if value is None else "\n".join(kept), len(parts), len(parts) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    edited = (packed(docs).join(drops, F.col("doc_id") == F.col("edited"), "left")
              .select("row", without("text", "drops").alias("edit")))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return edited.select(*[F.col("edit.text") if c == "text" else F.col("row").getField(c).alias(c) for c in others],
                         "edit.n_lines", "edit.n_dropped")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, lines dropped because many documents share them, and the digest of what stays."""
    return (drop_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))
