"""Quality rules: keep documents that read like trusted text.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are estimated, one from trusted documents and
one from the whole corpus; a document's score is the mean log ratio of its
words and pairs under the two. The threshold lies below the scores of trusted
documents that the multinomials have not seen, by a multiple of their spread, so
one and the same cut applies to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm import ngrams
from tripvane.llm.tables import documents, labels, packed

BUCKETS = 1 << 16
# Trusted documents read for the target multinomial and the threshold, at most.
MAX_TRUSTED = 20_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class QualityModel(NamedTuple):
    """Log ratio per bucket (None without trusted documents) and the least score kept."""

    ratios: np.ndarray | None
    threshold: float


def buckets(words: np.ndarray) -> np.ndarray:
    """Bucket numbers of the words and word pairs."""
    return (np.concatenate([words, ngrams.windows(words, 2)]) >> np.uint64(48)).astype(np.int64)


def score(words: np.ndarray, ratios: np.ndarray | None) -> float:
    """Mean log ratio of the words and word pairs; 0 for a text without words."""
    return float(ratios[buckets(words)].mean()) if ratios is not None and len(words) else 0.0


def repeated_words(words: np.ndarray, size: int = 8) -> int:
    """Words inside windows of ``size`` words that occur more than once."""
    keys = ngrams.windows(words, size)
    if len(keys) < 2:
        return 0
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(keys, twice).astype(np.int64)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:len(keys)] += starts
    edges[size:size + len(keys)] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measures(raw: bytes, data: np.ndarray, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    lines = [line for line in raw.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    solid = int((ngrams.STARTS_CHARACTER & ~ngrams.IS_BLANK)[data].sum())
    return len(words), solid, int(SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated_words(words)


def trusted_sample(judged: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``limit`` documents judged good and not toxic, picked by a hash of the id."""
    good = judged.where((F.col("quality") == 1) & (F.col("toxic") == 0) & F.col("doc_id").isNotNull())
    return (good.select(F.col("doc_id").alias("trusted_id")).distinct()
            .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(limit))


def threshold(scores: np.ndarray, trusted_share: float) -> float:
    """The score that ``trusted_share`` of normally distributed ``scores`` reach.

    The spread is taken between the median and the lowest tenth, so a few
    documents wrongly labelled as good do not move the threshold.
    """
    low, middle = np.quantile(scores, [0.1, 0.5])
    return float(middle - (middle - low) * NormalDist().inv_cdf(trusted_share) / NormalDist().inv_cdf(0.9))


def fit(docs: DataFrame, judged: DataFrame, trusted_share: float = 0.999, smoothing: float = 10.0) -> QualityModel:
    """Count the buckets of every document and of half the trusted ones, and set the threshold by the other half.

    About ``trusted_share`` of the trusted documents reach the threshold, see
    :func:`threshold`. ``smoothing`` counts are added to what is found and to what is
    expected in a bucket, so that rare buckets say little.
    Only per-bucket totals and the trusted documents' scores reach the driver.
    """
    spark = docs.sparkSession
    # Bounded by MAX_TRUSTED ids, so it may be sent to every task.
    sample = trusted_sample(judged)
    counted_half, held_out = (F.broadcast(sample.where(F.pmod(F.xxhash64("trusted_id"), F.lit(2)) == half)) for half in (0, 1))
    body = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    marked = body.join(counted_half, F.col("doc_id") == F.col("trusted_id"), "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, trusted in zip(batch["text"], batch["trusted"]):
                found = np.bincount(buckets(ngrams.word_hashes(np.frombuffer(text, np.uint8))), minlength=BUCKETS)
                totals[0] += found
                if trusted:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": used, "n": totals[0, used], "n_trusted": totals[1, used]})

    counted = (marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
               .mapInPandas(count, "bucket long, n long, n_trusted long")
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")).toPandas())
    totals = np.zeros((2, BUCKETS))
    totals[:, counted["bucket"]] = counted["n"], counted["n_trusted"]
    n_all, n_trusted = totals.sum(axis=1)
    if not n_trusted:
        return QualityModel(None, 0.0)
    ratios = np.log((totals[1] + smoothing) / (totals[0] * n_trusted / n_all + smoothing))
    model = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("double")
    def scores(text: pd.Series) -> pd.Series:
        return text.map(lambda x: score(ngrams.word_hashes(np.frombuffer(x, np.uint8)), model.value)).astype(float)

    unseen = body.join(held_out, F.col("doc_id") == F.col("trusted_id")).select(scores("text").alias("score")).toPandas()
    if unseen.empty:
        return QualityModel(None, 0.0)
    return QualityModel(ratios, threshold(unseen["score"].to_numpy(), trusted_share))


def quality_rules(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with its measures, ``score``, ``base_failed`` and ``kept``.

    Documents under 20 words, and those with over 30 % of their words in
    repeated 8-word windows, fail the base rules. The others are kept when
    their score reaches the threshold learned by :func:`fit`. NULL and empty
    texts have no words and fail. Rows that repeat are judged alike. Without
    trusted documents every document that passes the base rules is kept. The
    new columns replace input columns of the same name.
    """
    model = fit(docs, judged)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(MEASURES + ", score double")
    def judge(text: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in text:
            data = np.frombuffer(raw, np.uint8)
            words = ngrams.word_hashes(data)
            rows.append((*measures(raw, data, words), score(words, shared.value.ratios)))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])

    judged_rows = packed(docs).select("row", judge(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("q"))
    failed = (F.col("q.n_words") < 20) | (100 * F.col("q.n_repeat_words") > 30 * F.col("q.n_words"))
    added = {**{c.split()[0]: F.col("q." + c.split()[0]) for c in MEASURES.split(", ")}, "base_failed": failed,
             "kept": ~failed & (F.col("q.score") >= model.threshold), "score": F.col("q.score")}
    return judged_rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in added],
                              *[column.alias(name) for name, column in added.items()])


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules(documents(spark, data_dir).select("doc_id", "text"), labels(spark, data_dir)).drop("text")
