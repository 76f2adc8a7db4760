"""Secrets left in texts: assigned passwords and tokens, access keys, long hexadecimal keys.

Fixed rules find the plain forms. Besides them, every token that could be a
key becomes a candidate, and a convolutional network over its characters and
those around it judges it. The network learns from all labelled findings of the
corpus and from made-up keys, in forms that the rules miss, put into every text; its
threshold is the highest that still recalls the wanted share of held-out secrets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.char_network import CharNetwork, encoded, fit_network
from tripvane.llm.examples import CONTEXT_CHARS, made_up, no_secret, secret
from tripvane.llm.spans import SPANS, Span, ordered, overlaps, summary
from tripvane.llm.tables import documents, packed

KINDS = ("assign", "access", "hex")
# What the network adds is listed after the kinds of the rules.
ADDED = "key"
# Findings that one task trains on.
FINDINGS_PER_TASK = 20_000
# Characters around a candidate that the network sees.
AROUND = 24

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_DIGIT = re.compile(r"[0-9]")


def rule_spans(text: str) -> list[Span]:
    """Secrets found by the fixed rules, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    return ordered(found, KINDS)


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens of 16 and more characters of keys that hold a digit."""
    return [m.span() for m in _TOKEN.finditer(text) if _DIGIT.search(m[0])] if _DIGIT.search(text) else []


def view(text: str, start: int, end: int) -> np.ndarray:
    """What the network sees: the characters before the candidate, all of the candidate, and those after it."""
    return encoded(text[max(0, start - AROUND):start], text[start:end], text[end:end + AROUND])


class SecretModel(NamedTuple):
    """The network and its threshold; no network: nothing is added to the rules."""

    network: CharNetwork | None
    threshold: float


def fit(findings: DataFrame, recall: float = 0.99, per_task: int = FINDINGS_PER_TASK) -> SecretModel:
    """Learn from all labelled ``findings(view array<int>, secret int)``, equal ones once.

    Both classes weigh the same, however many findings they have. A quarter is held out; the threshold is
    the highest probability at which ``recall`` of the held-out secrets are found.
    """
    order = F.xxhash64("view")
    known = findings.distinct().withColumn("held", F.pmod(order, F.lit(4)) == 0).persist()
    counts = {(r.secret, r.held): r["count"] for r in known.groupBy("secret", "held").count().collect()}
    n = [counts.get((y, False), 0) for y in (0, 1)]
    if not all(n) or not counts.get((1, True)) or sum(counts.values()) < 20:
        known.unpersist()
        return SecretModel(None, 2.0)
    weight = F.when(F.col("secret") == 1, sum(n) / (2 * n[1])).otherwise(sum(n) / (2 * n[0]))
    training = (known.where(~F.col("held")).select("view", F.col("secret").alias("y"), weight.alias("weight"))
                .repartition(-(-sum(n) // per_task)).sortWithinPartitions(order, "view", "y").persist())
    network = fit_network(training, sum(n))

    @F.pandas_udf("double")
    def probability(views: pd.Series) -> pd.Series:
        return views.map(network.probability)

    threshold = (known.where(F.col("held") & (F.col("secret") == 1)).select(probability("view").alias("p"))
                 .agg(F.percentile_approx("p", 1 - recall, 1_000_000)).first()[0])
    training.unpersist()
    known.unpersist()
    return SecretModel(network, threshold)


def labelled_by_rule(docs: DataFrame) -> DataFrame:
    """Every candidate of ``docs``, labelled as a secret when a fixed rule confirms it."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spots = candidates(text)
                known = rule_spans(text) if spots else []
                rows += [(view(text, a, b), int(overlaps(a, b, known))) for a, b in spots]
            yield pd.DataFrame(rows, columns=["view", "secret"])

    return docs.where(F.col("text").isNotNull()).select("text").mapInPandas(label, "view array<int>, secret int")


def made_up_findings(docs: DataFrame) -> DataFrame:
    """A made-up key or harmless token in the beginning of every text of ``docs``, labelled, as the network sees it."""

    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                seed = zlib.crc32(text.encode("utf-8", "surrogatepass"))
                example = made_up([text, text], secret, no_secret, seed)[seed % 2]
                rows.append((view(*example[:3]), int(example.real)))
            yield pd.DataFrame(rows, columns=["view", "secret"])

    return (docs.where(F.length(F.trim("text")) > 0).select(F.substring("text", 1, CONTEXT_CHARS).alias("text"))
            .mapInPandas(put, "view array<int>, secret int"))


def all_spans(text: str, model: SecretModel) -> list[Span]:
    """Secrets by rule, and the other candidates that the network accepts."""
    found = rule_spans(text)
    spots = [s for s in candidates(text) if not overlaps(*s, found)] if model.network else []
    found += [Span(ADDED, a, b, False) for a, b in spots if model.network.probability(view(text, a, b)) >= model.threshold]
    return ordered(found, (*KINDS, ADDED))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``docs`` with ``secrets``: the spans of secrets in each text.

    A NULL or empty text has none. Rows are judged one by one, so repeated
    rows and rows without ``doc_id`` get their spans like any other. The new
    column replaces an input column of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [s._asdict() for s in all_spans(text, shared.value)])

    found = packed(docs).select("row", find(F.coalesce("text", F.lit(""))).alias("secrets"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "secrets"], "secrets")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; the network learns from the candidates that the rules confirm and from made-up ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit(labelled_by_rule(docs).union(made_up_findings(docs)))
    return summary(find_secrets(docs, model), "secrets", KINDS)
