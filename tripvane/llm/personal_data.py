"""Personal data: contact and payment details in texts.

Fixed rules find e-mail and IP addresses, payment cards and phone numbers.
Besides them, generators propose every stretch that might be such a detail,
overlapping ones too, and boosted trees judge the proposals by their format and
the text around them. The trees learn from proposals that the rules confirm or
not, without seeing the marks the rules go by, and from made-up details in
forms that the rules miss. A threshold set on held-out proposals decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.boosted_trees import BoostedTrees, fit_trees
from tripvane.llm.examples import contexts, detail, made_up, no_detail
from tripvane.llm.spans import SPANS, Span, ordered, overlaps, summary
from tripvane.llm.tables import documents, packed

KINDS = ("email", "ip", "card", "phone")
# What the trees add is listed after the kinds of the rules.
ADDED = "detail"
# Proposals of each outcome used for training, at most.
MAX_EXAMPLES = 3000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Numbers begin at the start of a run of digits: a longer match would have begun there.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z])")
_ADDRESS = re.compile(r"(?<!\S)[^\s@]+(?:@|\x20?[\[(](?:at|AT)[\])]\x20?)[^\s@]{3,}")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else free
        if domain:
            yield Span("email", start, free)
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[Span]:
    """Details found by the fixed rules, in order."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
        if "+" in text:
            found += [Span("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return ordered(found, KINDS)


def proposals(text: str) -> list[tuple[int, int]]:
    """Stretches that might be a personal detail; they may overlap."""
    found = [m.span() for m in _NUMBER.finditer(text)] if _DIGIT.search(text) else []
    if "@" in text or "at]" in text.lower() or "at)" in text.lower():
        found += [m.span() for m in _ADDRESS.finditer(text)]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a proposal and of the 30 characters on either side; neither check sums nor a leading plus."""
    own = text[start:end].lstrip("+")
    before, after = text[max(0, start - 30):start], text[end:end + 30]
    groups = re.findall(r"[0-9]+", own)
    around = (before + after).lower()
    return [
        end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
        own.count("."), own.count("-"), own.count(" "), own.count("("), own.count("@"), sum(c.isalpha() for c in own),
        max([int(g[:6]) for g in groups], default=0), sum(c.isdigit() for c in around), sum(c.isalpha() for c in around),
        sum(c in "|#*$%<>=/" for c in around), before[-1:].isspace() or not before, after[:1].isspace() or not after,
        sum(w in around for w in ("mail", "phone", "tel", "call", "card", "contact", "address")),
    ]


class DetailModel(NamedTuple):
    """Trees and the least probability at which a proposal is redacted; no trees: nothing is added."""

    trees: BoostedTrees | None
    threshold: float


def calibrated_threshold(p: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest probability from which at least ``precision`` of the held-out proposals are real.

    It lies halfway to the next proposal below.
    """
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    below = np.append(p[order][1:], 0)
    good = np.flatnonzero((right >= precision) & (below < p[order]))
    return float(p[order][good[-1]] + below[good[-1]]) / 2 if len(good) else 2.0


def fit(docs: DataFrame, precision: float = 0.98, max_examples: int = MAX_EXAMPLES) -> DetailModel:
    """Learn from made-up details, and from at most ``max_examples`` different confirmed and as many unconfirmed proposals."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spots = proposals(text)
                known = rule_spans(text) if spots else []
                rows += [(features(text, a, b), int(overlaps(a, b, known))) for a, b in spots]
            yield pd.DataFrame(rows, columns=["x", "y"])

    found = docs.where(F.col("text").isNotNull()).select("text").mapInPandas(examples, "x array<double>, y int").persist()
    picked = [found.where(F.col("y") == y).distinct().orderBy(F.xxhash64("x"), "x").limit(max_examples) for y in (0, 1)]
    rows = picked[0].union(picked[1]).collect()
    found.unpersist()
    invented = [(features(text, *spot), int(real)) for text, start, end, real in made_up(contexts(docs), detail, no_detail)
                for spot in proposals(text) if overlaps(*spot, [Span(ADDED, start, end)])]
    x, y = np.array([*[r.x for r in rows], *[x for x, _ in invented]]), np.array([*[r.y for r in rows], *[y for _, y in invented]])
    if len(set(y.tolist())) < 2 or len(y) < 20:
        return DetailModel(None, 2.0)
    held = np.arange(len(y)) % 4 == 0
    trees = fit_trees(x[~held], y[~held])
    return DetailModel(trees, calibrated_threshold(trees.probabilities(x[held]), y[held], precision))


def all_spans(text: str, model: DetailModel) -> list[Span]:
    """Details by rule, and the proposals beside them that the trees accept, the likeliest first."""
    found = rule_spans(text)
    spots = [s for s in proposals(text) if not overlaps(*s, found)] if model.trees else []
    if spots:
        p = model.trees.probabilities(np.array([features(text, a, b) for a, b in spots], dtype=float))
        for i in np.argsort(-p, kind="stable"):
            if p[i] >= model.threshold and not overlaps(*spots[i], found):
                found.append(Span(ADDED, *spots[i], False))
    return ordered(found, (*KINDS, ADDED))


def find_personal_data(docs: DataFrame, model: DetailModel) -> DataFrame:
    """``docs`` with ``personal_data``: the spans of personal details in each text.

    A NULL or empty text has none. Rows are judged one by one, so repeated
    rows and rows without ``doc_id`` get their spans like any other. The new
    column replaces an input column of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [s._asdict() for s in all_spans(text, shared.value)])

    found = packed(docs).select("row", find(F.coalesce("text", F.lit(""))).alias("personal_data"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "personal_data"], "personal_data")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal details in every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return summary(find_personal_data(docs, fit(docs)), "personal_data", KINDS)
