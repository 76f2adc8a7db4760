"""Spans found in texts: their column type, order and printed form."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"


class Span(NamedTuple):
    """A stretch of a text in code points, ``end`` exclusive, found by a fixed rule or added by a model."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


def ordered(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < s.end and s.start < end for s in spans)


def printed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: spans found by rule of each kind, a digest of them, and all spans printed."""
    rule = F.filter(F.col(spans), lambda s: s["by_rule"])
    names = F.transform(rule, lambda s: s["kind"])
    counts = [(F.size(names) - F.size(F.array_remove(names, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(printed(rule).cast("binary"), 256).alias("base_sha256"),
                        printed(F.col(spans)).alias("spans"))
