"""Finding benchmark items in training text, also when slightly altered.

By the pigeonhole principle, an item within ``k`` edits of some passage, cut
into ``k + 1`` pieces, has at least one piece that occurs there unchanged. All
pieces of all items are searched for at once; around each hit the edit
distance of the whole item is worked out bit-parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.tables import benchmark, documents

# Share of an item's characters that may be inserted, dropped or replaced.
ERROR_SHARE = 0.05
# Characters of benchmark items that are searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000


class Item(NamedTuple):
    """A benchmark item as it is searched for."""

    item_id: int
    text: str
    errors: int
    whole_words: bool = False


def normal(text: str) -> str:
    """Lower-case text with white space as single blanks."""
    return " ".join(text.lower().split())


def error_pieces(item: Item) -> list[tuple[str, int]]:
    """The item cut into one piece more than it may have errors, each with its offset."""
    n = item.errors + 1
    cuts = [len(item.text) * i // n for i in range(n + 1)]
    return [(item.text[a:b], a) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str, whole: bool = False) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    With ``whole`` it is the distance from all of ``text``.

    Myers' algorithm: the differences between neighbours in a column of the
    distance table are the bits of two integers, so a column takes a few
    operations however long the pattern is.
    """
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        across_up = down | (full & ~(diagonal | up))
        across_down = up & diagonal
        distance += bool(across_up & top) - bool(across_down & top)
        across_up = (across_up << 1 | whole) & full
        up = ((across_down << 1) & full) | (full & ~(diagonal | across_up))
        down = across_up & diagonal
        best = min(best, (distance, end))
    return (distance, len(text)) if whole else best


def best_words(item: Item, text: str, start: int) -> int:
    """Least edit distance between a short item and whole words of ``text`` that begin near ``start``."""

    def edges(middle: int) -> list[int]:
        """Places around ``middle`` that do not cut a word."""
        return [i for i in range(max(middle - item.errors, 0), min(middle + item.errors, len(text)) + 1)
                if not (text[max(i - 1, 0):i].isalnum() and text[i:i + 1].isalnum())]

    spans = [(a, b) for a in edges(start) for b in edges(a + len(item.text)) if b > a]
    return min((best_match(item.text, text[a:b], whole=True)[0] for a, b in spans), default=len(item.text))


class LeakFinder:
    """Searches texts for any of the items."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, item in enumerate(items):
            for piece, offset in error_pieces(item):
                found[piece].append((number, offset))
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def leaks(self, text: str) -> dict[int, int]:
        """Items found in the normalised ``text``, each with its least edit distance."""
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                item, start = self.items[number], last + 1 - length - offset
                # Hits that place the item within its errors of each other share one comparison.
                slot = start // (item.errors + 1)
                if best.get(number) == 0 or (number, slot) in tried:
                    continue
                if item.whole_words:
                    distance = best_words(item, text, start)
                else:
                    tried.add((number, slot))
                    low = slot * (item.errors + 1) - item.errors
                    part = text[max(low, 0):low + len(item.text) + 3 * item.errors + 1]
                    distance = 0 if item.text in part else best_match(item.text, part)[0]
                if distance <= item.errors:
                    best[number] = min(distance, best.get(number, distance))
        return {self.items[number].item_id: distance for number, distance in best.items()}


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, min_chars: int = 40,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` for every benchmark item found in a document.

    Both sides are compared in lower case with white space as single blanks.
    An item is found when some passage is within ``error_share`` of the item's
    length in edits. For items under ``min_chars`` characters that passage must
    begin and end with whole words, since parts of everyday words come close to
    them; NULL and empty ones are not searched for. NULL texts contain nothing, and other input columns are not read. Repeated
    documents are reported once per row, repeated items once.

    Items go to the tasks in blocks of about ``block_chars`` characters, so a
    benchmark of any size is searched for, in as many passes as it has blocks.
    """
    text = F.trim(F.regexp_replace(F.lower(F.col("text")), r"\s+", " "))
    usable = items.where(F.length(text) > 0).select("item_id", "text").distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    return reduce(DataFrame.union, [
        _find_block(docs, usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number), error_share, min_chars)
        for number in range(n_blocks)])


def _find_block(docs: DataFrame, items: DataFrame, error_share: float, min_chars: int) -> DataFrame:
    """The leaks of one block of items; its size is bounded, so every task gets it whole."""
    wanted = []
    for row in items.collect():
        text = normal(row.text)
        if text:
            wanted.append(Item(row.item_id, text, int(len(text) * error_share), len(text) < min_chars))
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = LeakFinder(shared.value) if shared.value else None
        for batch in batches:
            rows = [(doc_id, item_id, distance) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    for item_id, distance in (finder.leaks(normal(text)).items() if finder else ())]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return (docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(search, "doc_id long, item_id long, distance long"))


def without_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without ``doc_id`` stay."""
    leaks = find_leaks(docs, items, error_share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, exact or with few edits."""
    return find_leaks(documents(spark, data_dir), benchmark(spark, data_dir))
