"""Stretches of a text that repeat the same few words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal,
with no shorter period. Each is found from a block of words inside it whose
length, a power of two, is at least the period but less than twice it. Copies
of a block that lie less than its length apart form an arithmetic progression,
whose step is the period; so the nearest copy in the windows beside a block
gives the only period worth trying there. A wavelet tree over the suffix array
finds these copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripvane.llm.tables import texts

LEAST_WORDS, LEAST_REPEATS = 6, 4
# Texts are searched together until they hold this many words; a longer text is searched alone.
WORDS_AT_ONCE = 200_000
RUN = "struct<start: long, length: long, period: long>"


class SortedSuffixes(NamedTuple):
    """Suffixes in order, and for each power of two the place where those with the same first words begin."""

    order: np.ndarray
    first: list[np.ndarray]


def sort_suffixes(words: np.ndarray, longest: int) -> SortedSuffixes:
    """Sort by twice as many words each time, up to ``longest``; only suffixes still tied are moved.

    ``words`` holds a number per word. Each text ends with a number of its own, so tied suffixes never reach past an end.
    """
    order = np.argsort(words, kind="stable")
    key = words[order]
    place = np.arange(len(words))
    begins = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
    first = [np.empty(len(words), dtype=np.int32)]
    first[0][order] = begins
    width = 1
    while 2 * width <= longest:
        begins = first[-1][order]
        same = begins[1:] == begins[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        own = order[tied]
        key = begins[tied].astype(np.int64) * len(words) + first[-1][own + width]
        moved = np.argsort(key, kind="stable")
        order[tied], key = own[moved], key[moved]
        first.append(first[-1].copy())
        first[-1][order[tied]] = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), tied, 0))
        width *= 2
    return SortedSuffixes(order, first)


class WaveletTree:
    """Order statistics of any stretch of an array of whole numbers, a bit at a time."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            low = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(low)).astype(np.int32)))
            values = np.concatenate([values[low], values[~low]])

    def count_below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values between ``start`` and ``end`` are less than ``limit``."""
        total = np.zeros(len(limit), dtype=np.int64)
        for bit, lows in self.levels:
            a, b = lows[start], lows[end]
            high = (limit >> bit) & 1 == 1
            total += np.where(high, b - a, 0)
            start, end = np.where(high, lows[-1] + start - a, a), np.where(high, lows[-1] + end - b, b)
        return total

    def nth(self, start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones between ``start`` and ``end``."""
        value = np.zeros(len(n), dtype=np.int64)
        for bit, lows in self.levels:
            a, b = lows[start], lows[end]
            high = n >= b - a
            n = np.where(high, n - (b - a), n)
            value |= high.astype(np.int64) << bit
            start, end = np.where(high, lows[-1] + start - a, a), np.where(high, lows[-1] + end - b, b)
        return value


def candidate_periods(words: np.ndarray, suffixes: SortedSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose distance may be the period of a run around them."""
    # A block of one word has a window of one word on either side.
    ones = np.flatnonzero(words[1:] == words[:-1])
    near, far = [ones], [ones + 1]
    blocks, starts, ends = [], [], []
    for level, first in enumerate(suffixes.first[1:], 1):
        own = np.arange(0, len(words), 1 << level)
        begin = first[own]
        end = begin + np.bincount(first, minlength=len(words))[begin]
        several = end - begin > 1
        blocks.append(np.stack([own[several], np.full(several.sum(), 1 << level)]))
        starts.append(begin[several])
        ends.append(end[several])
    if blocks and sum(map(len, starts)):
        (block, width), start, end = np.concatenate(blocks, axis=1), np.concatenate(starts), np.concatenate(ends)
        tree = WaveletTree(suffixes.order)
        before = tree.count_below(start, end, block)
        for step in (-1, 1):
            there = (before + step >= 0) & (before + step < end - start)
            other = tree.nth(start[there], end[there], before[there] + step)
            gap = np.abs(other - block[there])
            fits = (gap <= width[there]) & (2 * gap > width[there])
            near.append(np.minimum(other, block[there])[fits])
            far.append(np.maximum(other, block[there])[fits])
    return np.concatenate(near), np.concatenate(far)


def reach(near: np.ndarray, far: np.ndarray, first: list[np.ndarray], step: int) -> np.ndarray:
    """How many words after (``step`` 1) or before (-1) two places are equal."""
    total = np.zeros(len(near), dtype=np.int64)
    for level in reversed(range(len(first))):
        width, again = 1 << level, True
        while again:
            a, b = (near + total, far + total) if step > 0 else (near - total - width, far - total - width)
            same = (a >= 0) & (first[level][a] == first[level][b])
            total += same * width
            # Below the longest blocks, what is left is shorter than two of them.
            again = level == len(first) - 1 and same.any()
    return total


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, by start and period."""
    suffixes = sort_suffixes(words, longest // 2)
    near, far = candidate_periods(words, suffixes)
    start = near - reach(near, far, suffixes.first, -1)
    length, period = far + reach(near, far, suffixes.first, 1) - start, far - near
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.stack([start, length, period], axis=1)[long_enough]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[np.append(True, (found[1:] != found[:-1]).any(axis=1))[:len(found)]]


def collapse(pages: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each list of words its runs, and the words that stay when each run keeps its first period only."""
    sizes = np.array([len(page) for page in pages])
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers = pd.factorize(np.array([word for page in pages for word in page], dtype=object))[0]
    words = np.insert(numbers, np.cumsum(sizes), len(numbers) + np.arange(len(pages)))
    runs = find_runs(words, int(sizes.max()))
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edges) == 0
    runs[:, 0] -= begins[owner]
    cuts = np.searchsorted(owner, np.arange(len(pages) + 1))
    for page, begin, low, high in zip(pages, begins.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        kept = page if low == high else [page[i] for i in np.flatnonzero(stays[begin:begin + len(page)])]
        yield list(map(tuple, runs[low:high].tolist())), b" ".join(kept)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs``, ``strongest`` and ``collapsed`` of every document.

    ``runs`` lists the stretches of at least 6 words that hold their period at
    least 4 times, as ``start`` (counted in words), ``length`` and ``period``,
    by start and then period. ``strongest`` is the one with the most
    repetitions, the first of several, and NULL without runs. ``collapsed`` is
    the text with every run cut to its first period, its words joined by blanks.

    Words are separated by blanks, tabs and line or page breaks. A NULL, empty
    or blank text has no words. Rows are judged one by one, so repeated rows
    and rows without ``doc_id`` are treated like any other; other input columns are not read.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, pages, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids.append(doc_id)
                # Splitting bytes splits at exactly these separators; splitting strings also does at others.
                pages.append(text.encode().split())
                waiting += len(pages[-1])
                if waiting >= WORDS_AT_ONCE:
                    yield frame(ids, pages)
                    ids, pages, waiting = [], [], 0
        if pages:
            yield frame(ids, pages)

    def frame(ids: list[int | None], pages: list[list[bytes]]) -> pd.DataFrame:
        rows = []
        for runs, text in collapse(pages):
            best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
            rows.append(([named(run) for run in runs], best and named(best), text.decode()))
        found = pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])
        found.insert(0, "doc_id", pd.array(ids, dtype="Int64"))
        return found

    def named(run: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run))

    return (texts(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
