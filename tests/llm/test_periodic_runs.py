"""Periodic runs against a plain search on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripvane.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch per period, without those that have a shorter period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                stretch = words[start:i]
                if length >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randrange(6)):
        words += rng.choices("abc"[:rng.randint(1, 3)], k=rng.randrange(12))
        words += rng.choices("abcdefgh", k=rng.randint(1, 9)) * rng.randint(1, 9)
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_a_plain_search(seed):
    rng = random.Random(seed)
    pages = [[w.encode() for w in made_up_words(rng)] for _ in range(rng.randint(1, 30))]
    for page, (runs, kept) in zip(pages, periodic_runs.collapse(pages), strict=True):
        assert runs == plain_runs(page)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert kept == b" ".join(word for i, word in enumerate(page) if i not in gone)


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(5)
    values = rng.permutation(97)
    tree = periodic_runs.WaveletTree(values)
    start = rng.integers(0, 90, 200)
    end = start + rng.integers(1, 7, 200)
    limit = rng.integers(0, 97, 200)
    parts = [np.sort(values[a:b]) for a, b in zip(start, end)]
    assert tree.count_below(start, end, limit).tolist() == [int((p < x).sum()) for p, x in zip(parts, limit)]
    assert tree.nth(start, end, end - start - 1).tolist() == [p[-1] for p in parts]


def test_report_of_odd_rows(spark):
    loop = " ".join(["over", "and"] * 5000)
    texts = [None, "", " \n\t", "one", "no break " * 6, f"go {loop} end", "x x x x x x y y y y y y", "x x x x x"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "la " * 8, None, None), (3, "one", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    got = {(r.doc_id, r.n_runs): r for r in periodic_runs.run_report(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for doc_id, text in enumerate(texts[:4]):
        row = got[doc_id, 0]
        assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4
        assert (row.runs_sha256, row.collapsed_sha256) == (sha(""), sha((text or "").strip()))
    assert got[4, 1].collapsed_sha256 == sha("no break")
    assert tuple(got[5, 1])[2:6] == (1, 10000, 2, 5_000_000)
    assert got[5, 1].collapsed_sha256 == sha("go over and end")
    assert tuple(got[6, 2])[2:] == (0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("x y"))
    assert (7, 0) in got and got[None, 1].collapsed_sha256 == sha("la")
    assert periodic_runs.run_report(docs.where("doc_id < 0")).count() == 0
