"""Best-fit packing against placing one piece at a time, on pieces and texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripvane.llm.best_fit import best_fit, place_by_length, token_pieces
from tripvane.llm.packing import Encoder, vocabulary_file


def plain_fills(lengths: list[int], window: int) -> Counter:
    """How full the windows are when each piece, longest first, goes to the smallest gap that holds it."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        gap = min(fitting, default=window)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return Counter(window - gap for gap in gaps)


@pytest.mark.parametrize("seed", range(12))
def test_places_equal_one_at_a_time(spark, seed):
    rng = random.Random(seed)
    window = rng.choice([1, 7, 64])
    lengths = [rng.randint(1, window) if rng.random() < 0.6 else max(1, window // 9) for _ in range(rng.randint(1, 400))]
    counts = Counter(lengths)
    fills: Counter = Counter()
    number = 0
    plan = place_by_length(counts, window)
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            own = [p for p in plan if p.piece <= number][-1]
            moved, turn = divmod(number - own.piece, own.each)
            assert own.offset + turn * length == fills[own.window + moved]
            fills[own.window + moved] += length
            number += 1
    assert Counter(fills.values()) == plain_fills(lengths, window)


def test_documents_come_back_whole(spark):
    rng = random.Random(8)
    texts = [None, "", "one"] + [" ".join(rng.choices(["stone", "river", "lamp", "ñandú"], k=rng.choice([3, 40, 900]))) for _ in range(80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, sequence_id int")
    vocabulary = vocabulary_file()
    packed = best_fit(token_pieces(docs, vocabulary, 256), 256).toPandas()
    encoder = Encoder(vocabulary)
    for doc_id, text in enumerate(texts):
        own = packed[packed.doc_id == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*encoder.ids(text or "").tolist(), 0]
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.piece.tolist() == list(range(len(own)))
        assert (own.length[1:] == 256).all()
    assert packed.doc_id.isna().sum() == 2
    places = defaultdict(list)
    for row in packed.itertuples():
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        ends = np.cumsum([0, *[length for _, length in sorted(own)]]).tolist()
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert len(places) <= -(-packed.length.sum() // 256) + 1
    assert best_fit(token_pieces(docs.where("doc_id < 0"), vocabulary)).count() == 0
