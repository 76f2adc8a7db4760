"""Packing documents into as few windows as possible, cut only when longer than a window.

Best fit places the longest pieces first, each into the smallest gap that holds
it. Pieces of one length are interchangeable, and so are gaps of one size;
this lets all documents be placed in rounds, one for each length. Spark
sorts the pieces by length and numbers them. A round then sweeps the gaps from
the piece's length upwards; where several pieces want the same gap, their number
decides. Windows with equal gaps are kept as one row of successive window numbers,
so a round handles a few thousand rows at most, however large the corpus is. In
the end each task looks up the places of its own pieces by their numbers.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.packing import Encoder, vocabulary_file
from tripvane.llm.tables import documents, texts
from tripvane.operators.lineage import stored

WINDOW = 2048
TOKENS_OUT = 2_000_000


class Gaps(NamedTuple):
    """``count`` successive windows from ``first`` on with ``size`` free places each."""

    size: int
    first: int
    count: int


class Placement(NamedTuple):
    """Pieces from number ``piece`` on fill windows from ``window`` on, ``each`` to a window, from ``offset``."""

    piece: int
    window: int
    each: int
    offset: int


def place_by_length(counts: dict[int, int], window: int) -> list[Placement]:
    """Best-fit places for ``counts`` pieces of each length, numbered from the longest to the shortest."""
    gaps: list[Gaps] = []
    placements, piece, windows = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, Gaps(length, 0, 0))
            if at == len(gaps):
                # Nothing fits: open as many windows as the rest of this length fills.
                opened = -(-left // (window // length))
                gaps.append(Gaps(window, windows, opened))
                windows += opened
            size, first, count = gaps.pop(at)
            each = size // length
            placements.append(Placement(piece, first, each, window - size))
            taken = min(left, each * count)
            full, rest = divmod(taken, each)
            for free, start, number in ((size - each * length, first, full), (size - rest * length, first + full, int(rest > 0)),
                                        (size, first + full + (rest > 0), count - full - (rest > 0))):
                if free and number:
                    insort(gaps, Gaps(free, start, number))
            left, piece = left - taken, piece + taken
    return placements


def best_fit(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the window of each piece and its place there.

    ``length``, from 1 to ``window``, is a piece's number of tokens. The pieces of a window lie side by
    side from 0 on, the longest first. Repeated rows are pieces of their own. The result's other columns
    are those of ``pieces``; an input column named like one of the two new ones is replaced.
    """
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row")
    # Written first, because Spark reads what it sorts twice. Row numbers spread a frequent length over tasks.
    rows = stored(pieces.select("length", row), "pieces").withColumn("spread", F.monotonically_increasing_id())
    # Written again, so that counts and numbers come from the same run of the sort.
    ordered = stored(rows.orderBy(F.desc("length"), "spread").drop("spread").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")),
        "pieces-by-length")
    sizes = {r["part"]: r["n"] for r in ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    begins = np.zeros(max(sizes, default=0) + 2, dtype=np.int64)
    begins[[part + 1 for part in sizes]] = list(sizes.values())
    placements = place_by_length({r["length"]: r["n"] for r in ordered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}, window)
    shared = pieces.sparkSession.sparkContext.broadcast((np.cumsum(begins), np.array(placements, dtype=np.int64).reshape(-1, 4)))

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(part: pd.Series, place: pd.Series, length: pd.Series) -> pd.DataFrame:
        offsets, plan = shared.value
        number = offsets[part] + place.to_numpy()
        own = plan[np.searchsorted(plan[:, 0], number, side="right") - 1]
        window_number, turn = np.divmod(number - own[:, 0], own[:, 2])
        return pd.DataFrame({"sequence_id": own[:, 1] + window_number, "offset": own[:, 3] + turn * length.to_numpy()})

    return ordered.select("row.*", look_up("part", "place", "length").alias("at")).select("*", "at.*").drop("at")


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Token ids of ``docs(doc_id, text)`` in pieces of at most ``window``: ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian 32-bit numbers and end with ``end_id``; a NULL or empty text is that id alone.
    Of a longer document the first piece holds what is left over, the others are full. ``vocabulary`` is the content of a
    byte-level BPE tokenizer file. Repeated rows and rows without ``doc_id`` are cut like any other; other input columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rows, waiting = Encoder(shared.value), [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % window + 1, len(ids) + 1, window)]
                rows += [(doc_id, number, a, b - a, ids[a:b].tobytes()) for number, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                waiting += len(ids)
                if waiting > TOKENS_OUT:
                    yield frame(rows)
                    rows, waiting = [], 0
        yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return (texts(docs).select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary"))


def best_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document, its place in the packed sequences and a checksum of its ids."""
    pieces = token_pieces(documents(spark, data_dir), vocabulary_file())
    return best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
