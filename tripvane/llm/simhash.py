"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits must agree
almost fully on some part of their bits. The parts are groups of correlated
bits, and each part has its own threshold: if the thresholds plus one sum to
``max_bits + 1``, two linked fingerprints are within the threshold in at least
one part. Which thresholds cost least is found by dynamic programming on the
number of candidates each would bring, estimated from a sample. Fingerprints
that meet in a part are then compared in full.
"""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripvane.llm.tables import documents
from tripvane.operators.graph import connected_components
from tripvane.operators.lineage import stored

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints read by the driver to group the bits and estimate candidates, at most.
SAMPLE = 4000
# Fingerprints compared at once; larger groups are compared block by block.
BLOCK = 4096
ROWS_PER_GROUP = 50_000


class Part(NamedTuple):
    """A group of bits and the number of them that may differ."""

    bits: tuple[int, ...]
    threshold: int


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def correlated_parts(bits: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Split the columns of ``bits`` into parts of near-equal size whose members go together."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, parts = list(range(bits.shape[1])), []
    for k in range(n_parts, 0, -1):
        part = [free.pop(0)]
        while len(part) < -(-(len(free) + len(part)) // k):
            best = max(free, key=lambda b: related[b, part].sum())
            free.remove(best)
            part.append(best)
        parts.append(tuple(part))
    return parts


def plan_parts(sample: np.ndarray, n_rows: int, max_bits: int = MAX_BITS) -> list[Part]:
    """The parts and thresholds with the least estimated work for ``n_rows`` fingerprints."""
    bits = np.unpackbits(np.ascontiguousarray(sample, dtype="<u8").view(np.uint8).reshape(-1, 8),
                         axis=1, bitorder="little").astype(float)
    plans = []
    for n_parts in range(2, max_bits + 2):
        parts = correlated_parts(bits, n_parts)
        costs = [_part_costs(bits[:1000, list(part)], n_rows, max_bits) for part in parts]
        # best[u]: least cost of spending u of the max_bits + 1 units on the parts so far;
        # a part that gets u units has the threshold u - 1, and one without units is not searched.
        best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())] + [(float("inf"), ())] * (max_bits + 1)
        for cost in costs:
            best = [min((best[u - own][0] + cost[own], (*best[u - own][1], own)) for own in range(u + 1))
                    for u in range(max_bits + 2)]
        total, units = best[-1]
        plans.append((total, [Part(part, own - 1) for part, own in zip(parts, units) if own]))
    return min(plans, key=lambda plan: plan[0])[1]


def _part_costs(bits: np.ndarray, n_rows: int, max_bits: int) -> list[float]:
    """Work for thresholds -1 (not searched) to ``max_bits``: rows sent, and comparisons at a thousandth of a row."""
    width = bits.shape[1]
    apart = (bits @ (1 - bits).T + (1 - bits) @ bits.T)[np.triu_indices(len(bits), 1)].round()
    costs = [0.0]
    for t in range(max_bits + 1):
        keys = sum(comb(-(-width // 2), j) for j in range(t + 1))
        close = sum(comb(width, j) for j in range(t + 1)) / 2.0 ** width
        if len(apart):
            close = max(close, float((apart <= t).mean()))
        costs.append(n_rows * keys + 1e-3 * keys * n_rows ** 2 * close / 2)
    return costs


def part_keys(values: np.ndarray, part: Part) -> list[np.ndarray]:
    """Keys under which each fingerprint is filed in a part.

    The key is the fingerprint's own bits with up to ``threshold`` set bits
    cleared, so that two fingerprints within the threshold meet at the bits
    they share. Entries that would clear a bit that is not set are -1.
    """
    own = np.zeros(len(values), dtype=np.int64)
    for i, bit in enumerate(part.bits):
        own |= (((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)) << i
    keys = [own]
    for t in range(1, part.threshold + 1):
        for chosen in combinations(range(len(part.bits)), t):
            mask = sum(1 << i for i in chosen)
            keys.append(np.where(own & mask == mask, own & ~mask, -1))
    return keys


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: a spanning forest of all links within ``max_bits`` bits."""
    left, links = np.arange(1, len(values)), []
    queue = [0] if len(values) else []
    while queue or len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
        if near.any():
            found = left[near].tolist()
            links += [(at, other) for other in found]
            queue += found
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` within ``max_bits`` bits of each other.

    The links connect the same fingerprints as all pairs would, but a group
    of ``n`` linked fingerprints gives about ``n`` links, not ``n`` squared.
    """
    spark = prints.sparkSession
    n_rows = prints.count()
    sample = [r.fp for r in prints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()]
    if n_rows < 2:
        return spark.createDataFrame([], "a long, b long")
    parts = plan_parts(np.array(sample, dtype=np.int64).view(np.uint64), n_rows, max_bits)

    def file_under_parts(batches):
        for batch in batches:
            values = batch["fp"].to_numpy().view(np.uint64)
            for number, part in enumerate(parts):
                for key in part_keys(values, part):
                    filed = key >= 0
                    yield pd.DataFrame({"part": number, "key": key[filed], "fp": batch["fp"].to_numpy()[filed]})

    filed = prints.select("fp").mapInPandas(file_under_parts, "part int, key long, fp long")
    sizes = filed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # A key with more than BLOCK fingerprints is split; every two of its blocks meet in some group.
    n_blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (filed.join(sizes.withColumn("blocks", n_blocks), ["part", "key"])
           .withColumn("own", own)
           .withColumn("other", F.explode(F.expr("CASE WHEN blocks = 1 THEN array(0) ELSE sequence(0, blocks - 1) END")))
           .select("part", "key", F.least("own", "other").alias("b1"), F.greatest("own", "other").alias("b2"), "fp"))
    n_groups = max(1, len(parts) * n_rows // ROWS_PER_GROUP) * 4

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "key", "b1", "b2"], kind="stable")
        ids = rows[["part", "key", "b1", "b2"]].to_numpy()
        cuts = np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1
        values, found = rows["fp"].to_numpy(), []
        for own_rows in np.split(values, cuts):
            if len(own_rows) > 1:
                found += [(own_rows[i], own_rows[j]) for i, j in spanning_links(own_rows.view(np.uint64), max_bits)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    group = F.pmod(F.xxhash64("part", "key", "b1", "b2"), F.lit(n_groups)).alias("group")
    return met.withColumn("group", group).groupBy("group").applyInPandas(link, "a long, b long").distinct()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` of every document, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(text: pd.Series) -> pd.Series:
        values = [fingerprint(x, shingle_words) for x in text]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", prints(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document itself included. NULL, empty and blank texts have the
    fingerprint zero and are linked like any other; a text of fewer words
    than a shingle is one shingle. Repeated rows are equal documents. A row
    without ``doc_id`` makes no links and gets the component of documents with
    the very same fingerprint, else NULL. Other input columns are not read.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(marked.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("id")),
                    "distinct-fingerprints")
    links = (fingerprint_links(firsts, max_bits)
             .join(firsts.select(F.col("fp").alias("a"), F.col("id").alias("first")), "a")
             .join(firsts.select(F.col("fp").alias("b"), F.col("id").alias("second")), "b"))
    components = connected_components(firsts.select("id"), links.select(F.col("first").alias("a"), F.col("second").alias("b")))
    named = firsts.join(components, "id").select("fp", F.col("label").alias("component_id"))
    return (marked.join(named, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest ``doc_id`` stays.

    Rows without ``doc_id`` stay; rows that repeat a ``doc_id`` stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, data_dir))
