"""Removing every string of a given length that occurs more than once in the corpus.

Suffix arrays find the repeats. So that no task needs the whole corpus, the
suffixes are dealt out by content. Each string of ``length`` bytes has an
anchor, the 16 bytes within it that have the smallest hash. It is filed under a
stretch of more than half its bytes: the anchor and what precedes it, or what
follows it if the anchor lies in the first half. Equal strings are filed alike,
while a common phrase is too short to bring different texts together.
Successive strings filed under the same stretch form a segment. Segments whose
stretch occurs once in the corpus cannot hold a repeat, and where all segments
of a stretch are equal, they repeat as a whole. Of the others, one of each kind
goes to the task of its stretch, which sorts the suffixes and compares
neighbours.

A passage that a large part of the corpus quotes, each time in other
surroundings, still files too many different segments under the same stretch.
The strings of such crowded segments are counted one by one instead, by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripvane.llm.ngrams import mix
from tripvane.llm.suffix_array import share_prefix, suffix_array
from tripvane.llm.tables import documents
from tripvane.operators.lineage import stored

LENGTH = 200
ANCHOR = 16
# Strings examined at once; their places fit in the low bits of the hashes.
STEP = 1 << 18
# Segments whose suffixes one task sorts at a time; more under the same 16 bytes are a crowd.
SEGMENTS_PER_GROUP = 8000


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes at each position."""
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    return mix(mix(words[:-8]) * np.uint64(0x9E3779B97F4A7C15) + words[8:])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def segments(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash of the shared stretch, first string and number of strings of each segment of a text."""
    reach = (length - ANCHOR) // 2
    for at in range(0, len(data) - length + 1, STEP):
        part = data[at:at + STEP + length - 1]
        hashes = anchor_hashes(part)
        # The place in the low bits makes the first of equal hashes the smallest.
        ranked = (hashes << np.uint64(20)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_min(ranked, length - ANCHOR + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        late = anchors - np.arange(len(anchors)) >= reach
        starts = np.flatnonzero(np.diff(2 * anchors + late, prepend=-1))
        first = anchors[starts] - reach * late[starts]
        stretches = np.zeros(len(starts), np.uint64)
        for step in [*range(0, reach, ANCHOR), reach]:
            stretches = mix(stretches + hashes[first + step])
        yield stretches, starts + at, np.diff(starts, append=len(anchors))


def list_segments(docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``content`` (a hash of the segment), ``doc_id``, ``start`` and ``n`` strings of every segment."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, n_rows = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for anchors, starts, counts in segments(np.frombuffer(text, np.uint8), length):
                    contents = [xxhash.xxh64_intdigest(text[a:b]) for a, b in
                                zip(starts.tolist(), (starts + counts + length - 1).tolist())]
                    parts.append((anchors.view(np.int64), np.array(contents, np.uint64).view(np.int64),
                                  np.full(len(starts), doc_id), starts, counts))
                    n_rows += len(starts)
                if n_rows > 50_000:
                    yield frame(parts)
                    parts, n_rows = [], 0
            if parts:
                yield frame(parts)

    def frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["anchor", "content", "doc_id", "start", "n"], map(np.concatenate, zip(*parts)))))

    return (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
            .mapInPandas(find, "anchor long, content long, doc_id long, start long, n int"))


def document_key() -> Column:
    """``doc_id`` as text, empty for NULL: joins by it need no filter for NULL, so they can share one shuffle."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit(""))


def compressed(docs: DataFrame) -> DataFrame:
    """The document's ``key`` and its compressed text ``packed``: whole texts cross the network at less than half their size."""

    @F.pandas_udf("binary")
    def compress(texts: pd.Series) -> pd.Series:
        return texts.map(zstandard.ZstdCompressor().compress)

    return docs.select(document_key().alias("key"), compress("text").alias("packed"))


def segment_texts(packed: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``chosen`` segments, cut from their :func:`compressed` documents."""
    wanted = (chosen.groupBy(document_key().alias("owner"))
              .agg(F.collect_list(F.struct("anchor", "content", "start", "n", "many")).alias("wanted")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "content", "n", "many", "segment"]
        for batch in batches:
            rows = []
            for data, spots in zip(batch["packed"], batch["wanted"]):
                text = zstandard.decompress(data)
                rows += [(s["anchor"], s["content"], s["n"], s["many"], text[s["start"]:s["start"] + s["n"] + length - 1])
                         for s in spots]
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return (packed.join(wanted, F.col("key") == F.col("owner")).select("packed", "wanted")
            .mapInPandas(cut, "anchor long, content long, n int, many boolean, segment binary"))


def repeated_strings(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of strings in the segments of ``rows`` that occur more than once.

    Returns ``anchor``, ``content``, and the first and last string of each run
    (``low``, ``high``), counted from the segment's start. A segment that
    stands for ``many`` equal ones repeats as a whole.
    """
    sizes = rows["segment"].str.len().to_numpy() + 1
    begins = np.cumsum(sizes) - sizes
    # The byte 0xFF, which no text holds, keeps strings from crossing segments.
    data = np.frombuffer(b"\xff".join(rows["segment"]) + b"\xff", np.uint8)
    counts = rows["n"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    wanted = begins[owner] + place
    order = suffix_array(data, wanted, length)
    same = share_prefix(data, order, length)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    hit = repeated[wanted] | rows["many"].to_numpy()[owner]
    # Runs of successive hits within a segment.
    follows = np.append(False, hit[:-1] & (owner[1:] == owner[:-1]))
    leads = np.append(hit[1:] & (owner[1:] == owner[:-1]), False)
    first, last = np.flatnonzero(hit & ~follows), np.flatnonzero(hit & ~leads)
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[owner[first]], "content": rows["content"].to_numpy()[owner[first]],
                         "low": place[first], "high": place[last]})


def repeats_in_crowds(pieces: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """Like :func:`repeated_strings`, for any number of segments filed under the same bytes.

    ``pieces`` are the texts of the ``chosen`` segments. Every string is a row
    with its hash, so Spark counts copies before the shuffle and no group has to
    fit a task. Strings that occur once are few and known by their place; the
    runs are what lies between them.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                hashes = [xxhash.xxh64_intdigest(text[i:i + length]) for text, n in zip(rows["segment"], rows["n"]) for i in range(n)]
                strings = rows[["anchor", "content", "many"]].loc[rows.index.repeat(rows["n"])]
                yield strings.assign(string=np.array(hashes, np.uint64).view(np.int64),
                                     place=np.concatenate([np.arange(n) for n in rows["n"]]))

    single = (pieces.mapInPandas(hashed, "anchor long, content long, many boolean, string long, place long")
              .groupBy("anchor", "string")
              .agg(F.count(F.lit(1)).alias("uses"), F.max("many").alias("many"),
                   F.min("content").alias("content"), F.min("place").alias("place"))
              .where("uses = 1 AND NOT many").select("anchor", "content", "place"))
    ends = chosen.select("anchor", "content", F.explode(F.array(F.lit(-1).cast("long"), F.col("n").cast("long"))).alias("place"))
    following = F.lead("place").over(Window.partitionBy("anchor", "content").orderBy("place"))
    return (single.union(ends).select("anchor", "content", (F.col("place") + 1).alias("low"), (following - 1).alias("high"))
            .where("low <= high"))


def find_repeats(docs: DataFrame, packed: DataFrame, length: int = LENGTH, group_size: int = SEGMENTS_PER_GROUP) -> DataFrame:
    """Per document (``doc_id``) the runs of strings that also occur elsewhere: ``low`` and ``high`` first byte.

    ``packed`` holds the same documents :func:`compressed`.
    """
    listed = stored(list_segments(docs, length), "segments")
    # Written first, so that the join reads plain shuffles, of which Spark splits those of frequent anchors.
    shared = stored(listed.groupBy("anchor").count().where(F.col("count") > 1).select("anchor"), "shared-anchors")
    open_segments = stored(listed.join(shared, "anchor"), "shared-segments")
    kinds = stored(open_segments.groupBy("anchor", "content")
                   .agg(F.min(F.struct("doc_id", "start", "n")).alias("one"), (F.count(F.lit(1)) > 1).alias("many"))
                   .select("anchor", "content", "one.*", "many"), "kinds")
    # Copies make an anchor frequent, but only different segments need their texts compared and can make a crowd.
    mixed = stored(kinds.groupBy("anchor").count().where(F.col("count") > 1)
                   .select("anchor", (F.col("count") > group_size).alias("crowded")), "mixed-anchors")
    copies = kinds.join(mixed, "anchor", "left_anti").select("anchor", "content", F.lit(0).cast("long").alias("low"),
                                                             (F.col("n") - 1).cast("long").alias("high"))
    n_groups = max(1, open_segments.count() // group_size)
    repeats = copies.union(
        segment_texts(packed, kinds.join(mixed.where("NOT crowded"), "anchor"), length)
        .groupBy(F.pmod("anchor", F.lit(n_groups)).alias("group"))
        .applyInPandas(lambda rows: repeated_strings(rows, length), "anchor long, content long, low long, high long"))
    if not mixed.where("crowded").isEmpty():
        crowds = kinds.join(mixed.where("crowded"), "anchor")
        repeats = repeats.union(repeats_in_crowds(segment_texts(packed, crowds, length), crowds, length))
    return (open_segments.join(repeats, ["anchor", "content"])
            .select("doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, group_size: int = SEGMENTS_PER_GROUP) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and the removed ``spans`` of every document.

    Texts are UTF-8 bytes, NULL being empty. Each byte covered by a string of
    ``length`` bytes that also begins anywhere else in the corpus, the same
    document included, is removed; a string never crosses documents. Repeats
    are judged on the input, not on what is left.

    ``doc_id`` must identify a text: rows that repeat as a whole are copies of
    each other. Rows without ``doc_id`` stay whole and repeat nothing. Other
    input columns are not read. ``group_size`` is the number of segments that
    one task sorts at a time; the result does not depend on it.
    """
    body = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    # All joins take the texts from this one table by the same key, so that Spark shuffles them once.
    packed = compressed(body)
    runs = (find_repeats(body, packed, length, group_size).groupBy(document_key().alias("owner"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("runs")))

    @F.pandas_udf("n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for data, found in zip(texts, runs):
            text, spans, kept, at = zstandard.decompress(data), [], [], 0
            for run in [] if found is None else found:
                start, end = run["low"], run["high"] + length
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"start": start, "end": end})
            for span in spans:
                kept.append(text[at:span["start"]])
                at = span["end"]
            rows.append((len(text), b"".join([*kept, text[at:]]), spans))
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "spans"])

    return (packed.join(runs, F.col("key") == F.col("owner"), "left")
            .select(F.nullif("key", F.lit("")).cast("long").alias("doc_id"), remove("packed", "runs").alias("edit"))
            .select("doc_id", "edit.*"))


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans removed from every document because they repeat, and the digest of what stays."""
    return (drop_repeated_strings(documents(spark, data_dir))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
