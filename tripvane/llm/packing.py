"""Packing token sequences of documents into windows of fixed length with little padding.

A document longer than a window fills whole windows first. What remains is
placed by the sum-of-squares rule: a level array counts the open windows at
each fill level, and a piece goes to the level that keeps the sum of the
squared counts smallest, so that no fill level builds up windows that nothing
fits. Each task packs the documents of its partition as they come.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripvane.llm.tables import documents, texts

WINDOW = 1024
VOCABULARY = "byte_bpe_50k.json"
# Word split of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ROWS_OUT = 2000
# Sequence numbers that one task may give out.
PER_TASK = 1 << 40


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Encoder:
    """Token ids of a byte-level BPE vocabulary file, several times faster than its reference tokenizer.

    Both give the same ids. Texts with very long runs of white space go
    through the reference tokenizer, because the fast splitter backtracks
    over such runs.
    """

    LONG_RUN = " " * 5000

    def __init__(self, vocabulary: str):
        self.reference = Tokenizer.from_str(vocabulary)
        special = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        as_byte = byte_characters()
        ranks = {bytes(as_byte[c] for c in token): number
                 for token, number in self.reference.get_vocab(with_added_tokens=False).items() if token not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        if self.LONG_RUN in text.translate({9: " ", 10: " ", 13: " "}):
            return np.array(self.reference.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode(text, allowed_special="all"), dtype="<u4")


class Piece(NamedTuple):
    """Successive tokens of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class LevelPacker:
    """Sum-of-squares placement of pieces into windows, online.

    Windows are handed out when full. When ``max_open`` windows are open, and
    at the end, the pieces of the open windows are cut to fill windows exactly.
    """

    def __init__(self, window: int = WINDOW, max_open: int = 4096):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def best_level(self, length: int) -> int:
        """The fill level to place ``length`` tokens on; 0 starts a window."""
        counts, room = self.counts, self.window + 1 - length
        if room == 1:
            return 0
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (counts[h + length] - counts[h]) + 2; empty and full windows count for nothing.
        change = 2 * (counts[length:] - counts[:room]) + 2
        change[0] = 2 * counts[length] + 1
        change[-1] = 1 - 2 * counts[room - 1]
        usable = counts[:room] > 0
        usable[0] = True
        return int(np.where(usable, change, np.iinfo(np.int64).max).argmin())

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece of at most a window's length; gives the windows that became full."""
        level, length = self.best_level(len(piece.ids)), len(piece.ids)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + length == self.window:
            yield pieces
            return
        self.open[level + length].append(pieces)
        self.counts[level + length] += 1
        if self.counts.sum() >= self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Fill windows with the pieces of all open ones, cut where needed; only the last may be short."""
        left = [piece for level in self.open for pieces in level for piece in pieces]
        self.open = [[] for _ in self.open]
        self.counts[:] = 0
        current, room = [], self.window
        for piece in left:
            while len(piece.ids):
                current.append(piece._replace(ids=piece.ids[:room]))
                piece = piece._replace(start=piece.start + len(current[-1].ids), ids=piece.ids[room:])
                room -= len(current[-1].ids)
                if not room:
                    yield current
                    current, room = [], self.window
        if current:
            yield current


def pieces_of(doc_id: int | None, ids: np.ndarray, window: int) -> Iterator[Piece]:
    """The document's tokens in pieces of a window's length; the last may be shorter."""
    for start in range(0, len(ids), window):
        yield Piece(doc_id, start, ids[start:start + window], len(ids))


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pack the token ids of ``docs(doc_id, text)`` into sequences of at most ``window`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``doc_tokens``, and its place as ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``; a NULL or empty text is that id alone. Documents
    are cut where they are longer than a window, and where that fills the last
    windows of a task. ``vocabulary`` is the content of
    a byte-level BPE tokenizer file. Repeated rows and rows without ``doc_id``
    are packed like any other; other input columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def windows(batches: Iterator[pd.DataFrame], packer: LevelPacker) -> Iterator[list[Piece]]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u4")
                for piece in pieces_of(doc_id, ids, window):
                    yield from packer.place(piece)
        yield from packer.close()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows = TaskContext.get().partitionId() * PER_TASK, []
        for pieces in windows(batches, LevelPacker(window)):
            offset = 0
            for piece in pieces:
                rows.append((piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, number, offset))
                offset += len(piece.ids)
            number += 1
            if len(rows) >= ROWS_OUT:
                yield frame(rows)
                rows = []
        yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [column.split()[0] for column in PIECE.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(place, PIECE)


def vocabulary_file(name: str = VOCABULARY, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, their places in the packed sequences and a checksum of their ids."""
    return (pack(documents(spark, data_dir), vocabulary_file())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
