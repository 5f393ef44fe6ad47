"""Packing of token sequences into context windows of several sizes.

A document's ids are cut into full windows of the longest context size. What
remains goes to the smallest context size (tier) that holds it whole. Each
tier fills windows of its own size; a gap that no waiting piece of the tier
fits is filled from the shorter tiers, and only the last piece of a window is
cut. Windows are thus full without padding. Finished windows of a size are
dealt into step groups of equal token count, the costliest first, so that the
attention cost of the groups stays even.

All of this happens inside each partition while its documents are read once:
nothing is shuffled, and memory holds a few dozen windows. Only what is left at
the end of a partition needs windows of other sizes; it is split into powers of
two.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import token_ids
from eventide.llm.tables import read

TIERS = (256, 512, 1024)
#: Tokens of one step group: 64 windows of 1,024 or 256 of 256.
STEP_TOKENS = 65_536
#: A tier starts to close windows when this many windows' worth of pieces wait.
WAITING_WINDOWS = 16
#: Step groups that are filled side by side.
GROUPS_AT_ONCE = 4
#: The id put after each document.
SEPARATOR = 0

PIECES = (
    "doc_id string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens int, step_group long"
)


class Piece(NamedTuple):
    """A run of a document's ids. The document's own id is text, as pandas would round large numbers next to a null."""

    doc_id: str | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class TierPacker:
    """Fills windows of several sizes from a stream of documents."""

    def __init__(self, tiers: Iterable[int]):
        self.tiers = sorted(tiers)
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document and yield the windows that it completes."""
        longest = self.tiers[-1]
        while len(piece.ids) >= longest:
            window, piece = piece.cut(longest)
            yield [window]
        self._wait(piece)
        for tier in self.tiers:
            while self.tokens[tier] >= WAITING_WINDOWS * tier:
                yield self._window(tier)

    def rest(self) -> Iterator[list[Piece]]:
        """Yield what still waits: full longest windows, then ever shorter powers of two."""
        size = self.tiers[-1]
        while left := sum(self.tokens.values()):
            while size > left:
                size = 1 << (left.bit_length() - 1)
            yield self._window(size)

    def _wait(self, piece: Piece) -> None:
        if len(piece.ids):
            tier = next(t for t in self.tiers if len(piece.ids) <= t)
            self.waiting[tier].append(piece)
            self.tokens[tier] += len(piece.ids)

    def _take(self, tier: int, at: int) -> Piece:
        piece = self.waiting[tier].pop(at)
        self.tokens[tier] -= len(piece.ids)
        return piece

    def _window(self, size: int) -> list[Piece]:
        window, room = [], size
        # The window's own tier first, then shorter ones; longer ones only when nothing else is left.
        order = sorted(self.tiers, key=lambda t: (t > size, -t if t <= size else t))
        for tier in order:
            at = 0
            while room and at < len(self.waiting[tier]):
                if len(self.waiting[tier][at].ids) <= room:
                    window.append(self._take(tier, at))
                    room -= len(window[-1].ids)
                else:
                    at += 1
        if room:
            tier = next(t for t in self.tiers if self.waiting[t])
            head, tail = self._take(tier, 0).cut(room)
            window.append(head)
            self._wait(tail)
        return window


class StepGroups:
    """Deals windows of one size into groups of equal token count and even attention cost."""

    def __init__(self, size: int):
        self.per_group = max(1, STEP_TOKENS // size)
        self.windows: list[tuple[int, list[Piece]]] = []

    def add(self, sequence_id: int, window: list[Piece]) -> bool:
        """Keep a window; true when enough wait to be dealt."""
        self.windows.append((sequence_id, window))
        return len(self.windows) >= self.per_group * GROUPS_AT_ONCE

    def deal(self) -> Iterator[tuple[int, int, list[Piece]]]:
        """Yield each window with the number of its group, back and forth from the costliest."""
        groups = -(-len(self.windows) // self.per_group)
        self.windows.sort(key=lambda w: (-sum(len(p.ids) ** 2 for p in w[1]), w[0]))
        for i, (sequence_id, window) in enumerate(self.windows):
            lap, at = divmod(i, groups)
            yield (groups - 1 - at if lap % 2 else at), sequence_id, window
        self.windows = []


def packed(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise and pack documents; one row per piece of a document.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the document's ids before it, and ``offset`` its place in the
    sequence. ``sequence_tokens`` is the sequence's length: a context size, or
    a smaller power of two at the end of a partition. ``step_group`` names the
    training step. Null and empty texts consist of the separator alone;
    repeated rows are packed as often as given, and texts of any length whole.
    A null ``doc_id`` stays null.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Numbers are unique per partition; a partition that runs again gives the same ones.
        first = TaskContext.get().partitionId() << 33
        packer, groups = TierPacker(TIERS), {}
        sequences = steps = first
        rows: list[tuple] = []

        def dealt(size: int) -> None:
            nonlocal steps
            last = steps
            for group, sequence_id, window in groups[size].deal():
                offset = 0
                last = max(last, steps + group + 1)
                for p in window:
                    n = len(p.ids)
                    rows.append(
                        (p.doc_id, p.start, n, p.ids.astype("<u4").tobytes(), p.doc_tokens, sequence_id, offset, size, steps + group)
                    )
                    offset += n
            steps = last

        def keep(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequences
            for window in windows:
                size = sum(len(p.ids) for p in window)
                if groups.setdefault(size, StepGroups(size)).add(sequences, window):
                    dealt(size)
                sequences += 1

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(text, ranks_file), np.uint32(SEPARATOR))
                keep(packer.add(Piece(doc_id, 0, ids, len(ids))))
                if len(rows) >= 4096:
                    yield frame()
        keep(packer.rest())
        for size in groups:
            dealt(size)
        yield frame()

    rows = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(pack, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed for training, with a checksum of each piece's ids."""
    pieces = packed(read(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
