"""Packs documents into token sequences of one fixed length, in bounded memory.

Each task keeps a fixed number of open windows. A piece goes to the window that it fills best.
If it fits in none, the fullest window is topped up with the head of that piece and leaves.
What is open when a task ends is stored and merged with the leftovers of neighbouring tasks in
the same way. The very last tokens of such a group are cut at powers of two, the lengths that
need no padding. So no sequence is padded, and only window borders cut documents.

Null texts are empty documents of one end id. Repeated rows are packed as often as they occur.
Rows with a null ``doc_id`` are packed as well. Other columns are ignored. An empty table gives
no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored
from tendero.llm.tokens import encoder

OPEN_WINDOWS = 32
#: Tasks whose leftovers are merged together.
MERGED_TASKS = 16

PIECES = (
    "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary, task int, closed boolean"
)


class Piece:
    """A run of a document's ids."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: str | None, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens),
        )


class Packer:
    """Best fit over a bounded number of open windows; ``full`` collects finished ones."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.most = window, open_windows
        self.open: list[tuple[int, list[Piece]]] = []  # (free places, pieces)
        self.full: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.window:
            head, piece = piece.cut(self.window)
            self.full.append([head])
        size = len(piece.ids)
        if not size:
            return
        fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= size]
        if fits:
            free, i = min(fits)
            pieces = self.open[i][1]
            pieces.append(piece)
            if free == size:
                self.full.append(pieces)
                del self.open[i]
            else:
                self.open[i] = (free - size, pieces)
        elif len(self.open) < self.most:
            self.open.append((self.window - size, [piece]))
        else:
            free, i = min((free, i) for i, (free, _) in enumerate(self.open))
            head, rest = piece.cut(free)
            self.full.append([*self.open.pop(i)[1], head])
            self.add(rest)

    def finish(self) -> None:
        """Fill the open windows up one after the other; cut the last at powers of two."""
        pieces = [piece for _, held in sorted(self.open, key=lambda x: x[0]) for piece in held]
        self.open = []
        left = sum(len(piece.ids) for piece in pieces)
        while left:
            size = min(self.window, left) if left >= self.window else 1 << (left.bit_length() - 1)
            held, room = [], size
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    pieces.insert(0, rest)
                held.append(piece)
                room -= len(piece.ids)
            self.full.append(held)
            left -= size


def _rows(sequences: list[list[Piece]], first: int, task: int, closed: bool) -> pd.DataFrame:
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for p in pieces:
            crc = zlib.crc32(p.ids.astype("<u4").tobytes()) if closed else 0
            rows.append((p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, number, offset, p.ids.tobytes(), task, closed))
            offset += len(p.ids)
    return pd.DataFrame(rows, columns=[x.split()[0] for x in PIECES.split(", ")])


def pack_documents(docs: DataFrame, spec: str, end_id: int, window: int = 1024, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    ``doc_id``; ``start``: the document's ids before the piece; ``length``; ``ids_crc32`` of
    the ids as little-endian unsigned 32-bit integers; ``doc_tokens`` with the end id;
    ``sequence_id``; ``offset`` in the sequence; ``ids``: little-endian, 2 bytes each if the
    vocabulary allows, else 4. ``spec`` is the tokenizer's JSON text.
    """
    # Ids travel as text, since pandas rounds large whole numbers that stand beside a null.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    dtype = encoder(spec).dtype

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, task = encoder(spec), TaskContext.get().partitionId()
        end = np.array([end_id], own.dtype).tobytes()
        packer, number = Packer(window, open_windows), task << 32
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], own.encode(batch["text"])):
                ids = np.frombuffer(ids + end, own.dtype)
                packer.add(Piece(None if pd.isna(doc_id) else doc_id, 0, ids, len(ids)))
                if len(packer.full) > 2000:
                    yield _rows(packer.full, number, task, True)
                    number, packer.full = number + len(packer.full), []
        yield _rows(packer.full, number, task, True)
        yield _rows([held for _, held in packer.open], number + len(packer.full), task, False)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A bit above all task numbers keeps these sequences apart from the finished ones.
        task = TaskContext.get().partitionId()
        packer, number = Packer(window, open_windows), 1 << 62 | task << 32
        for batch in batches:
            for row in batch.itertuples(index=False):
                doc_id = None if pd.isna(row.doc_id) else row.doc_id
                packer.add(Piece(doc_id, row.start, np.frombuffer(row.ids, dtype), row.doc_tokens))
            yield _rows(packer.full, number, task, True)
            number, packer.full = number + len(packer.full), []
        packer.finish()
        yield _rows(packer.full, number, task, True)

    first = stored(rows.mapInPandas(pack, PIECES), "packed")
    left = first.where(~F.col("closed"))
    merged = (
        left.repartition(F.floor(F.col("task") / MERGED_TASKS))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInPandas(merge, PIECES)
    )
    whole = first.where("closed").unionByName(stored(merged, "packed-leftovers")).drop("task", "closed")
    return whole.withColumn("doc_id", F.col("doc_id").cast("long"))
