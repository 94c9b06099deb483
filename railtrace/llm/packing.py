"""Pack tokenized documents into training sequences with little padding.

Sum-of-squares packing: documents arrive one by one, and each goes to the open
window whose new fill level keeps the sum of squared level counts smallest. A
level array holds how many windows are open at each fill level, which is all
the rule needs. Windows of a task that are still open at its end are emptied
into each other by cutting documents, so a task leaves one unfilled window at most.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table, slices
from railtrace.llm.tokens import text_encoder, tokenizer_spec

#: (document id, ids before the piece, the piece's ids as bytes, ids of the whole document)
Piece = tuple[int, int, bytes, int]

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class SumOfSquares:
    """Open windows by fill level, and the placement rule over them."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of at most one window's length somewhere; returns the window once it is full."""
        size = len(piece[2]) // 4
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 (levels[h + size] - levels[h]) + 2; a new window adds 2 levels[size] + 1.
        room = self.window - size
        change = 2 * (self.levels[size:] - self.levels[: room + 1]) + 2
        change[self.levels[: room + 1] == 0] = np.iinfo(np.int64).max
        change[room] = 1 - 2 * self.levels[room] if self.levels[room] else change[room]  # full windows don't count
        change[0] = 2 * self.levels[size] + 1 if room else 0
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open[level + size].append(pieces)
        self.levels[level + size] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Pour the emptiest open windows into the gaps of the fullest, cutting pieces to fit."""
        left = [pieces for at_level in self.open for pieces in at_level]  # emptiest first
        pool: list[Piece] = []
        while left or pool:
            pieces = left.pop() if left else []
            room = self.window - sum(len(p[2]) // 4 for p in pieces)
            while room and (pool or left):
                if not pool:
                    pool = left.pop(0)
                doc_id, start, ids, total = pool.pop()
                pieces.append((doc_id, start, ids[: 4 * room], total))
                if len(ids) > 4 * room:
                    pool.append((doc_id, start + room, ids[4 * room :], total))
                room -= min(room, len(ids) // 4)
            yield pieces


def _rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in pieces:
        yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence_id, offset, ids
        offset += len(ids) // 4


def pack(
    docs: DataFrame, spec: str, window: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document piece: where it lies in its document and in its sequence, and its ids.

    Every document ends with ``end_id``, so empty and null texts still give one
    token. Equal texts are packed separately. Sequence ids are unique, not
    consecutive: each task numbers its own. Memory holds the open windows of one
    task. An empty table gives no rows.
    """
    end = struct.pack("<I", end_id)

    def run(batches):
        encoder = text_encoder(spec, keeps_space=False)
        packer = SumOfSquares(window)
        next_id = TaskContext.get().partitionId() << 33
        columns = [(field.split()[0], pa.binary() if "binary" in field else pa.int64()) for field in SCHEMA.split(", ")]

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), columns)], schema=pa.schema(columns))

        for doc_ids, texts in slices(batches):
            rows: list[tuple] = []
            for doc_id, coded in zip(doc_ids, encoder.encode(texts)):
                ids = coded + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = (doc_id, start, ids[4 * start : 4 * (start + window)], total)
                    if full := packer.place(piece):
                        rows.extend(_rows(next_id, full))
                        next_id += 1
            if rows:
                yield table(rows)
        rows = []
        for pieces in packer.finish():
            rows.extend(_rows(next_id, pieces))
            next_id += 1
            if len(rows) > 1000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: piece positions and checksums."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(docs, tokenizer_spec("word_bpe_49k.json")).drop("ids")
