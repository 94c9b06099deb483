"""Token ids in Arrow files of equal-length sequences, for training jobs to map into memory.

Documents are ordered by id and dealt out by range; each task writes one file.
A file is one stream of ids cut into sequences of fixed length, with a mask that
is false on the padding after the last id. Sequences lie in record batches of
equal size as fixed-size lists, so sequence k is found by arithmetic and read
without copying. An index table next to the files tells where each document is.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table, slices
from railtrace.llm.tokens import text_encoder, tokenizer_spec
from railtrace.session import run_folder

#: Sequences in a record batch; only a file's last batch may hold fewer.
BATCH = 256


class TokenFileWriter:
    """Appends ids to an Arrow file of ``length``-token sequences."""

    def __init__(self, path: str, length: int, kind: type):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.length, self.kind = length, np.dtype(kind)
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.sink = store.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            flat = np.concatenate(self.waiting)
            full = len(flat) - len(flat) % (BATCH * self.length)
            for at in range(0, full, BATCH * self.length):
                self._write(flat[at : at + BATCH * self.length])
            self.waiting, self.size = [flat[full:]], len(flat) - full

    def _write(self, flat: np.ndarray) -> None:
        mask = np.arange(-(-len(flat) // self.length) * self.length) < len(flat)
        padded = np.zeros(len(mask), self.kind)
        padded[: len(flat)] = flat
        self.writer.write_batch(
            pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (padded, mask)],
                schema=pa.schema([(f.name, pa.list_(f.type.value_type, self.length)) for f in self.schema]),
            )
        )

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.writer.close()
        self.sink.close()


class TokenFile:
    """Reads a token file; local files are mapped into memory and nothing is copied until asked for."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inner) if local else store.open_input_file(inner))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch: tuple[int, np.ndarray] = (-1, np.empty(0))

    def _ids(self, number: int) -> np.ndarray:
        if self.batch[0] != number:
            column = self.reader.get_batch(number).column("ids")
            self.batch = (number, column.flatten().to_numpy(zero_copy_only=True))
        return self.batch[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence, both views of the file."""
        batch, row = divmod(number, BATCH)
        ids = self._ids(batch)[row * self.length : (row + 1) * self.length]
        return ids, self.reader.get_batch(batch).column("mask")[row].values

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream."""
        parts = []
        while count:
            batch, at = divmod(start, BATCH * self.length)
            parts.append(self._ids(batch)[at : at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint32)])


def write_token_files(docs: DataFrame, spec: str, folder: str, end_id: int = 0, length: int = 2048) -> DataFrame:
    """Write all texts below ``folder`` in ascending ``doc_id`` order; returns the stored index.

    Each text is followed by ``end_id``, so null and empty texts are one id. The
    index has ``doc_id``, ``file``, ``file_number``, ``file_start`` (ids before it
    in its file) and ``n_tokens``. A repeated task writes a file of its own, and
    the index names only files of tasks that finished. ``folder`` must be shared.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = text_encoder(spec, keeps_space=True)
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        path = f"{folder}/tokens-{task.partitionId():06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer, start = None, 0
        for doc_ids, texts in slices(batches):
            writer = writer or TokenFileWriter(path, length, kind)
            counts = []
            for coded in encoder.encode(texts):
                ids = np.frombuffer(coded + struct.pack("<I", end_id), "<u4")
                writer.add(ids)
                counts.append(len(ids))
            starts = start + np.cumsum([0, *counts])
            start = int(starts[-1])
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([path] * n),
                    pa.array([task.partitionId()] * n, pa.int64()),
                    pa.array(starts[:-1], pa.int64()),
                    pa.array(counts, pa.int64()),
                ],
                names=["doc_id", "file", "file_number", "file_start", "n_tokens"],
            )
        if writer:
            writer.close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    schema = "doc_id long, file string, file_number long, file_start long, n_tokens long"
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, read from the files."""
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = F.sum("size").over(Window.orderBy("file_number")) - F.col("size")
    offsets = files.select("file_number", before.alias("before"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for first in range(0, len(rows), 200):
                part, ids = rows[first : first + 200], []
                for row in part:
                    if row["file"] != path:
                        path, source = row["file"], TokenFile(row["file"])
                    ids.append(source.tokens(row["file_start"], row["n_tokens"]).astype("<u4").tobytes())
                columns = [pa.array([row[name] for row in part], pa.int64()) for name in ("doc_id", "start", "n_tokens")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names=names)

    names = ["doc_id", "start", "n_tokens", "ids"]
    placed = index.join(F.broadcast(offsets), "file_number").withColumn("start", F.col("before") + F.col("file_start"))
    return placed.select("doc_id", "file", "file_start", "start", "n_tokens").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back: position, length and checksum of each."""
    docs = read_table(spark, tables_dir, "documents")
    index = write_token_files(docs, tokenizer_spec("byte_bpe_50k.json"), run_folder(spark, "token-files"))
    return read_documents(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
