"""Byte-pair encoding of whole texts by content-defined chunks, and decoding.

A rolling hash over the last 32 characters cuts texts where their content says
so; a passage that several documents share is cut alike in each of them, and its
chunks are encoded once per worker. A chunk's first and last word may be cut in
two, so only the words between are taken from it. Around each join the broken
word is encoded again together with its neighbours, and with more of them until
both sides agree with what the chunks gave.

Chunks are remembered where they are met. Sending every text through a shuffle
to bring copies together would move more bytes than encoding them again costs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table, slices
from railtrace.llm.tokens import TextEncoder, text_encoder, tokenizer_spec


def chunk_edges(text: str, mean: int = 512, least: int = 128, most: int = 4096) -> list[int]:
    """Offsets of the chunks, from 0 to the text's length.

    A cut follows a character when the hash of the 32 before it is among the
    lowest 1/``mean``; cuts closer than ``least`` are passed over, and a chunk of
    ``most`` characters is ended anyway.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    rolled = (codes + np.uint32(1)) * np.uint32(2654435761)
    for step in (1, 2, 4, 8, 16):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    edges = [0]
    for cut in (*(np.flatnonzero(rolled < 2**32 // mean) + 1).tolist(), len(text)):
        while cut - edges[-1] > most:
            edges.append(edges[-1] + most)
        if cut - edges[-1] >= least:
            edges.append(cut)
    if edges[-1] != len(text):
        edges.append(len(text))
    return edges


def _whole_words(text: str, start: int, end: int) -> tuple[int, int] | None:
    """From the first to the last word gap inside a chunk; None without a gap."""
    gaps = [p for p in (text.find(" ", start, end), text.find("\n", start, end)) if p >= 0]
    return (min(gaps), max(text.rfind(" ", start, end), text.rfind("\n", start, end))) if gaps else None


def _wider(text: str, at: int, words: int, ahead: bool) -> int:
    """The offset ``words`` spaces further on, or the text's end."""
    for _ in range(words):
        at = text.find(" ", at + 1) if ahead else text.rfind(" ", 0, at)
        if at < 0:
            return len(text) if ahead else 0
    return at


class ChunkEncoder:
    """Encodes texts by chunks, remembering up to ``most_chunks`` of them."""

    def __init__(self, encoder: TextEncoder, most_chunks: int = 20_000):
        self.encoder = encoder
        self.most_chunks = most_chunks
        self.chunks: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        coded = self.encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    def _joins(self, joins: list[tuple[str, int, int]]) -> list[bytes]:
        """Ids of ``text[start:end]`` around each join, encoded with neighbours until both sides agree."""
        out = [b""] * len(joins)
        left, words = list(range(len(joins))), 1
        while left:
            spans = []
            for k in left:
                text, start, end = joins[k]
                spans.append((text, _wider(text, start, words, False), start, end, _wider(text, end, words, True)))
            before = self.encoder.encode([t[a:b] for t, a, b, _, _ in spans])
            after = self.encoder.encode([t[c:d] for t, _, _, c, d in spans])
            again = []
            for k, b, a, ids, (text, x, _, _, y) in zip(
                left, before, after, self._plain([t[a:d] for t, a, _, _, d in spans]), spans
            ):
                agreed = len(ids) >= len(b) + len(a) and ids.startswith(b) and ids.endswith(a)
                if agreed:
                    out[k] = ids[len(b) : len(ids) - len(a)]
                elif x == 0 and y == len(text):
                    raise ValueError("the tokenizer merges across white space; texts can't be encoded by chunks")
                else:
                    again.append(k)
            left, words = again, 2 * words
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, equal to encoding it at once, as little-endian unsigned 32-bit integers."""
        plans, joins, fresh = [], [], {}
        for text in texts:
            edges = chunk_edges(text)
            cores = [core for a, b in zip(edges, edges[1:]) if (core := _whole_words(text, a, b))]
            plan: list[str | int] = []
            at = 0
            for start, end in cores:
                if start > at:
                    plan.append(len(joins))
                    joins.append((text, at, start))
                chunk = text[start:end]
                plan.append(chunk)
                if chunk not in self.chunks:
                    fresh[chunk] = b""
                at = end
            if at < len(text):
                plan.append(len(joins))
                joins.append((text, at, len(text)))
            plans.append(plan)
        coded = dict(zip(fresh, self.encoder.encode(list(fresh))))
        if len(self.chunks) + len(coded) > self.most_chunks:
            needed = {part for plan in plans for part in plan if isinstance(part, str)}
            self.chunks = {chunk: ids for chunk, ids in self.chunks.items() if chunk in needed}
        self.chunks.update(coded)
        repaired = self._joins(joins)
        return [b"".join(repaired[p] if isinstance(p, int) else self.chunks[p] for p in plan) for plan in plans]


@lru_cache(maxsize=1)
def chunk_encoder(spec: str) -> ChunkEncoder:
    """The worker's encoder; its remembered chunks serve every task the worker runs."""
    return ChunkEncoder(text_encoder(spec, keeps_space=False))


def encode_and_decode(docs: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` for every text.

    The tokenizer must drop white space. Null and empty texts have no ids and
    decode to an empty text.
    """

    def run(batches):
        encoder = chunk_encoder(spec)
        for keys, texts in slices(batches):
            ids = encoder.encode(texts)
            decoded = encoder.encoder.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                names=[id_column, "ids", "decoded"],
            )

    source = docs.select(F.col(id_column).cast("long"), text_column)
    return source.mapInArrow(run, f"`{id_column}` long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_spec("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
