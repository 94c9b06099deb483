"""Packing, chunked encoding and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from railtrace.llm import chunked_bpe, packing, token_files
from railtrace.llm.tokens import TextEncoder, tokenizer_spec
from tests.llm.conftest import TEXTS

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def library_ids(name: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name,keeps_space", [(WORDS, False), (BYTES, True)])
@pytest.mark.parametrize("most_known", [0, 100_000])
def test_word_cache_is_exact(name, keeps_space, most_known):
    draw = random.Random(5)
    parts = ["a", "The", "it's", " ", "  ", "\n", "\t", " ", "|", ".", "7", "é", "\x1c", "́", "<|endoftext|>"]
    parts += [",", "**", "²", "Ⅷ", "ſ", "İ", "Σ", "ǅ", "한", "ー"]
    texts = [t or "" for t in TEXTS] + ["".join(draw.choices(parts, k=12)) for _ in range(3000)]
    encoder = TextEncoder(tokenizer_spec(name), keeps_space, most_known)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert got == library_ids(name, texts)


def test_packing_covers_every_id_once(odd_docs):
    rows = packing.pack(odd_docs, tokenizer_spec(WORDS), window=256).collect()
    want = [np.array(ids + [1], "<u4").tobytes() for ids in library_ids(WORDS, TEXTS)]
    pieces, windows = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
        windows.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        assert row["ids_crc32"] == zlib.crc32(row["ids"]) and row["length"] == len(row["ids"]) // 4
    for doc_id, ids in enumerate(want):
        own = sorted(pieces[doc_id], key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in own) == ids
        assert {r["doc_tokens"] for r in own} == {len(ids) // 4}
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    unfilled = [w for w in windows.values() if sum(n for _, n in w) != 256]
    assert len(unfilled) <= odd_docs.rdd.getNumPartitions()


def test_placement_minimises_the_sum_of_squares():
    draw, packer = random.Random(2), packing.SumOfSquares(20)
    for number in range(400):
        size = draw.randint(1, 20)
        before = packer.levels.copy()

        def cost(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after[:20] ** 2).sum())

        best = min(cost(h) for h in range(21 - size) if h == 0 or before[h])
        packer.place((number, 0, b"\0\0\0\0" * size, size))
        assert int((packer.levels[:20] ** 2).sum()) == best


def test_chunks_decode_like_the_library(odd_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    rows = {r["doc_id"]: r for r in chunked_bpe.encode_and_decode(odd_docs, tokenizer_spec(WORDS)).collect()}
    for doc_id, ids in enumerate(library_ids(WORDS, TEXTS)):
        assert np.frombuffer(rows[doc_id]["ids"], "<u4").tolist() == ids
        assert rows[doc_id]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_shared_passages_are_cut_alike():
    shared = TEXTS[10][:20_000]
    first, second = "start " + shared, "another, longer start " + shared
    chunks = [{t[a:b] for a, b in zip(e, e[1:])} for t in (first, second) for e in [chunked_bpe.chunk_edges(t)]]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])


def test_token_files_keep_order_and_ids(spark, odd_docs, tmp_path):
    index = token_files.write_token_files(odd_docs, tokenizer_spec(BYTES), f"file://{tmp_path}/t", length=64)
    rows = sorted(token_files.read_documents(index).collect())
    at = 0
    for row, ids in zip(rows, library_ids(BYTES, TEXTS), strict=True):
        assert row["start"] == at and np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 0]
        at += row["n_tokens"]
    source = token_files.TokenFile(index.first()["file"])
    ids, mask = source.sequence(0)
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata


def test_empty_tables(spark, no_docs, tmp_path):
    assert packing.pack(no_docs, tokenizer_spec(WORDS)).isEmpty()
    assert chunked_bpe.encode_and_decode(no_docs, tokenizer_spec(WORDS)).isEmpty()
    index = token_files.write_token_files(no_docs, tokenizer_spec(BYTES), f"file://{tmp_path}/e")
    assert token_files.read_documents(index).isEmpty()
