"""Fingerprints and groups against definitions written out in plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash

from railtrace.llm import simhash
from railtrace.llm.components import connected_components
from tests.llm.conftest import TEXTS


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], bits: int) -> dict[int, int]:
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_fingerprints():
    for text in [t or "" for t in TEXTS] + ["Ä B c", "a b", "A B C d"]:
        assert simhash.fingerprint_of(text, block=1000) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("bits, segments, crowd", [(1, 2, 20), (2, 2, 20), (2, 2, 1), (1, 3, 3), (2, 3, 3), (2, 5, 20)])
def test_links_connect_what_brute_force_connects(spark, bits, segments, crowd):
    draw = random.Random(bits)
    values = [draw.getrandbits(64) for _ in range(4)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values * 12]
    values = sorted({v - (v >> 63 << 64) for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = connected_components(simhash.fingerprint_links(prints, bits, segments, crowd)).collect()
    want = plain_components(values, bits)
    got = {n: n for n in values} | {r["node"]: r["component"] for r in found}
    assert got == want


def test_long_chain(spark):
    edges = spark.range(40).selectExpr("id a", "id + 1 b")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_groups(odd_docs, no_docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert set(groups) == set(range(len(TEXTS)))
    assert groups[1] == groups[2] == 0 and groups[5] == 4 and groups[11] == 10
    assert simhash.near_duplicates(no_docs).isEmpty()
    with pytest.raises(ValueError):
        simhash.near_duplicates(odd_docs, max_bits=5)
