"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Every fingerprint is cut into segments and entered into one table per segment,
under the segment's value. Fingerprints that differ in two bits differ in one bit
at most in one of two segments. So each looks up the small Hamming ball around
each of its own segments, fetches the fingerprints found there and checks their
complete distances.

Segments of a large family of near copies are often equal. Where more than a few
fingerprints share an entry, all bits decide where to meet: every fingerprint
that would look there goes to all values one bit away from itself. Two within two
bits of each other have such a value in common, and at most 65 can meet at one,
so no entry grows with the data and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.components import connected_components
from railtrace.llm.texts import read_table

BITS = 64


def fingerprint_of(text: str | None, shingle_words: int = 3, block: int = 1 << 16) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z are lower-cased. A bit is set when it is set in over half of the
    shingles' hashes. Texts with fewer words are one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        total = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, block):
        part = np.fromiter(hashes, ">u8", min(block, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in part], dtype="int64")

    return run(text)


def _ball(value: Column, bits: range, radius: int) -> Column:
    """``value`` and, with radius 1, all values that differ from it in one of ``bits``."""
    flips = [value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in bits] if radius else []
    return F.array(value, *flips)


def _whole_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits, by meeting at values one bit away.

    Those that meet are linked in a chain, so pairs may be connected through a third one.
    """
    probes = prints.select("fingerprint", F.explode(_ball(F.col("fingerprint"), range(BITS), 1)).alias("meeting"))
    before = F.lag("fingerprint").over(Window.partitionBy("meeting").orderBy("fingerprint"))
    return probes.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a IS NOT NULL")


def fingerprint_links(prints: DataFrame, max_bits: int = 2, segments: int = 2, crowd: int = 20) -> DataFrame:
    """Links (``a``, ``b``) that connect every two distinct values of ``fingerprint`` within ``max_bits``.

    ``max_bits`` is 1 or 2. With more ``segments`` fewer values are looked up and
    more is fetched for each. Entries of more than ``crowd`` fingerprints are
    resolved by all bits.
    """
    if max_bits not in (1, 2) or not 2 <= segments <= 16:
        raise ValueError("max_bits must be 1 or 2, and segments 2 to 16: larger balls would no longer be small")
    own = F.col("fingerprint")
    cuts = [BITS * n // segments for n in range(segments + 1)]
    entries, looked_up = [], []
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        # The other segments' bits are free, so they can hold the segment's number.
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned(own, low).bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(number << (high - low)))
        entries.append(value)
        looked_up.append(_ball(value, range(high - low), max_bits // segments))
    table = prints.select(own.alias("b"), F.explode(F.array(*entries)).alias("entry"))
    sizes = table.groupBy("entry").agg(F.count("*").alias("size"), F.min("b").alias("b"))
    alone = sizes.where("size = 1").select("entry", "b")
    crowded = sizes.where(F.col("size") > crowd).select("entry", F.lit(None).cast("long").alias("b"))
    shared = table.join(sizes.where(F.col("size").between(2, crowd)).select("entry"), "entry")
    fetched = (
        prints.select(own.alias("a"), F.explode(F.flatten(F.array(*looked_up))).alias("entry"))
        .join(alone.unionByName(crowded).unionByName(shared), "entry")
        .where("b IS NULL OR a < b")
        .where(F.col("b").isNull() | (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    crowd_members = fetched.where("b IS NULL").select(F.col("a").alias("fingerprint"))
    if max_bits == 2:
        in_crowds = _whole_links(crowd_members)
    else:  # one bit apart is the meeting value itself
        flipped = crowd_members.select(own.alias("a"), F.explode(_ball(own, range(BITS), 1)).alias("b")).where("a <> b")
        in_crowds = flipped.join(prints.select(own.alias("b")), "b").select("a", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return fetched.where("b IS NOT NULL").unionByName(in_crowds.where(near)).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Null texts count as empty; all texts without words share fingerprint 0 and
    are linked like any others. An empty table gives no rows. Copies are reduced
    to one row per fingerprint before any link is looked for.
    """
    prints = docs.select(
        F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    linked = connected_components(fingerprint_links(groups, max_bits))
    placed = groups.join(linked, groups.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(resolved, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and the smallest document of its group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
