"""Counts against plain Python, the exact binomial tail, and certified cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from railtrace.llm import quality_rules
from tests.llm.conftest import TEXTS


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts(spark, odd_docs):
    more = ["a a a a", "a b c a b c d", "x\ny\nx\n \n \nx", "a b c d e f a b", "# *|* <a>\n# *|* <a>"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "a long, b string"))
    rows = quality_rules.with_counts(docs, "text", F.col("doc_id")).collect()
    texts = dict(enumerate(TEXTS)) | dict(enumerate(more, 100))
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in quality_rules.COUNTS) == plain_counts(texts[row["doc_id"]] or "")


def test_binomial_tail(spark):
    cases = [(0, 10, 0.1), (3, 100, 0.1), (50, 10_000, 0.006), (99, 1000, 0.1), (5, 10, 0.1)]
    got = spark.range(1).select(*[F.expr(quality_rules.binomial_tail(str(k), str(n), p)) for k, n, p in cases]).first()
    for value, (k, n, p) in zip(got, cases):
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(value, exact if k < n * p else 1.0, rel_tol=1e-6)


def _labelled(spark, n: int):
    """Good documents without symbols and bad ones full of them, in two strata; ``b`` has few labels."""
    rows = [
        (i, "a" if i % 50 else "b", 100, 500, 200 if i % 4 == 0 else i % 3, 0, 0, 10) for i in range(n)
    ]
    counted = spark.createDataFrame(rows, "doc_id long, stratum string, " + ", ".join(
        f"{c} long" for c in [*quality_rules.COUNTS, "n_lines"]))
    return counted, counted.select("doc_id", F.when(F.col("n_symbols") == 200, 0).otherwise(1).alias("quality"))


def test_cutoffs_need_enough_labels(spark):
    counted, labels = _labelled(spark, 6000)
    cutoffs = quality_rules.certified_cutoffs(counted, labels)
    assert [r["stratum"] for r in cutoffs.collect()] == ["a"]
    judged = quality_rules.judge(counted, cutoffs).join(labels, "doc_id")
    lost = judged.where("quality = 1 AND NOT kept").count()
    missed = judged.where("quality = 0 AND kept AND stratum = 'a'").count()
    assert lost == 0 and missed == 0
    assert judged.where("stratum = 'b' AND NOT kept").count() == 0


def test_small_strata_get_a_rule_over_all_signals(spark):
    """Four strata with about 300 good holdout labels each; bad documents fail by symbols or by repeated lines."""
    rows = [
        (i, "abcd"[i % 4], 100, 500, 200 if i % 40 < 4 else 0, 8 if 4 <= i % 40 < 8 else 0, 0, 10) for i in range(3000)
    ]
    counted = spark.createDataFrame(rows, "doc_id long, stratum string, " + ", ".join(
        f"{c} long" for c in [*quality_rules.COUNTS, "n_lines"]))
    labels = counted.selectExpr("doc_id", "IF(n_symbols + n_dup_lines > 0, 0, 1) AS quality")
    cutoffs = quality_rules.certified_cutoffs(counted, labels)
    assert sorted(r["stratum"] for r in cutoffs.collect()) == ["a", "b", "c", "d"]
    judged = quality_rules.judge(counted, cutoffs).join(labels, "doc_id")
    assert judged.where("kept <> (quality = 1)").isEmpty()


def test_no_labels_means_base_rules_only(spark, odd_docs):
    counted = quality_rules.with_counts(odd_docs, "text", F.col("doc_id"), F.col("lang").alias("stratum"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge(counted, quality_rules.certified_cutoffs(counted, none)).collect()
    assert len(judged) == len(TEXTS)
    assert all(row["kept"] != row["base_failed"] for row in judged)
    assert {row["doc_id"] for row in judged if row["kept"]} == {10, 11}
