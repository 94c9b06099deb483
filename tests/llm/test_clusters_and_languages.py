"""Clusters, hard negatives and languages against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railtrace.llm import centroids, hard_negatives, language_id

ODD_VECTORS = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]


def _vectors(spark, vectors: np.ndarray, **columns):
    rows = [(i, v.tolist(), i % 4, "clash") for i, v in enumerate(vectors)]
    rows += [(10_000 + i, v, 1, None) for i, v in enumerate(ODD_VECTORS)]
    table = spark.createDataFrame(rows, "id long, v array<double>, label long, distance string")
    whole = centroids.whole_vector(F.col("v"), 8).alias("vector")
    return table.select("id", "label", whole, "distance").where("vector IS NOT NULL").repartition(5).checkpoint()


def _draw(rows: int) -> np.ndarray:
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(6, 8))[draw.integers(0, 6, rows)] + draw.normal(size=(rows, 8)) / 3
    vectors[: rows // 3] = vectors[0]  # one vector with a third of all rows
    return vectors


def test_clusters_equal_plain_k_means(spark):
    vectors = _draw(900)
    whole = np.floor(256 * vectors).astype(int)
    order = sorted(range(900), key=lambda i: hashlib.sha256(f"s{i}".encode()).hexdigest())
    centres = whole[order[:12]].copy()
    for turn in range(4):
        far = ((whole[:, None] - centres) ** 2).sum(2)
        nearest = far.argmin(1)
        if turn < 3:
            for c in set(nearest):
                centres[c] = whole[nearest == c].sum(0) // (nearest == c).sum()
    rows = _vectors(spark, vectors)
    assert rows.count() == 900
    found = centroids.fit(rows, k=12, rounds=3, seed="s")
    assert (found == centres).all()
    got = {r["id"]: (r["cluster"], r["distance"]) for r in centroids.assign(rows, found).collect()}
    assert got == {i: (int(nearest[i]), int(far[i].min())) for i in range(900)}


def test_search_takes_the_smaller_number_on_ties():
    centres = np.array([[0, 9], [9, 0], [0, 0], [0, 0]])
    number, distance = centroids.CentroidSearch(centres).nearest(np.array([[9, 9], [0, 0], [1, 0]]))
    assert number.tolist() == [0, 2, 2] and distance.tolist() == [81, 0, 1]


def test_clusters_of_few_and_no_vectors(spark):
    rows = _vectors(spark, _draw(3))
    assert len(centroids.fit(rows, k=12)) == 3
    none = rows.limit(0)
    assert centroids.assign(none, centroids.fit(none)).isEmpty()


@pytest.mark.parametrize("largest", [3, 1000, 1 << 25])
def test_residue_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    a, b = draw.integers(-largest, largest + 1, (9, 64)), draw.integers(-largest, largest + 1, (40, 64))
    b[0], b[1] = a[0], -a[0]
    primes = hard_negatives.choose_primes(64, 64 * largest**2)
    left, right = (hard_negatives.ResidueMatrix(m, primes) for m in (a, b))
    assert (left.scores(right, slice(0, 9)) == a @ b.T).all()


def test_negatives_equal_brute_force(spark):
    vectors = _draw(400)
    rows = _vectors(spark, vectors)
    rows = rows.unionByName(rows.where("id = 3")).unionByName(rows.limit(1).withColumn("label", F.lit(None).cast("long")))
    whole = np.floor(256 * vectors).astype(int)
    labels, want = np.arange(400) % 4, set()
    for anchor in range(0, 400, 20):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(400), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:2]:
            ahead = scores[positive]
            fit = [i for i in order if labels[i] != labels[anchor] and 50 * ahead <= 100 * scores[i] <= 95 * ahead]
            want |= {(anchor, int(positive), k + 1, int(i), int(ahead), int(scores[i])) for k, i in enumerate(fit[:3])}
    found = hard_negatives.mine(rows, "id % 20 = 0", positives=2, block_rows=50).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert hard_negatives.mine(rows.limit(0), "id % 20 = 0").isEmpty()


def test_every_anchor_meets_every_row_in_separate_tasks(spark):
    rows = spark.range(300).checkpoint()

    def pairs(asked, held):
        both = [(a, h) for a in asked.get("id", []) for h in held.get("id", [])]
        return pd.DataFrame(both, columns=["id_asked", "id_held"])

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        asked = rows.where("id % 20 = 0").checkpoint()
        met = hard_negatives._in_blocks(asked, rows, pairs, "id_asked long, id_held long", 4, 50).collect()
        assert len(met) == len(set(met)) == 15 * 300
    finally:
        spark.conf.set(setting, before)


#: Made-up words that stand for two languages.
WORDS = {"aa": "korum velasi tendra mopiku salven dorati", "bb": "schwint grölpen haufdach brenzig knüttel zwaffe"}


def _text(language: str, seed: int, words: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS[language].split(), words))


def test_languages(spark):
    known = [(i, _text(language, i, 60), language) for i in range(40) for language in WORDS]
    known += [(i, _text("aa", 1, 60), "aa") for i in range(200)] + [(900, None, "aa"), (901, "", "bb"), (902, "x", None)]
    model = language_id.fit(spark.createDataFrame(known, "id long, text string, lang string"), passages=20)
    assert set(model.dictionaries) == {"aa", "bb"}
    texts = [_text("aa", 77, 9), _text("bb", 78, 9).upper() + "!!", _text("bb", 79, 20_000), None, "", "12 34 !", "½"]
    texts.append(_text("aa", 80, 30) + " " + _text("bb", 81, 30))  # as much of one as of the other
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = [r["found"] for r in rows.select("id", language_id.identify(model, F.col("text")).alias("found")).orderBy("id").collect()]
    assert [f["language"] for f in found[:7]] == ["aa", "bb", "bb", "und", "und", "und", "und"]
    assert all(f["accepted"] and 0.5 <= f["score"] <= 1 for f in found[:3])
    assert all(f["score"] == 0 and not f["accepted"] for f in found[3:7])
    assert found[7]["score"] < min(f["score"] for f in found[:3])


def test_languages_learned_from_nothing(spark, no_docs, odd_docs):
    found = odd_docs.select(language_id.identify(language_id.fit(no_docs), F.col("text")).alias("found"))
    assert {r["found"]["language"] for r in found.collect()} == {"und"}


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0
