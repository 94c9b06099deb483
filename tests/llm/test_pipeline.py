"""The corpus pipeline from stored tables to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name in ("key", "document", "score", "stratum", "component_id", "fingerprint"):  # names that stages use themselves
        docs = docs.withColumn(name, F.lit("own"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and kept.where("key <> 'own' OR document <> 'own'").isEmpty()
    packed = corpus_pipeline.run(spark, odd)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids and ids <= {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_one_document_is_left_of_each_group(spark, tiny):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("alpha", "beta", "gamma", "delta")]
    rows = [
        (1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[0]),  # a repeated row is the first of its group
        (None, texts[1]), (None, texts[1]), (None, texts[1]),  # no ids at all
        (2, texts[2]), (None, texts[2]),  # an id that another group has too
        (7, texts[3]),
        (9, None), (8, ""), (8, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny)
    want = {(1, texts[0]), (None, texts[1]), (2, texts[2]), (7, texts[3]), (8, "")}
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len(want) and set(found) == want
