"""Turn stored documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns them in
the same columns, less what it rejects; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm import packing, personal_data, quality_rules, simhash, toxicity
from railtrace.llm.texts import read_table, text_session
from railtrace.llm.tokens import tokenizer_spec
from railtrace.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    text_session(spark)
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.tag(model, F.col("text"))["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and their language's certified cutoffs.

    The counts are made twice, for the cutoffs and for the verdicts: joining
    verdicts back would shuffle every text.
    """
    text_session(spark)
    stratum = F.col("lang").alias("stratum")
    counted = quality_rules.with_counts(docs, "text", F.col("doc_id"), stratum).checkpoint()
    cutoffs = quality_rules.certified_cutoffs(counted, read_table(spark, sf_dir, "labels"))
    measured = quality_rules.with_counts(docs, "text", stratum, F.struct(*docs.columns).alias("_document"))
    judged = quality_rules.judge(measured, cutoffs)
    return judged.where("kept").select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    An id can be repeated or null, so documents are told apart by id and text; a
    document without an id is kept only where its group has no id at all.
    """
    text_session(spark)
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.md5("text").alias("digest"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), shingle_words=3, max_bits=2, id_column="key")
    surplus = (
        groups.groupBy("key", (F.col("key") == F.col("component_id")).alias("first"))
        .agg(F.count("*").alias("times"))
        .where("NOT first OR times > 1")
        .checkpoint()
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    kept = keyed.join(surplus, "key", "left_anti")
    repeated = surplus.where("first")
    if not repeated.isEmpty():  # rare, and it costs another pass over the texts
        kept = kept.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    text_session(spark)
    model = personal_data.fit(docs)
    redacted = docs.withColumn("text", personal_data.scan(model, F.col("text"))["redacted"])
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens, one row per document piece with its ids."""
    text_session(spark)
    return packing.pack(docs, tokenizer_spec("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored as Parquet and read by the next stage."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
