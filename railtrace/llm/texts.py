"""Shared plumbing for operators that read whole texts in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railtrace.session import prepare, storage_root

#: Rows per Arrow batch. Texts can be long, so batches hold fewer rows than Spark's default.
ROWS_PER_BATCH = 1000


def text_session(spark: SparkSession) -> SparkSession:
    """Prepare a session for text work: runtime settings, small batches, a shared checkpoint folder."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    storage_root(spark)
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of ``tables_dir``."""
    return text_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], most_chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    """Cut (id, text) batches into lists of about ``most_chars`` characters; null texts become ``''``.

    A single longer text still comes whole, alone in its slice.
    """
    ids: list = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            value = text.as_py() or ""
            if texts and size + len(value) > most_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key.as_py())
            texts.append(value)
            size += len(value)
    if texts:
        yield ids, texts
