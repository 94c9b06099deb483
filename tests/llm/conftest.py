"""Small documents that the tests make up, with odd rows among them."""

from __future__ import annotations

import pytest

DOCS_SCHEMA = "doc_id long, text string, lang string, extra string"

LONG = " ".join(f"word{i % 997}x{i}" for i in range(9000))

TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "A short text, it's here.",
    "A short text, it's here.",
    "tabs\tand  double   spaces \n\n then \r\nmore space here ",
    "Größe naïve élan 東京 🚆 é | a|b || <|endoftext|> <|startoftext|>x",
    "a" * 5000,
    "x y " * 700,
    LONG,
    LONG + " end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, with a column that operators don't know."""
    rows = [(i, text, "en" if i % 2 else None, "ids") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)
