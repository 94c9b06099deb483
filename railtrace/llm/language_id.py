"""The language of texts, by how well known text of each language compresses them.

Every language gets a raw-content dictionary: passages of documents known to be
in it. A text is compressed against each dictionary, and the one that leaves the
fewest bytes names the language, since its words and endings are already there.
Where the second best is nearly as short, the text is rejected as undecided.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table

#: The answer for texts without a letter.
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case words with single spaces: capitals, digits and marks tell little about a language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


class LanguageCompressor:
    """Compresses texts with one language's dictionary."""

    def __init__(self, passages: bytes, piece: int, level: int = 6):
        words = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=piece, dict_size=len(passages), write_content_size=0, write_dict_id=0
        )
        self.compressor = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def size(self, pieces: list[bytes]) -> int:
        return sum(len(self.compressor.compress(piece)) for piece in pieces)


class LanguageModel:
    """Dictionaries by language, the most common one first.

    ``narrow`` is the relative margin below which a text counts as undecided.
    Long texts are compressed in pieces of ``piece`` bytes. Otherwise their own
    beginning would soon serve them better than any dictionary.
    """

    def __init__(self, dictionaries: dict[str, bytes], narrow: float = 0.01, piece: int = 2000):
        self.dictionaries = dictionaries
        self.narrow = narrow
        self.piece = piece

    def compressors(self) -> list[LanguageCompressor]:
        return [LanguageCompressor(passages, self.piece) for passages in self.dictionaries.values()]

    def classify(self, text: str | None, compressors: list[LanguageCompressor]) -> tuple[str, float]:
        """Language and score; see :func:`identify`."""
        words = letters_only(text or "")
        if not self.dictionaries or not any(map(str.isalpha, words)):
            return UNKNOWN, 0.0
        data = words.encode("utf-8", "replace")
        pieces = [data[at : at + self.piece] for at in range(0, len(data), self.piece)]
        sizes = [c.size(pieces) for c in compressors]
        best = int(np.argmin(sizes))
        if len(sizes) == 1:
            return next(iter(self.dictionaries)), 1.0
        second = min(s for i, s in enumerate(sizes) if i != best)
        margin = (second - sizes[best]) / second
        return list(self.dictionaries)[best], margin / (margin + self.narrow)


def fit(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    passages: int = 100,
    passage_chars: int = 600,
) -> LanguageModel:
    """Dictionaries from ``passages`` passages of up to ``passage_chars`` characters a language.

    They come from distinct texts that a hash chooses, each from a place in its
    text that the hash chooses too, so neither copies nor beginnings dominate.
    Rows with a null text or language teach nothing. The driver gets this sample
    only: 60 kB a language.
    """
    text = F.col(text_column)
    known = docs.where(text.isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.xxhash64(text).alias("chosen"), text.alias("words")
    )
    first = F.row_number().over(Window.partitionBy("language").orderBy("chosen"))
    chosen = known.select("language", "chosen").distinct().withColumn("place", first).where(F.col("place") <= passages)
    start = F.pmod("chosen", F.greatest(F.length("words") - passage_chars + 1, F.lit(1))) + 1
    rows = (
        known.join(F.broadcast(chosen), ["language", "chosen"])
        .select("language", "place", F.substring("words", start.cast("int"), F.lit(passage_chars)).alias("words"))
        .dropDuplicates(["language", "place"])
        .collect()
    )
    common = known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()
    texts: dict[str, list[str]] = {row["language"]: [] for row in common}
    for row in sorted(rows, key=lambda row: (row["language"], row["place"])):
        texts[row["language"]].append(letters_only(row["words"]))
    dictionaries = {language: "\n".join(parts).encode("utf-8", "replace") for language, parts in texts.items()}
    # A dictionary under eight bytes can't be loaded and would tell nothing.
    return LanguageModel({language: words for language, words in dictionaries.items() if len(words) >= 8})


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of ``language``, ``score`` and ``accepted`` for each whole text.

    ``score`` grows from 0 to 1 with the margin between the two best languages
    and is one half at a narrow margin; below it, ``accepted`` is false. Ties, as
    among texts of a few letters, go to the most common language. Null texts,
    texts without a letter and models that learned nothing give ``und`` with
    score 0.
    """

    @F.pandas_udf("language string, score double, accepted boolean")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for part in parts:
            found = pd.DataFrame([model.classify(t, compressors) for t in part], columns=["language", "score"])
            found["accepted"] = found["score"] >= 0.5
            yield found.astype({"language": object, "score": "float64", "accepted": bool})

    return run(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the three quarters of documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = docs.withColumn("found", identify(fit(docs.where("NOT held_out")), F.col("text")))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"
    )
