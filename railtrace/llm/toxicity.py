"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first. A greedy cover finds
the few words and word stems that explain which documents are toxic; in a toxic
document their tokens are toxic. The field then learns how far each of them, and
a toxic neighbour, speaks for a toxic token. Forward-backward marginals over
whole texts give the spans and, combined, the document's score.

Words without a known form share one weight, so a stretch of them is a power of
one 2 x 2 matrix.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table

_WORD = re.compile(r"\w+")
SPANS = "array<struct<start:int,end:int,probability:double>>"


#: Letters of the shortest stem.
_SHORT = 3
#: Letters of the longest stem.
_LONG = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds that favour a toxic token, by form, and the two-state transitions (0 clean, 1 toxic).

    A form is a whole word (``idiot``) or a stem that needs an ending (``idiot-``).
    """

    forms: dict[str, float]
    other: float
    moves: tuple[tuple[float, float], tuple[float, float]]


def _forms(word: str) -> list[str]:
    """The word and its stems, longest first."""
    return [word, *(word[:n] + "-" for n in range(min(_LONG, len(word) - 1), _SHORT - 1, -1))]


def _tail(found: int, texts: int, share: float) -> float:
    """The chance that ``found`` or more of ``texts`` are toxic if each is so with chance ``share``."""
    return sum(math.comb(texts, n) * share**n * (1 - share) ** (texts - n) for n in range(found, texts + 1))


def toxic_forms(texts: list[tuple[str, int]], least_odds: float = 20.0, by_chance: float = 0.5) -> list[str]:
    """The forms that explain the toxic texts among (text, 0 or 1), best first.

    Each form chosen is the one found in most toxic texts not yet explained. It
    must have ``least_odds`` times the share among toxic texts that it has among
    clean ones, and be so one-sided that less than ``by_chance`` of all forms
    found in as many texts would be by accident. Of equals the longest is taken.
    Whole words that the cover didn't need are added when their odds are twice
    as high; copies of one text, which share their neighbouring words, count
    once there.
    """
    where: dict[str, set[int]] = defaultdict(set)
    places: dict[str, set[int]] = defaultdict(set)
    clean: Counter = Counter()
    size = Counter(toxic for _, toxic in texts)
    for number, (text, toxic) in enumerate(texts):
        if toxic:
            words = ["", *_WORD.findall(text.lower()), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                places[word].add(hash((before, after)))
            for form in {f for word in set(words[1:-1]) for f in _forms(word)}:
                where[form].add(number)
    where = {form: docs for form, docs in where.items() if len(docs) > 1}
    for text, toxic in texts:
        if not toxic:
            clean.update({f for word in set(_WORD.findall(text.lower())) for f in _forms(word) if f in where})
    spread = sorted(len(docs) + clean[form] for form, docs in where.items())

    def telling(form: str, found: int, toxic: int, odds: float = least_odds) -> bool:
        """Whether a form that ``found`` of ``toxic`` texts have speaks for toxic ones."""
        if found * size[0] < odds * (clean[form] + 0.5) * size[1]:
            return False
        seen = found + clean[form]
        tests = len(spread) - bisect_left(spread, seen)
        return tests * _tail(found, seen, toxic / (toxic + size[0])) <= by_chance

    chosen: list[str] = []
    left, unexplained = where, size[1]
    while scored := {form: len(docs) for form, docs in left.items() if telling(form, len(docs), unexplained)}:
        best = max(scored, key=lambda f: (scored[f] - 2 * clean[f], len(f), f))
        explained = left[best]
        chosen.append(best)
        unexplained -= len(explained)
        left = {form: rest for form, docs in left.items() if len(rest := docs - explained) > 1}
    known = FormFinder(chosen)
    words = (f for f in where if f in places and not known(f))
    return chosen + sorted(f for f in words if telling(f, min(len(where[f]), len(places[f])), size[1], 2 * least_odds))


class FormFinder:
    """Finds the known form of a word: the word itself, else its longest known stem."""

    def __init__(self, forms):
        self.forms = set(forms)
        self.heads = {form[:_SHORT] for form in self.forms} | {f.rstrip("-")[:_SHORT] for f in self.forms}

    def __call__(self, word: str) -> str | None:
        if word[:_SHORT] not in self.heads:
            return None
        return next((form for form in _forms(word) if form in self.forms), None)


def _windows(texts: list[tuple[str, int]], forms: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training sequences of form numbers (0: any other word), their token labels and document labels."""
    index, find = {form: i + 1 for i, form in enumerate(forms)}, FormFinder(forms)
    features, labels, toxic_docs = [], [], []
    for text, toxic in texts:
        row = [index.get(find(word), 0) for word in _WORD.findall(text.lower())]
        hits = [i for i, f in enumerate(row) if f] or [len(row) // 2]
        for at in hits[:: 1 + len(hits) // 4]:
            start = max(0, min(at - width // 2, len(row) - width))
            window = row[start : start + width]
            if len(window) == width:
                features.append(window)
                labels.append([int(bool(f) and bool(toxic)) for f in window])
                toxic_docs.append(toxic)
    shape = (-1, width)
    return np.array(features, int).reshape(shape), np.array(labels, int).reshape(shape), np.array(toxic_docs)


def train(
    texts: list[tuple[str, int]], clean_weight: float = 1.0, width: int = 12, steps: int = 150, rate: float = 0.2
) -> ToxicityModel:
    """Fit the field by gradient ascent on the penalised likelihood of the labelled tokens.

    ``clean_weight`` is how many clean texts of the corpus each clean text here
    stands for, relative to the toxic ones. Without toxic texts, or without
    forms that explain them, the model scores every text 0.
    """
    forms = toxic_forms(texts)
    x, y, toxic = _windows(texts, forms, width)
    if not forms or not len(x):
        return ToxicityModel({}, -20.0, ((0.0, 0.0), (0.0, 0.0)))
    share = np.where(toxic == 1, 1.0, clean_weight)
    weights, moves = np.zeros(len(forms) + 1), np.zeros((2, 2))
    by_token = np.broadcast_to(share[:, None], x.shape)
    used = np.bincount(x.ravel(), by_token.ravel(), len(weights))
    seen = np.bincount(x.ravel(), (by_token * y).ravel(), len(weights))
    moved = np.zeros((2, 2))
    np.add.at(moved, (y[:, :-1], y[:, 1:]), by_token[:, 1:])
    momentum = [[np.zeros_like(v), np.zeros_like(v)] for v in (weights, moves)]
    for step in range(1, steps + 1):
        emit = np.stack([np.ones(x.shape), np.exp(weights[x])], axis=2)
        matrix = np.exp(moves)
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, width):
            a = (ahead[:, t - 1] @ matrix) * emit[:, t]
            ahead[:, t] = a / a.sum(1, keepdims=True)
        for t in range(width - 2, -1, -1):
            b = (back[:, t + 1] * emit[:, t + 1]) @ matrix.T
            back[:, t] = b / b.sum(1, keepdims=True)
        gamma = ahead * back
        gamma /= gamma.sum(2, keepdims=True)
        pair = ahead[:, :-1, :, None] * matrix * (emit * back)[:, 1:, None, :]
        pair *= share[:, None, None, None] / pair.sum((2, 3), keepdims=True)
        expected = np.bincount(x.ravel(), (by_token * gamma[..., 1]).ravel(), len(weights))
        gradients = (
            (seen - expected) / np.maximum(used, 1) - 1e-4 * weights,
            (moved - pair.sum((0, 1))) / moved.sum() - 1e-4 * moves,
        )
        for value, gradient, (m, v) in zip((weights, moves), gradients, momentum):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(forms, weights[1:].tolist())), float(weights[0]), tuple(map(tuple, moves.tolist())))


class Tagger:
    """Forward-backward marginals of whole texts under a model."""

    def __init__(self, model: ToxicityModel):
        self.forms = model.forms
        self.find = FormFinder(model.forms)
        self.moves = np.exp(np.array(model.moves))
        self.plain = self.moves * np.array([1.0, math.exp(model.other)])
        self.run = lru_cache(maxsize=50_000)(self._run)

    def _run(self, length: int) -> np.ndarray:
        """The product for ``length`` words without a known form, scaled to stay finite."""
        if length == 0:
            return np.eye(2)
        half = self.run(length // 2)
        product = half @ half if length % 2 == 0 else half @ half @ self.plain
        return product / product.max()

    def spans(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each word of a known form; offsets count characters of ``text``."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters change length; keep them as they are
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = _WORD.findall(lowered)
        found = {n: form for n, word in enumerate(words) if (form := self.find(word))}
        if not found:
            return []
        hits = [(n, m) for n, m in enumerate(_WORD.finditer(lowered)) if n in found]
        n_words = len(words)
        emits = [np.array([1.0, math.exp(self.forms[found[n]])]) for n, _ in hits]
        ahead, state, last = [], np.array([1.0, 1.0]), -1
        for (n, _), emit in zip(hits, emits):
            state = state @ self.run(n - last - 1) @ self.moves * emit
            state = state / state.sum()
            ahead.append(state)
            last = n
        back = self.run(n_words - last - 1) @ np.ones(2)
        out = []
        for k in range(len(hits) - 1, -1, -1):
            both = ahead[k] * back
            out.append((hits[k][1].start(), hits[k][1].end(), float(both[1] / both.sum())))
            if k:
                gap = hits[k][0] - hits[k - 1][0] - 1
                back = self.run(gap) @ self.moves @ (emits[k] * back)
                back = back / back.sum()
        return out[::-1]


def document_score(spans: list[tuple[int, int, float]]) -> float:
    """The chance that at least one token is toxic, taking the marginals as independent."""
    return 1.0 - math.prod(1.0 - p for _, _, p in spans)


def tag(model: ToxicityModel, text: Column) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans`` (toxic words with their character offsets).

    Null and empty texts score 0 without spans. Spans list the tokens whose
    marginal is at least one half.
    """

    @F.pandas_udf(f"score double, spans {SPANS}")
    def run(texts: pd.Series) -> pd.DataFrame:
        tagger = Tagger(model)
        scores, spans = [], []
        for value in texts:
            found = tagger.spans(value or "")
            scores.append(document_score(found))
            spans.append([{"start": a, "end": b, "probability": p} for a, b, p in found if p >= 0.5])
        return pd.DataFrame({"score": scores, "spans": spans})

    return run(text)


def is_held_out(doc_id: Column) -> Column:
    """One fifth of the documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most_per_class: int = 1500, longest: int = 40_000) -> ToxicityModel:
    """Train on a bounded sample of labelled documents outside the held-out fifth.

    At most ``most_per_class`` documents of each label are read, chosen by a
    hash of their id, and of these the ones of at most ``longest`` characters.
    """
    known = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
        .dropDuplicates(["doc_id"])
    )
    total = dict(known.groupBy("toxic").count().collect())
    picks = [
        row
        for label in (0, 1)
        for row in known.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_per_class)
        .collect()
    ]
    if len(total) < 2:
        return train([])
    chosen = docs.sparkSession.createDataFrame(picks, "doc_id long, toxic int")
    sample = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    rows = sorted((row["doc_id"], row["text"], row["toxic"]) for row in sample.collect())
    weight = total[0] / min(total[0], most_per_class) / (total[1] / min(total[1], most_per_class))
    return train([(text, toxic) for _, text, toxic in rows], weight)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, its 0/1 prediction and its offending spans."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    tagged = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), tag(model, F.col("text")).alias("tag"))
    return tagged.select(
        "doc_id", "held_out", "tag.score", (F.col("tag.score") >= 0.5).cast("int").alias("predicted"), "tag.spans"
    )
