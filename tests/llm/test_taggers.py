"""Toxicity and personal data. All words, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtrace.llm import personal_data, toxicity
from railtrace.llm.tagger_network import CharacterTagger, marginals
from tests.llm.conftest import TEXTS

NEUTRAL = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "po", "si", "vu", "wo")]


def made_up_texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Neutral words; toxic texts also hold ``grobnik`` or a form of ``zurf``."""
    draw, out = random.Random(seed), []
    for i in range(n):
        words = draw.choices(NEUTRAL, k=40)
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["grobnik", "zurf" + draw.choice(NEUTRAL)])
        out.append((" ".join(words), int(i % 4 == 0)))
    return out


def test_toxicity_on_held_out_texts():
    model = toxicity.train(made_up_texts(600, 1))
    tagger = toxicity.Tagger(model)
    scores = [(toxicity.document_score(tagger.spans(text)), label) for text, label in made_up_texts(200, 2)]
    assert all((score >= 0.5) == bool(label) for score, label in scores)
    start, end, chance = tagger.spans("Kana lopo GROBNIK misi")[0]
    assert (start, end) == (10, 17) and chance > 0.5


def test_few_and_many_texts_teach_toxic_words():
    few = [(text + " " + str(i), toxic) for i, (text, toxic) in enumerate(made_up_texts(80, 5))]
    assert "grobnik" in toxicity.toxic_forms(few)
    # Neutral words alone explain nothing, whatever the labels say.
    draw = random.Random(7)
    noise = [(" ".join(draw.choices(NEUTRAL, k=8)), int(i % 5 == 0)) for i in range(500)]
    assert toxicity.toxic_forms(noise) == []


def test_marginals_equal_enumeration():
    model = toxicity.ToxicityModel({"bad": 1.5, "worse": 2.0}, -1.0, ((0.5, -0.5), (-0.2, 0.3)))
    words = ["ok", "bad", "ok", "ok", "worse", "ok"]
    weight = [model.forms.get(w, model.other) for w in words]
    total, toxic = 0.0, np.zeros(len(words))
    for tags in itertools.product((0, 1), repeat=len(words)):
        chance = math.exp(sum(w * t for w, t in zip(weight, tags)) + sum(model.moves[a][b] for a, b in zip(tags, tags[1:])))
        total += chance
        toxic += chance * np.array(tags)
    # The first word follows an even start, which adds the moves out of it.
    found = toxicity.Tagger(model).spans(" ".join(words))
    assert [round(p, 1) for _, _, p in found] == [round(toxic[i] / total, 1) for i in (1, 4)]


def test_toxicity_of_odd_texts(spark, odd_docs):
    model = toxicity.train(made_up_texts(400, 3))
    rows = odd_docs.select("doc_id", toxicity.tag(model, F.col("text")).alias("t")).collect()
    assert len(rows) == len(TEXTS) and all(r["t"]["score"] == 0 and r["t"]["spans"] == [] for r in rows)
    untrained = toxicity.fit(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.Tagger(untrained).spans("grobnik") == []


def test_patterns():
    text = "Mail a.b@c.example.org, host 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, phone +49 (30) 1234-5678."
    found = {(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)}
    assert found == {
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-5678"),
    }
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices("ab1@@..-_% \n", k=14))
        want = [(m.start(), m.end()) for m in plain.finditer(text)]
        assert [(a, b) for k, a, b in personal_data.pattern_spans(text) if k == "email"] == want
    assert personal_data.pattern_spans("a" * 300_000 + "@") == []


@pytest.mark.parametrize(
    "kind, plain, symbols, valid",
    [
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "0125..", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", "0123456789012345678901234 -x", lambda m: 13 <= _count(m) <= 19 and _luhn(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+00112233445566778899 ().-x", lambda m: 9 <= _count(m) <= 15),
    ],
)
def test_number_patterns_equal_plain_search(kind, plain, symbols, valid):
    draw, found = random.Random(6), 0
    for _ in range(4000):
        text = "".join(draw.choices(symbols, k=40))
        want = [(m.start(), m.end()) for m in re.finditer(plain, text) if valid(m[0])]
        assert [(a, b) for k, a, b in personal_data.pattern_spans(text) if k == kind] == want
        found += len(want)
    assert found > 50


def _count(text: str) -> int:
    return sum(c.isdigit() for c in text)


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_very_long_numbers():
    text = "1.2.3." + "0" * 5000 + "7 and 1.2.3." + "9" * 5000
    assert personal_data.pattern_spans(text) == [("ip", 0, 5007)]
    assert personal_data.pattern_spans("9" * 100_000 + " +1" + " " * 50_000 + "2") == []


def test_crf_marginals_equal_enumeration():
    random_numbers = np.random.default_rng(1)
    emit, moves = random_numbers.normal(size=(1, 4, 3)), random_numbers.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for tags in itertools.product(range(3), repeat=4):
        chance = math.exp(sum(emit[0, t, k] for t, k in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        want[range(4), tags] += chance
    assert np.allclose(marginals(emit, moves)[0][0], want / want.sum(1, keepdims=True))


def test_network_learns_marked_digits():
    """Tag digits only after an ``a`` some steps before, which needs memory."""
    draw = np.random.default_rng(2)
    x = draw.integers(0, 4, (400, 12))
    y = ((x == 1) & (np.cumsum(x == 2, axis=1) > 0)).astype(int)
    model = CharacterTagger(4, 2, hidden=8).fit(x[:300], y[:300], steps=300)
    tags = marginals(model.emissions(x[300:]), model.moves)[0].argmax(2)
    assert (tags == y[300:]).mean() > 0.97


def _private_texts(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    make = [
        lambda: f"{draw.choice(NEUTRAL)}.{number(2)}@mail{number(1)}.example.com",
        lambda: f"10.{draw.randrange(256)}.{draw.randrange(256)}.{draw.randrange(256)}",
        lambda: f"+1 ({number(3)}) 555-{number(4)}",
    ]
    return [" ".join([*draw.choices(NEUTRAL, k=15), draw.choice(make)(), *draw.choices(NEUTRAL, k=15)]) for _ in range(n)]


def test_learned_spans_and_redaction(spark, odd_docs):
    # Order numbers, dates and prices, made up as well, are no personal data.
    plain = [" ".join([*random.Random(n).choices(NEUTRAL, k=14), f"{n * 7919} on 2024-0{n % 9 + 1}-17 for {n}.50", *NEUTRAL]) for n in range(200)]
    model = personal_data.train(_private_texts(600, 1) + plain)
    texts = _private_texts(100, 2)
    rewritten = [personal_data.unmatched(t, personal_data.pattern_spans(t), random.Random(n)) for n, t in enumerate(texts)]
    hidden = [(t, spans) for t, spans in rewritten if spans != personal_data.pattern_spans(t)]
    _, added = personal_data.find_spans(model, [t for t, _ in hidden])
    assert len(hidden) > 40 and sum(set(s) <= set(a) for a, (_, s) in zip(added, hidden)) >= 0.9 * len(hidden)
    assert sum(map(len, personal_data.learned_spans(model, plain[:100]))) <= 2
    whole = "kana lopo misi ruvu tena jürgen.müller.22@mail3.exämple.org kana lopo misi ruvu tena"
    base, more = personal_data.find_spans(model, [whole])
    assert personal_data.redact(whole, base[0] + more[0]) == "kana lopo misi ruvu tena <email> kana lopo misi ruvu tena"
    right = sum(set(a) == set(personal_data.pattern_spans(t)) for a, t in zip(personal_data.learned_spans(model, texts), texts))
    assert right >= 90
    rows = odd_docs.select("doc_id", "text", personal_data.scan(model, F.col("text")).alias("f")).collect()
    assert len(rows) == len(TEXTS)
    assert all(r["f"]["redacted"] == r["text"] for r in rows if r["doc_id"] not in (10, 11))
    spans = [("email", 3, 8), ("phone", 6, 12)]
    assert personal_data.redact("to a@b.c and me", spans) == "to <email> me"
    assert personal_data.train(["no such data"]) is None
