"""Personal data in texts: exact patterns, plus a learned character tagger.

Patterns with their checks (octets, check digits, digit counts) give the base
spans. A bidirectional LSTM with CRF transitions adds what the patterns can't
match: phone numbers without their country prefix and addresses with letters
outside ASCII. It learns from the same spans rewritten that way, in their own
surroundings, and from the other numbers of the texts. Every kind of personal
data here holds a digit or an ``@``, so only the surroundings of those are
tagged, wherever they are in a text. They are cut into overlapping windows; the windows' emissions are
averaged and each stretch is decoded as one sequence.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm.tagger_network import CharacterTagger, marginals
from railtrace.llm.texts import read_table

KINDS = ["email", "ip", "card", "phone"]

#: (kind, start, end), offsets in characters, end exclusive.
Span = tuple[str, int, int]

_HINT = re.compile(r"[0-9@]")
_HINTS = re.compile(r"[0-9@]+")
_WORD_END = re.compile(r"\S+\Z")
_WORD_START = re.compile(r"\S*")
_ACCENTS = dict(zip("aeioucnAEOU", "äéíöüçñÄÉÖÜ"))
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*$")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """The check that a span of this kind must pass."""
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+@[^\s@.]+(\.[^\s@.]+)+", text))
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])", p) for p in parts)
    digits = _digits(text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their ``@`` so that long words cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]) and text[start - 1] != "\n":
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """The base spans, by kind and then start. Matches that fail their check are dropped."""
    if not _HINT.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


#: Characters that the tagger tells apart; letters, digits and the rest are one symbol each.
_MARKS = " .@-+()_%/:=,\n"
_SYMBOLS = len(_MARKS) + 5
_TABLE = np.full(128, 4, np.int64)
_TABLE[[ord(c) for c in "0123456789"]] = 1
_TABLE[ord("a") : ord("z") + 1] = 2
_TABLE[ord("A") : ord("Z") + 1] = 3
_TABLE[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS)) + 5
WINDOW = 64


def symbols(text: str) -> np.ndarray:
    """Symbol numbers by character; letters outside ASCII count as small letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], 2)


def stretches(text: str, margin: int = 24, longest_word: int = 100) -> list[tuple[int, int]]:
    """Merged surroundings of every digit and ``@``, widened to white space up to ``longest_word`` characters away."""
    out: list[list[int]] = []
    for hit in _HINTS.finditer(text):
        before = _WORD_END.search(text, max(0, hit.start() - longest_word), hit.start())
        after = _WORD_START.match(text, hit.end(), hit.end() + longest_word)
        start = max(0, (before.start() if before else hit.start()) - margin)
        end = min(len(text), after.end() + margin)
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _regrouped(digits: str, draw: random.Random) -> str:
    """Digits in groups of two to five, as in ``030 1234 5678``."""
    parts, mark = [], draw.choice("  -")
    while digits:
        size = draw.randint(2, 5)
        size = len(digits) if len(digits) - size < 2 else size
        parts.append(digits[:size])
        digits = digits[size:]
    return mark.join(parts)


def unmatched(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The text with its phone numbers and addresses rewritten so that the patterns miss them, and the moved spans."""
    out, found, last = [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < last:
            continue
        span = text[start:end]
        if kind == "phone":
            national = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", span)
            span = national if draw.random() < 0.3 else _regrouped("0" + _digits(national), draw)
        elif kind == "email":
            if draw.random() < 0.5:
                span = re.sub(r"[.+_-]?[0-9]+(?=[@.])", "", span)
            letters = [n for n, c in enumerate(span) if c in _ACCENTS]
            for n in draw.sample(letters, min(len(letters), draw.randint(1, 3))):
                span = span[:n] + _ACCENTS[span[n]] + span[n + 1 :]
        out += [text[last:start], span]
        at = sum(map(len, out))
        found.append((kind, at - len(span), at))
        last = end
    return "".join(out) + text[last:], found


def train(texts: list[str], most_windows: int = 6000, steps: int = 500) -> CharacterTagger | None:
    """Learn from the base spans in ``texts``, as they are and rewritten; None if they hold no span.

    At most ``most_windows`` windows are used, drawn at random from all texts;
    half of the places are kept for windows with a span.
    """
    draw = random.Random(7)
    windows: dict[bool, list] = {True: [], False: []}
    for text in texts:
        spans = pattern_spans(text)
        versions = [(text, spans)] + [unmatched(text, spans, draw) for _ in range(2 * bool(spans))]
        for version, labelled in versions:
            tags = np.zeros(len(version), int)
            for kind, start, end in labelled:
                tags[start:end] = KINDS.index(kind) + 1
            numbers = symbols(version)
            for start, end in stretches(version):
                at = max(0, min((start + end - WINDOW) // 2 + draw.randint(-12, 12), len(version) - WINDOW))
                if len(version) >= WINDOW:
                    part = tags[at : at + WINDOW]
                    windows[bool(part.any())].append((numbers[at : at + WINDOW], part))
    if not windows[True]:
        return None
    chosen = [w for found in windows.values() for w in draw.sample(found, min(len(found), most_windows // 2))]
    x, y = map(np.array, zip(*chosen))
    return CharacterTagger(_SYMBOLS, len(KINDS) + 1).fit(x, y, steps)


def _emissions(model: CharacterTagger, parts: list[np.ndarray]) -> list[np.ndarray]:
    """Emissions of whole stretches: the mean over half-overlapping windows, weighted towards their middles."""
    cuts = [(k, at) for k, p in enumerate(parts) for at in range(0, max(1, len(p) - WINDOW // 2), WINDOW // 2)]
    windows = np.zeros((len(cuts), WINDOW), int)
    for row, (k, at) in zip(windows, cuts):
        piece = parts[k][at : at + WINDOW]
        row[: len(piece)] = piece
    weight = 1.0 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])[:, None]
    sums = [np.zeros((len(p), len(KINDS) + 1)) for p in parts]
    weights = [np.zeros((len(p), 1)) for p in parts]
    for first in range(0, len(cuts), 2048):
        emitted = model.emissions(windows[first : first + 2048])
        for (k, at), values in zip(cuts[first : first + 2048], emitted):
            size = min(WINDOW, len(parts[k]) - at)
            sums[k][at : at + size] += (values * weight)[:size]
            weights[k][at : at + size] += weight[:size]
    return [s / w for s, w in zip(sums, weights)]


def learned_spans(model: CharacterTagger, texts: list[str], sure: float = 0.9) -> list[list[Span]]:
    """Spans tagged with a mean probability of at least ``sure`` that pass their kind's check."""
    places = [(n, a, b) for n, text in enumerate(texts) for a, b in stretches(text)]
    places.sort(key=lambda p: p[2] - p[1])
    out: list[list[Span]] = [[] for _ in texts]
    first = 0
    while first < len(places):
        group = places[first : first + 512]
        while len(group) > 1 and len(group) * (group[-1][2] - group[-1][1]) > 200_000:
            group = group[: len(group) // 2]
        first += len(group)
        emitted = _emissions(model, [symbols(texts[n][a:b]) for n, a, b in group])
        padded = np.zeros((len(group), max(map(len, emitted)), len(KINDS) + 1))
        padded[:, :, 0] = 20.0  # nothing beyond a stretch's end
        for row, values in zip(padded, emitted):
            row[: len(values)] = values
        tags, _ = marginals(padded, model.moves)
        best = tags.argmax(2)
        for (n, a, b), row, chances in zip(group, best, tags):
            edges = np.flatnonzero(np.diff(row[: b - a], prepend=0, append=0))
            for start, end in zip(edges, edges[1:]):
                kind = int(row[start])
                if kind and chances[start:end, kind].mean() >= sure:
                    if KINDS[kind - 1] == "email":  # an address is a whole word, however little of it was sure
                        before = _WORD_END.search(texts[n], max(a, a + start - 100), a + start)
                        start = before.start() - a if before else start
                        end = _WORD_START.match(texts[n], a + end, min(b, a + end + 100)).end() - a
                    text = texts[n][a + start : a + end]
                    around = " ,:;.\"'<>" + "(" * (")" not in text)
                    left = len(text) - len(text.lstrip(around))
                    right = len(text.rstrip(around + "("))
                    if is_valid(KINDS[kind - 1], text[left:right]):
                        out[n].append((KINDS[kind - 1], int(a + start + left), int(a + start + right)))
    return out


def _beyond(span: Span, inner: Span) -> bool:
    """Whether ``span`` holds all of ``inner`` and more, as an address of which a pattern matched the end."""
    return span[0] == inner[0] and span[1] <= inner[1] and inner[2] <= span[2] and span != inner


def find_spans(model: CharacterTagger | None, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Base spans, and learned spans that lie beside them or reach further than one of them."""
    base = [pattern_spans(text) for text in texts]
    if model is None:
        return base, [[] for _ in texts]
    hinted = [n for n, text in enumerate(texts) if _HINT.search(text)]
    added: list[list[Span]] = [[] for _ in texts]
    for n, spans in zip(hinted, learned_spans(model, [texts[n] for n in hinted])):
        added[n] = [s for s in spans if all(s[2] <= b[1] or b[2] <= s[1] or _beyond(s, b) for b in base[n])]
    return base, added


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``<email>``; of overlapping spans the first counts."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join(out) + text[last:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def scan(model: CharacterTagger | None, text: Column) -> Column:
    """A struct: base span counts by kind, ``base`` and ``spans`` as ``kind:start:end`` lists, ``redacted``.

    Null texts count as empty and stay null when redacted.
    """

    @F.pandas_udf(", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string, redacted string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t or "" for t in part]
            base, added = find_spans(model, texts)
            frame = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in KINDS}
            frame["base"] = [_listed(spans) for spans in base]
            frame["spans"] = [_listed(b + a) for b, a in zip(base, added)]
            frame["redacted"] = [
                redact(t, b + a) if t is not None else None for t, b, a in zip(part, base, added)
            ]
            yield pd.DataFrame(frame)

    return run(text)


def fit(docs: DataFrame, most_docs: int = 2000, longest: int = 20_000) -> CharacterTagger | None:
    """Train on at most ``most_docs`` documents of up to ``longest`` characters that hold a digit or ``@``.

    A hash of the id chooses them. :func:`train` draws a bounded number of
    windows from all of them.
    """
    hinted = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest))
    ids = hinted.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").collect()
    return train([row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: base counts, a digest of the base spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", scan(fit(docs), F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[f"found.n_{kind}" for kind in KINDS],
        F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"),
        "found.spans",
    )
