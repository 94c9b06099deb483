"""Exact tokenizer ids of whole texts, encoding each distinct word once per worker.

Both vocabularies split texts before merging and never merge across the start
of a run of white space, so a text's ids are the ids of its words in order.
Known words are remembered. Most new ones are Latin letters and then perhaps
punctuation, which the tokenizers always split apart; the letters go straight to
the tokenizer's merge model. The whole tokenizer sees only what is left.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: A space followed by more white space: cutting before every space would split such a run.
_LONG_SPACE = re.compile(r" \s")
#: Before the first space of a run. Python's white space includes all that the tokenizers know.
_RUN_START = re.compile(r"(?<=\S)(?= )")
#: Letters that neither normalization nor case mapping joins or splits.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then marks that no tokenizer takes for a contraction or a special token.
_WORD = re.compile(rf"([{_LETTERS}]+)([-.,;:!?()*#$%&/]*)")


def tokenizer_spec(file_name: str, folder: str | None = None) -> str:
    """The tokenizer file's JSON; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as source:
        return source.read()


class _Remembered(dict):
    """Values of ``make`` by key; beyond ``most`` keys they are made anew each time."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.most:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts as the tokenizers library does, without special tokens around them.

    ``keeps_space`` tells whether the vocabulary encodes white space (byte-level)
    or drops it and the case of letters. At most ``most_known`` words are remembered.
    """

    def __init__(self, spec: str, keeps_space: bool, most_known: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.keeps_space = keeps_space
        self.pieces = _Remembered(self._piece, most_known)
        self.letters = _Remembered(self._merge, most_known)
        self.others = _Remembered(self._whole, 10_000)
        self.merges = self.tokenizer.model
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        latin = filter(_WORD.fullmatch, map(chr, range(256)))
        self.symbols = str.maketrans({c: in_bytes.pre_tokenize_str(c)[0][0] for c in latin})
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.splits_words = not any(map(_WORD.fullmatch, special))

    def _split(self, text: str) -> list:
        """Words; with kept spaces a plain string stands for a space and the word, a tuple for itself."""
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        if _LONG_SPACE.search(text):
            runs = _RUN_START.split(text)
            return [r[1:] if r[:1] == " " and not r[1:2].isspace() else (r,) for r in runs]
        pieces = text.split(" ")
        pieces[0] = (pieces[0],)
        return pieces

    def _whole(self, text: str) -> bytes:
        """Ids by the whole tokenizer."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, word: str) -> bytes:
        """Ids of letters that the tokenizer would not split."""
        return array("I", [token.id for token in self.merges.tokenize(word)]).tobytes()

    def _piece(self, piece) -> bytes:
        if isinstance(piece, tuple):
            return self._whole(piece[0])
        out, space = b"", "Ġ" if self.keeps_space else ""
        for line in piece.split("\n") if self.splits_words else [""]:
            found = _WORD.fullmatch(line)
            if not found:
                return self._whole(" " + piece if self.keeps_space else piece)
            letters, marks = found.groups()
            if out:
                out += self.others["\n"]
            out += self.letters[space + (letters if self.keeps_space else letters.lower()).translate(self.symbols)]
            if marks:
                out += self.others[marks]
            space = ""
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [b"".join(map(self.pieces.__getitem__, self._split(text))) for text in texts]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts that the library decodes from such ids, special tokens kept."""
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False)


@lru_cache(maxsize=2)
def text_encoder(spec: str, keeps_space: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer; its remembered words serve every task the worker runs."""
    return TextEncoder(spec, keeps_space)
