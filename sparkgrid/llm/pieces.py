"""Encode texts with a tokenizers file, each distinct word once per process.

Words come back often, invented and rare ones too, and the library spends most of its time
on splitting and merging them anew.  No supplied pre-tokenizer joins a word to the space
after it, so the ids of a text are those of its first word and of each later word with the
space before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import cache

import numpy as np

#: White space as the tokenizers' patterns see it: Python's own class has four more.
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"]
_LOOSE = [c + " " for c in _SPACES]
_LOOSE_ASCII = [x for x in _LOOSE if x.isascii()]
_RUNS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A Latin word and the point or comma after it; any normal form leaves these letters alone.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĴ-ňŊ-ž]+)([.,]?)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """What a tokenizer makes of a letter before it merges, learned when first met."""

    def __init__(self, prepare):
        super().__init__()
        self.prepare = prepare

    def __missing__(self, code: int) -> str:
        self[code] = found = self.prepare(chr(code))
        return found


class PieceEncoder(dict):
    """Ids of words (as bytes) that follow a space; at most ``most``, then it starts anew."""

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.most = most
        self.space = self._prepare(" a").removesuffix(self._prepare("a"))
        self.letters = _Letters(self._prepare)
        self.marks = {x: self.plain(x) for x in ("", ".", ",")}

    def _prepare(self, text: str) -> str:
        normal = self.tokenizer.normalizer
        text = normal.normalize_str(text) if normal else text
        return "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def plain(self, text: str) -> bytes:
        """Ids of a text by the tokenizer itself."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if m := _PLAIN.fullmatch(word):  # one merge run, without the library's other steps
            found = self.tokenizer.model.tokenize(self.space + m[1].translate(self.letters))
            ids = array("I", [x.id for x in found]).tobytes() + self.marks[m[2]]
        else:
            ids = self.plain(" " + word)
        self[word] = ids
        return ids

    def encode_bytes(self, text: str) -> bytes:
        if any(x in text for x in (_LOOSE_ASCII if text.isascii() else _LOOSE)):
            runs = _RUNS.findall(text)  # a run of white space stays whole
            return b"".join([self[x[1:]] if x[0] == " " and x[1:2] > " " else self.plain(x) for x in runs])
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        if len(self) > self.most:
            self.clear()
        return [np.frombuffer(self.encode_bytes(t), "<u4") for t in texts]


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each file and process."""
    return PieceEncoder(path)
