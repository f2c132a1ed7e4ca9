"""Token ids of whole texts by a tokenizer file of the `tokenizers` library.

Most words of a corpus repeat, so each Python worker encodes a word once and
remembers its ids. That is exact only where the tokenizer never joins text
across white space. `TextEncoder` checks this on the loaded tokenizer, and
encodes texts in one piece if it doesn't hold.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# Words remembered by a worker before it starts anew; about 50 MB, as longer words than these are encoded each time.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 200
# Bytes of one text that are taken at a time.
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# A run of Latin letters and what follows it, if that starts with a mark other than an apostrophe.
_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~].*)", re.DOTALL)


def blocks(text: bytes, size: int = BLOCK_BYTES):
    """Cut a long UTF-8 text at white space into blocks of about `size` bytes."""
    start = 0
    while len(text) - start > size:
        cut = _SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit bytes, encoded on first use."""

    def __init__(self, tokenizer, marks_apart: bool):
        super().__init__()
        self._tokenizer, self._marks_apart = tokenizer, marks_apart

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if self._marks_apart and (cut := _LETTERS_THEN_MARKS.fullmatch(text)):
            ids = self[cut[1].lower().encode()] + self[cut[2].encode()]
        elif self._marks_apart and text.isascii() and text.isalpha():
            ids = np.array([t.id for t in self._tokenizer.model.tokenize(text.lower())], "<u4").tobytes()
        else:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 texts as the library does, without begin or end tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        plain = all(not (t.lstrip or t.rstrip or re.search(r"\s", t.content)) for t in added)
        self.by_word = plain and self._agree(["one two", "a\n\nb", " a ", "é .\t7 ,x", "ab  'll"], lambda s: s.split())
        # Lower-cases, and ends a token between letters and the marks after them.
        marks_apart = self.by_word and not any(re.search(r"[A-Za-z]", t.content[0]) for t in added) and self._agree(
            ["Ab,", "WORD***", "the.'s", "Él|", "x_y", "it-is", "a<b>"],
            lambda s: [(m := _LETTERS_THEN_MARKS.fullmatch(s))[1].lower(), m[2]]) and all(
            [t.id for t in self.tokenizer.model.tokenize(w)] == self._ids(w) for w in ("the", "qzxv", "internationally"))
        self.words = _Words(self.tokenizer, marks_apart)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _agree(self, samples: list[str], cut) -> bool:
        return all(self._ids(s) == [i for part in cut(s) for i in self._ids(part)] for s in samples)

    def encode(self, text: bytes | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit bytes; none for null."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self._ids(text.decode("utf-8", "replace")), "<u4").tobytes()
        known = self.words.__getitem__
        return b"".join(b"".join(map(known, block.split())) for block in blocks(text))

    def count(self, text: bytes | None) -> int:
        """Number of tokens of the whole text; long texts are counted block by block."""
        if not text:
            return 0
        if not self.by_word:
            return len(self._ids(text.decode("utf-8", "replace")))
        known = self.words.__getitem__
        return sum(sum(map(len, map(known, block.split()))) for block in blocks(text)) // 4


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    return TextEncoder(path)
