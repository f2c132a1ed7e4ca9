"""Word hashes do not depend on where a text is cut into blocks."""

from __future__ import annotations

import random

import pytest

from tezgah.llm import jaccard_join


@pytest.mark.parametrize("block", [8, 16, 1 << 14])
def test_equal_words_and_only_they_share_a_hash(monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    draw, seen = random.Random(1), {}
    for _ in range(2000):
        text = "".join(draw.choice("abAB \n\té") for _ in range(draw.randrange(60))).encode()
        words, hashes = text.lower().split(), jaccard_join.word_hashes(text)
        assert len(words) == len(hashes)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)


def test_texts_without_words_and_words_longer_than_a_block():
    assert not len(jaccard_join.word_hashes(b"")) and not len(jaccard_join.word_hashes(b" \n\t "))
    long = b"x" * (jaccard_join.BLOCK + 5)
    first, middle, last = jaccard_join.word_hashes(long + b" y " + long.upper())
    assert first == last != middle
