"""Line-first quality cleaning.

Every line is judged on its own by rules on punctuation, navigation and
boilerplate. Lines that fail are removed, and a document is rejected when it
loses too much of its text that way. Two plain limits come first: a document
needs a few words, and must not mostly repeat itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_NOT_CHARACTERS = _SPACE + bytes(range(0x80, 0xC0))  # white space, and UTF-8 bytes that continue a character

# Separators of menus, breadcrumbs and link lists.
_SEPARATORS = re.compile("[|»·•›]|>(?= )".encode())
# Phrases of notices and page furniture, in lower case.
_BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (use|service)|privacy policy|use cookies|accept cookies|enable javascript"
    rb"|javascript is disabled|skip to (main )?content|sign up for our|subscribe to our|click here to|licensed under"
    rb"|released under the .{0,80}?licen[sc]e|lorem ipsum")


@dataclass(frozen=True)
class Rules:
    """Limits of the line and document rules."""

    min_words: int = 10
    max_repeat_percent: int = 20  # words in windows that occur twice or more
    window: int = 5
    max_symbol_share: float = 0.10  # of a line's characters
    max_separators_per_word: float = 0.25
    max_marks_per_word: float = 0.5  # exclamation and question marks
    max_phrases_per_word: float = 0.01  # of boilerplate; a long text may mention one in passing
    max_lost_share: float = 0.40  # of a document's words, on removed lines


def line_fault(line: bytes, n_words: int, rules: Rules) -> str | None:
    """The first rule that a line with words breaks, or None for a good line."""
    size = len(line)
    if n_words >= 3 and len(_SEPARATORS.findall(line)) > rules.max_separators_per_word * n_words:
        return "navigation"
    if size - len(line.translate(None, SYMBOLS)) > rules.max_symbol_share * size:
        return "symbols"
    if line.count(b"!") + line.count(b"?") > max(3, rules.max_marks_per_word * n_words):
        return "punctuation"
    if sum(1 for _ in _BOILERPLATE.finditer(line.lower())) > rules.max_phrases_per_word * n_words:
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside windows of `window` words that occur twice or more in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = ids[:n].copy()
    for i in range(1, window):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i:n + i]
    order = np.argsort(mixed, kind="stable")
    same = np.diff(mixed[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def judge(text: bytes | None, rules: Rules) -> tuple:
    """Counts, verdict and cleaned text of one document."""
    text = text or b""
    words = text.split()
    seen, good, n_dup, n_lost, n_removed = set(), [], 0, 0, 0
    for line in text.split(b"\n"):
        n = len(line.split())
        if n:
            n_dup += line in seen
            seen.add(line)
            if line_fault(line, n, rules):
                n_lost += n
                n_removed += 1
                continue
        good.append(line)
    repeat = repeated_words(words, rules.window)
    failed = len(words) < rules.min_words or 100 * repeat > rules.max_repeat_percent * len(words)
    kept = not failed and n_lost <= rules.max_lost_share * len(words)
    return (len(words), len(text.translate(None, _NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)),
            n_dup, repeat, failed, kept, n_removed, b"\n".join(good))


_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_RESULT = f"{_COUNTS}, base_failed boolean, kept boolean, n_removed_lines bigint"


def with_quality(docs: DataFrame, rules: Rules | None = None, column: str = "quality", clean_text: bool = True) -> DataFrame:
    """Add a struct column of counts and the verdict for every document.

    Fields: n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words, base_failed, kept,
    n_removed_lines and, if asked for, clean_text: the text without the lines
    that failed. A null or empty text has no words and fails.
    """
    rules = rules or Rules()
    types = _RESULT + (", clean_text string" if clean_text else "")
    names = [x.split()[0] for x in types.split(", ")]

    @F.arrow_udf(types)
    def quality(batch: pa.Array) -> pa.Array:
        rows = [judge(t, rules) for t in batch.cast(pa.large_binary()).to_pylist()]
        columns = list(zip(*rows, strict=True)) or [()] * 9
        arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:7]]
        arrays.append(pa.array(columns[7], pa.int64()))
        if clean_text:
            arrays.append(pa.array(columns[8], pa.binary()).cast(pa.string()))
        return pa.StructArray.from_arrays(arrays, names)

    return docs.withColumn(column, quality("text"))
