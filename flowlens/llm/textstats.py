"""Counts and shape statistics of a text, as inputs of the quality models."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import ASCII_SPACE, drawn

WINDOW = 5

#: What ``shape`` returns, in order.
SHAPE = (
    "log_words", "mean_word_chars", "symbols_per_word", "duplicate_lines", "repeated_words",
    "upper_case", "distinct_words", "exclamations_per_word", "digits", "words_per_line", "stops_per_word",
)

_space, _symbols = ASCII_SPACE.encode(), b"#*$%&|<>"
_upper, _digits = string.ascii_uppercase.encode(), string.digits.encode()


def _without(raw: bytes, chars: bytes) -> int:
    """How many bytes of ``raw`` are in ``chars``."""
    return len(raw) - len(raw.translate(None, chars))


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same number for equal pairs (a[i], b[i]) and only for them."""
    return np.unique(a * (b.max() + 1) + b, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of five words that occurs at least twice, its first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    first: dict[bytes, int] = {}
    codes = np.array([first.setdefault(w, len(first)) for w in words], dtype=np.int64)
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ codes[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    if len(np.unique(mixed)) == n:
        return 0  # equal windows would have equal numbers
    # Exact numbers for windows of 2, 4 and 5 words, each from the shorter ones.
    two = _numbered(codes[:-1], codes[1:])
    four = _numbered(two[:-2], two[2:])
    _, five, counts = np.unique(four[:-1] * len(first) + codes[4:], return_inverse=True, return_counts=True)
    repeats = (counts[five] > 1).astype(np.int64)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    covered[:n] += repeats
    covered[WINDOW:] -= repeats
    return int((np.cumsum(covered) > 0).sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line.strip(ASCII_SPACE):
            repeats += line in seen
            seen.add(line)
    return len(words), len(text) - _without(raw, _space), _without(raw, _symbols), repeats, repeated_words(words)


def shape(text: str, found: tuple[int, int, int, int, int]) -> list[float]:
    """The statistics named in ``SHAPE``, from a text and its ``counts``; zeros for a text without words."""
    words, chars, symbols, lines, repeated = found
    if not words:
        return [0.0] * len(SHAPE)
    raw = text.encode()
    total = text.count("\n") + 1
    return [
        float(np.log1p(words)), chars / words, symbols / words, lines / total, repeated / words,
        _without(raw, _upper) / chars, len(set(raw.split())) / words, raw.count(b"!") / words,
        _without(raw, _digits) / chars, words / total, raw.count(b".") / words,
    ]


def held_out(id_col: str = "doc_id"):
    """The fifth of all documents that no model learns from, by the checksum of the id's digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """(id, text, label) of about ``rows`` labelled documents that aren't held out, drawn by the hash of their ids."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    sample = drawn(known, id_col, rows).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "id")  # ``rows`` bounds what is broadcast
