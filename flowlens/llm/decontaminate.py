"""Benchmark passages in training texts, found through spaced seeds.

A seed is a window of words of which a fixed mask ignores some, so it still matches
when an ignored word was replaced.  The masks here find every shared passage of 13
words or more of which up to a fifth was replaced.  Seeds of the benchmark fill a bitmap of fixed
size that every scanning task holds; only training windows that pass it are joined
with the benchmark's seeds.  Around each hit the two texts are then laid side by
side, and the overlap counts if it is long enough and mostly equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import keyed_by, stored

MASKS = ("10110111", "1101100101", "1010010111", "111010001")
SPAN = max(map(len, MASKS))
#: Items of fewer words than an overlap needs count if a text holds them whole, down to this many words.
#: Shorter ones, such as a name or a number, stand in many texts that have nothing to do with them.
SHORTEST = 5
#: One odd multiplier per position of a window.
FACTORS = np.array([xxhash.xxh64_intdigest(b"%d" % i) | 1 for i in range(64)], dtype=np.uint64)
BITMAP_BITS = 26
#: Words kept on either side of a hit, for laying the texts side by side.
AROUND = 64


class WordHashes(dict):
    """Hashes of words without case and punctuation around them; 0 for punctuation alone."""

    def __missing__(self, word: str) -> int:
        start, end = 0, len(word)
        while start < end and not word[start].isalnum():
            start += 1
        while start < end and not word[end - 1].isalnum():
            end -= 1
        bare = word[start:end].casefold()
        found = (xxhash.xxh64_intdigest(bare.encode()) or 1) if bare else 0
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = found
        return found


def word_hashes(text: str, known: WordHashes) -> np.ndarray:
    words = text.split()
    found = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return found[found != 0]


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> list[np.ndarray]:
    """For each mask, the seeds of all windows."""
    found = []
    for mask in masks:
        n = max(0, len(words) - len(mask) + 1)
        total = np.full(n, int(mask, 2), dtype=np.uint64)
        for at in (k for k, c in enumerate(mask) if c == "1"):
            total += words[at : at + n] * FACTORS[at]
        # Low bits of a sum of products mix badly; the high ones are folded in.
        found.append((total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15))
    return found


def _bits(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places in the bitmap that stand for a seed."""
    mask = np.uint64((1 << BITMAP_BITS) - 1)
    return seed >> np.uint64(64 - BITMAP_BITS), (seed >> np.uint64(64 - 2 * BITMAP_BITS)) & mask


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind.to_pandas_dtype())))


def whole(n: int) -> str:
    """The mask that ignores none of ``n`` words."""
    return "1" * n


def _benchmark_seeds(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        words = [word_hashes(t or "", known) for t in batch.column(1).to_pylist()]
        found = [seeds(w, MASKS if len(w) >= min_words else [whole(len(w))] if len(w) >= SHORTEST else []) for w in words]
        none = np.zeros(0, np.uint64)
        columns = [
            _lists([w.view(np.int64) for w in words], pa.int64()),
            _lists([np.concatenate([none, *s]).view(np.int64) for s in found], pa.int64()),
            _lists([np.concatenate([none, *(np.arange(len(x)) for x in s)]) for s in found], pa.int32()),
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["item", "item_words", "seed", "at"])


def _bitmap(tests: DataFrame) -> np.ndarray:
    """The bitmap of all seeds: 8 MB, whatever the size of the benchmark."""
    seed = tests.select(F.explode("seed").alias("s"))
    mask = (1 << BITMAP_BITS) - 1
    places = seed.select(
        F.explode(
            F.array(
                F.expr(f"shiftrightunsigned(s, {64 - BITMAP_BITS})"),
                F.expr(f"shiftrightunsigned(s, {64 - 2 * BITMAP_BITS}) & {mask}L"),
            )
        ).alias("p")
    )
    blocks = places.groupBy(F.expr("p div 32768").alias("block")).agg(F.bitmap_construct_agg(F.expr("p % 32768")).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, dtype=np.uint8)
    for block, bits in blocks.collect():
        bitmap[block * 4096 : block * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 13,
    min_equal: float = 0.8,
) -> DataFrame:
    """The longest overlap of every document with every benchmark item it shares a passage with.

    An overlap has at least ``min_words`` words in the same places, of which at least
    ``min_equal`` are equal without case and surrounding punctuation.  Returns
    ``id_col``, item_id, n_words and n_equal, and no rows for clean documents.  An item
    of fewer words, down to ``SHORTEST``, must be there whole and unchanged.  Null texts and
    documents without an id overlap with nothing.
    """
    if min_words > len(FACTORS):
        raise ValueError(f"min_words must be at most {len(FACTORS)}")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    columns = "item long, item_words array<long>, seed array<long>, at array<int>"
    tests = stored(items.where("item_id is not null").mapInArrow(partial(_benchmark_seeds, min_words=min_words), columns), "benchmark-seeds")
    size = F.size("item_words")
    short = tests.where((size >= SHORTEST) & (size < min_words)).select(size).distinct().collect()
    masks = [*MASKS, *(whole(n) for n, in short)]
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(tests))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = WordHashes(), bitmap.value
        for batch in batches:
            ids, starts, texts, hashes, places = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py() or "", known)
                hits, where = [], []
                for seed in seeds(words, masks):
                    a, b = _bits(seed)
                    passed = np.flatnonzero((bits[a >> np.uint64(3)] >> (a & np.uint64(7)).astype(np.uint8)) & 1)
                    b = b[passed]
                    passed = passed[((bits[b >> np.uint64(3)] >> (b & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)]
                    hits.append(seed[passed])
                    where.append(passed)
                where = np.concatenate(where)
                if not len(where):
                    continue
                order = np.argsort(where, kind="stable")
                where, hits = where[order], np.concatenate(hits)[order]
                # Hits close to each other share one stretch of words.
                for run in np.split(np.arange(len(where)), np.flatnonzero(np.diff(where) > AROUND) + 1):
                    first = max(0, int(where[run[0]]) - AROUND)
                    ids.append(doc)
                    starts.append(first)
                    texts.append(words[first : int(where[run[-1]]) + SPAN + AROUND].view(np.int64))
                    hashes.append(hits[run].view(np.int64))
                    places.append(where[run] - first)
            lists = [_lists(texts, pa.int64()), _lists(hashes, pa.int64()), _lists(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), *lists],
                names=["id", "start", "words", "seed", "place"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = "id long, start long, words array<long>, seed array<long>, place array<int>"
    stretches = stored(rows.mapInArrow(scan, found), "seed-hits")

    hits = stretches.select("id", "start", F.explode(F.arrays_zip("seed", "place")).alias("h")).select("id", "start", "h.*")
    known = tests.select("item", F.explode(F.arrays_zip("seed", "at")).alias("t")).select("item", "t.*")
    # One row per pair of stretch and item and per shift between them.
    pairs = hits.join(known, "seed").select("id", "start", "item", (F.col("place") - F.col("at")).alias("shift")).distinct()
    sides = pairs.join(stretches.select("id", "start", "words"), ["id", "start"]).join(tests.select("item", "item_words"), "item")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, item, shift, words, other in zip(*batch.columns):
                best = longest_overlap(words.values.to_numpy(), other.values.to_numpy(), shift.as_py(), min_equal)
                if best[0] >= min_words or best[1] == len(other.values):
                    out.append((doc.as_py(), item.as_py(), *best))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["id", "item_id", "n_words", "n_equal"]
            )

    overlaps = sides.select("id", "item", "shift", "words", "item_words").mapInArrow(
        compare, "id long, item_id long, n_words long, n_equal long"
    )
    best = overlaps.groupBy("id", "item_id").agg(F.max(F.struct("n_words", "n_equal")).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", "best.*")


def longest_overlap(a: np.ndarray, b: np.ndarray, shift: int, min_equal: float) -> tuple[int, int]:
    """Words and equal words of the longest stretch where a[i + shift] and b[i] are mostly equal.

    The stretch begins and ends with an equal word, and at least ``min_equal`` of it is equal.
    """
    first, last = max(0, -shift), min(len(b), len(a) - shift)
    equal = a[first + shift : last + shift] == b[first:last]
    # In sums of (equal - min_equal), a stretch is equal enough if it doesn't fall.
    level = np.concatenate(([0.0], np.cumsum(equal - min_equal)))
    ends = np.flatnonzero(equal)
    best = (0, 0)
    for start in ends:
        fit = ends[(ends >= start) & (level[ends + 1] >= level[start] - 1e-9)]
        if len(fit) and fit[-1] + 1 - start > best[0]:
            best = (int(fit[-1] + 1 - start), int(equal[start : fit[-1] + 1].sum()))
        if len(equal) - start <= best[0]:
            break
    return best


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that overlap with a benchmark item; columns stay as they are."""
    found = benchmark_overlaps(docs, benchmark, id_col, **options).select(id_col).distinct()
    found, (found_id,) = keyed_by(docs, found, id_col)
    return docs.join(found, F.col(id_col) == F.col(found_id), "left_anti")
