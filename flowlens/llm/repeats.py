"""Removal of every byte that repeats an earlier document's text, down to a set length.

A string of ``LENGTH`` bytes repeats if a document with a smaller id holds it.  To
compare all strings of all documents would multiply the corpus; two rounds avoid it:

1.  Neighbouring strings share their smallest gram hash, so a text falls into
    stretches of strings with one such key, about one stretch per 16 bytes.
    Stretches meet by key.  Where whole stretches are equal, all their strings are.
2.  A string held by two different stretches, as at the edge of a repeated passage,
    has at least ``CONTEXT`` bytes on one side of the gram that gave the key.  Only
    stretches that agree with another document's on such a side send single strings
    to be compared, and only those that reach that far on that side.

Stretches travel as packed arrays, a few rows per task and shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import shuffle_parts

LENGTH, GRAM = 50, 20
#: Grams in a string, and the bytes that a string has at least before or after any one of them.
GRAMS = LENGTH - GRAM + 1
CONTEXT = (LENGTH - GRAM) // 2
#: The sides of its gram on which a stretch agrees with another document's.
BEFORE, AFTER, BOTH = 1, 2, 3
#: Strings that one stretch may hold, which bounds stretches in monotonous texts.
STRETCH = 64
#: Bytes hashed at once; longer texts are taken in overlapping parts.
PART = 1 << 17
#: Stretches that a task packs at once.
PACKED = 250_000
RECORD = np.dtype(
    [("key", "<u4"), ("content", "<u8"), ("id", "<i8"), ("start", "<u4"), ("more", "u1"), ("before", "<u2"), ("after", "<u2")]
)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The bits dropped of a content's hash.  The 56 that stay, with the 32 of the key, tell strings apart.
SPARE = np.uint64(8)
#: The bits kept of a smallest hash.  Its high bits are mostly 0 and would crowd the first partitions.
KEY = np.uint64(0xFFFFFFFF)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of an odd base with their inverses modulo 2^64."""
    base = 0xC2B2AE3D27D4EB4F
    size = PART + LENGTH + 1
    powers, inverses = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    return np.random.default_rng(7).integers(1, 2**63, 256, np.uint64), np.cumprod(powers), np.cumprod(inverses)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of the substrings of up to ``PART`` + ``LENGTH`` bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        of_byte, powers, self.inverses = _tables()
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(of_byte[data] * powers[: len(data)], dtype=np.uint64)))

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def keys(self) -> np.ndarray:
        """For every string of ``LENGTH`` bytes, the smallest hash of its grams."""
        self.grams = self.at(slice(0, len(self.sums) - GRAM), slice(GRAM, None))
        least, width = self.grams, 1
        while width * 2 <= GRAMS:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        rest = GRAMS - width
        return np.minimum(least[: len(least) - rest], least[rest:])

    def gram_of(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where the first gram that gave its key begins, for stretches of ``keys``."""
        near = self.grams[np.minimum(starts[:, None] + np.arange(STRETCH + GRAMS - 1), len(self.grams) - 1)]
        return starts + (near == keys[starts][:, None]).argmax(axis=1)

    def contexts(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odd hashes of the key's gram with the bytes before and after it, for stretches of ``keys``.

        Both are 0 where a stretch holds that gram more than once, so that its place is not certain.
        """
        steps = np.arange(2 * GRAMS - 1)
        near = self.grams[np.minimum(starts[:, None] + steps, len(self.grams) - 1)]
        same = (near == keys[starts][:, None]) & (steps < (sizes + GRAMS - 1)[:, None])
        sure = (same.sum(axis=1) == 1) & (sizes <= GRAMS)
        gram = starts + same.argmax(axis=1)
        before = self.at(np.maximum(gram - CONTEXT, 0), gram + GRAM)
        after = self.at(gram, np.minimum(gram + GRAM + CONTEXT, len(self.sums) - 1))
        return tuple(np.where(sure, (x >> np.uint64(48)) | np.uint64(1), np.uint64(0)) for x in (before, after))


def _parts(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold every string of ``LENGTH`` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PART):
        yield at, data[at : at + PART + LENGTH - 1]


def stretches(doc_id: int, text: bytes) -> Iterator[np.ndarray]:
    """The stretches of a text as ``RECORD`` arrays; ``more`` counts the strings after the first."""
    for at, data in _parts(text):
        hashes = Hashes(data)
        keys = hashes.keys()
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff([*new, len(keys)])
        pieces = -(-sizes // STRETCH)
        if (pieces > 1).any():
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            new = np.repeat(new, pieces) + within * STRETCH
            sizes = np.diff([*new, len(keys)])
        found = np.empty(len(new), RECORD)
        found["key"], found["id"], found["start"], found["more"] = keys[new] & KEY, doc_id, new + at, sizes - 1
        found["content"] = (hashes.at(new, new + sizes - 1 + LENGTH) + (sizes.astype(np.uint64) << SPARE)) >> SPARE
        found["before"], found["after"] = hashes.contexts(keys, new, sizes)
        yield found


def strings(doc_id: int, text: bytes, starts: np.ndarray, more: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """The single strings of the given stretches as ``RECORD`` arrays, without those that reach to neither of its open sides."""
    for at, data in _parts(text):
        here = (starts >= at) & (starts < at + PART)
        size = more[here].astype(np.int64) + 1
        if not len(size):
            continue
        first, side = starts[here].astype(np.int64) - at, np.repeat(sides[here], size)
        where = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        hashes = Hashes(data)
        keys = hashes.keys()
        reach = np.repeat(hashes.gram_of(keys, first, size), size) - where
        where = where[(side == BOTH) | ((side == BEFORE) & (reach >= CONTEXT)) | ((side == AFTER) & (reach <= CONTEXT))]
        found = np.zeros(len(where), RECORD)
        found["key"], found["id"], found["start"] = keys[where] & KEY, doc_id, where + at
        found["content"] = hashes.at(where, where + LENGTH) >> SPARE
        yield found


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first, so that the shuffle compresses their equal high bytes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _packed(records: Iterator[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Records as one row of columns per shuffle partition, whenever enough have gathered."""

    def rows() -> pa.RecordBatch:
        table = np.concatenate(held)
        part = (table["key"].astype(np.uint64) * np.uint64(parts)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        table, cuts = table[order], np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(cuts))
        columns = [
            pa.array([_planes(table[name][cuts[p] : cuts[p + 1]]) for p in full], pa.binary())
            for name in RECORD.names
        ]
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *columns], names=["part", *RECORD.names])

    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= PACKED:
            yield rows()
            held, size = [], 0
    if size:
        yield rows()


def _differing(group: np.ndarray, content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which records share their group with unequal content and with another document."""
    if not len(group):
        return np.zeros(0, bool)
    order = np.argsort(group, kind="stable")
    new = np.concatenate(([True], np.diff(group[order]) != 0))
    groups, mixed = np.flatnonzero(new), True
    for values in (content[order], ids[order]):
        mixed = mixed & (np.minimum.reduceat(values, groups) != np.maximum.reduceat(values, groups))
    found = np.empty(len(group), bool)
    found[order] = mixed[np.cumsum(new) - 1]
    return found


def _meet(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Of all records of a partition: those an earlier document has too.

    Of ``whole`` stretches also those that may share a string with a different one, as open.
    """
    columns: dict[str, list[np.ndarray]] = {name: [] for name in RECORD.names}
    for batch in batches:
        for name, column in zip(RECORD.names, batch.columns[1:]):
            columns[name] += [_from_planes(x.as_py(), RECORD[name]) for x in column]
    if not columns["key"]:
        return
    key, content, ids, start, more, before, after = (np.concatenate(columns.pop(name)) for name in RECORD.names)
    order = np.lexsort((ids, content, key))
    key, content, ids = key[order], content[order], ids[order]
    new_content = np.concatenate(([True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])))
    repeated = ids > ids[np.flatnonzero(new_content)][np.cumsum(new_content) - 1]
    # The first holder of a content stands for all that repeat it.
    left = np.flatnonzero(~repeated & whole)
    left = left[_differing(key[left], content[left], ids[left])]
    open_ = np.zeros(len(key), np.int8)
    open_[left] = BOTH * np.isin(key[left], key[left][before[order[left]] == 0])
    for side, context in ((BEFORE, before), (AFTER, after)):
        group = (key[left].astype(np.uint64) << np.uint64(16)) | context[order[left]]
        open_[left] |= side * _differing(group, content[left], ids[left]).astype(np.int8)
    told = np.flatnonzero(repeated | (open_ > 0))
    for at in range(0, len(told), 100_000):
        rows = told[at : at + 100_000]
        values = [ids[rows], start[order[rows]].astype(np.int64), more[order[rows]].astype(np.int32), open_[rows]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, values)], names=["id", "start", "more", "sides"])


def _met(packed: DataFrame, parts: int, whole: bool) -> DataFrame:
    schema = "id long, start long, more int, sides byte"
    return packed.repartitionById(parts, "part").mapInArrow(partial(_meet, whole=whole), schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings that an earlier document holds.

    Returns ``id_col``, n_bytes, n_removed, n_spans (unbroken removed runs) and kept,
    the bytes that stay, which may cut a character.  All strings are judged on the
    texts as given.  Ids must be unique, and documents without one are left out, as
    none is earlier or later than they are; null texts are empty, and texts shorter than
    ``LENGTH`` bytes stay whole.
    """
    parts = 2 * shuffle_parts(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    # Filtered here, and not by the inner join alone, so that both joins read one shuffle of the texts.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).where("id is not null")
    packed = ", ".join(["part int", *(f"{name} binary" for name in RECORD.names)])

    def all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        yield from _packed((r for i, t in rows for r in stretches(i.as_py(), t.as_py())), parts)

    def open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        found = (
            r for i, t, *lists in rows
            for r in strings(i.as_py(), t.as_py(), *(x.values.to_numpy() for x in lists))
        )
        yield from _packed(found, parts)

    def lists(found: DataFrame) -> DataFrame:
        both = found.groupBy("id").agg(F.collect_list(F.struct("start", "more", "sides")).alias("s"))
        return both.select("id", F.col("s.start").alias("starts"), F.col("s.more").alias("more"), "s.sides").hint("shuffle_hash")

    whole = _met(texts.mapInArrow(all_stretches, packed), parts, whole=True)
    unsure = texts.join(lists(whole.where("sides > 0")), "id").select("id", "text", "starts", "more", "sides")
    single = _met(unsure.mapInArrow(open_strings, packed), parts, whole=False)
    repeated = whole.where("sides = 0").union(single)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                out = []
                for i, t, starts, more in zip(*part.columns):
                    data = np.frombuffer(t.as_py(), np.uint8)
                    edges = np.zeros(len(data) + 1, np.int32)
                    if starts.is_valid:
                        at = starts.values.to_numpy()
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + more.values.to_numpy() + LENGTH, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((i.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    joined = texts.join(lists(repeated), "id", "left").select("id", "text", "starts", "more")
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
