"""Byte-level BPE encoding and decoding with a two-tier lookup.

A whole piece of text that is in the vocabulary is found in one step through a
minimal perfect hash.  Any other piece is merged from its bytes: the bytes form
a linked list, a heap holds the adjacent pairs that the vocabulary knows, and the
pair of the lowest rank, the leftmost first, is merged until none is left.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.pieces import ID_TYPE, SPLIT_PATTERN, Encodings, packed, pieces

_MASK = (1 << 64) - 1


class RankTable:
    """A minimal perfect hash from token bytes to ranks.

    Each bucket of tokens stores one number: a seed that spreads its tokens over
    free slots, or, for a bucket of one token, that token's slot.  Slots are as many
    as tokens, and a slot's token is compared, so unknown bytes are told apart.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = self.size = max(1, len(ranks))
        buckets: dict[int, list[bytes]] = {}
        for token in ranks:
            buckets.setdefault(xxhash.xxh64_intdigest(token) % n, []).append(token)
        self.seeds = [0] * n
        self.tokens: list[bytes | None] = [None] * n
        self.ranks = [-1] * n
        free = set(range(n))
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(members) == 1:
                slots = [free.pop()]
                self.seeds[bucket] = -1 - slots[0]
            else:
                seed = 0
                while True:
                    seed += 1
                    slots = [self._slot(xxhash.xxh64_intdigest(t), seed) for t in members]
                    if len(set(slots)) == len(slots) and free.issuperset(slots):
                        break
                free.difference_update(slots)
                self.seeds[bucket] = seed
            for token, slot in zip(members, slots):
                self.tokens[slot], self.ranks[slot] = token, ranks[token]

    def _slot(self, digest: int, seed: int) -> int:
        mixed = ((digest ^ seed * 0x9E3779B97F4A7C15) & _MASK) * 0xD6E8FEB86659FD93 & _MASK
        return (mixed >> 20) % self.size

    def get(self, token: bytes) -> int:
        """The token's rank, or -1 if the vocabulary lacks it."""
        digest = xxhash.xxh64_intdigest(token)
        seed = self.seeds[digest % self.size]
        slot = -1 - seed if seed < 0 else self._slot(digest, seed)
        return self.ranks[slot] if self.tokens[slot] == token else -1


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of the tokens that ``piece`` merges into; every single byte must have one."""
    n, rank_of = len(piece), ranks.get
    # Node i covers piece[i:after[i]]; after[i] is the next node, before[i] the one to its left.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # pair[i] is the heap entry of node i with the next one, -1 if they don't merge.
    # An entry is rank and node in one number, which orders by rank, then from the left.
    pair = [-1 if (rank := rank_of(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)]
    heap = [entry for entry in pair if entry >= 0]
    heapify(heap)
    pair += (-1, -1)
    while heap:
        entry = heappop(heap)
        i = entry % n
        if pair[i] != entry:
            continue  # one of the two nodes has merged since
        middle = after[i]
        end = after[i] = after[middle]
        before[end] = i
        pair[middle] = pair[i] = -1
        if end < n and (rank := rank_of(piece[i : after[end]])) is not None:
            pair[i] = entry = rank * n + i
            heappush(heap, entry)
        if i:
            left = before[i]
            pair[left] = -1
            if (rank := rank_of(piece[left:end])) is not None:
                pair[left] = entry = rank * n + left
                heappush(heap, entry)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Encoder:
    """Encodes texts as ranks, each match of the split pattern separately."""

    def __init__(self, whole: RankTable, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.whole, self.ranks, self.pattern = whole, ranks, regex.compile(pattern)
        self.known = Encodings(self._piece)

    def _piece(self, text: str) -> bytes:
        # A word of letters, with or without a space before it, is one match: no need to search.
        matches = () if text[text[:1] == " " :].isalpha() else self.pattern.findall(text)
        if len(matches) > 1:
            return b"".join(map(self.known.__getitem__, matches))
        token = text.encode()
        rank = self.whole.get(token)
        return packed([rank] if rank >= 0 else merge(token, self.ranks))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces(text, self.pattern))), dtype=ID_TYPE)


@lru_cache(maxsize=1)
def _encoder(table: Broadcast, pattern: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks find its pieces known."""
    return Encoder(*table.value, pattern)


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """(``id_col``, ids): every whole text as an array of token ids.

    Null and empty texts give an empty array.  Strings of special tokens are
    ordinary text.  Other columns are left out.
    """
    table = docs.sparkSession.sparkContext.broadcast((RankTable(ranks), ranks))  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table, pattern)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), arrays], names=["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that each array of ids stands for; null arrays give no bytes.

    The bytes need not be valid UTF-8 when the ids are cut out of a text.
    """
    vocabulary = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    names = [c for c in tokens.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.__getitem__
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                column = part.column(part.schema.get_field_index(ids_col))
                texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in column]
                columns = [part.column(part.schema.get_field_index(c)) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    schema = tokens.select(*names).schema.add("decoded", "binary")
    return tokens.mapInArrow(run, schema)
