"""Token ids of a corpus in binary shard files with a shared compression dictionary.

Every document is one zstandard frame of its ids.  Short frames compress badly
alone, so all share a dictionary trained on serialized id arrays.  A file holds

    header    magic, SHA-256 of the dictionary, bytes per id
    frames    one per document, ascending by document id
    index     document ids, frame offsets and id counts, as three arrays
    trailer   offset of the index, number of documents, magic

so one document is read with the index and a single ranged read.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import as_uri, drawn, new_file, open_file, range_bounds, range_of, shuffle_parts, stored
from flowlens.llm.pieces import ID_TYPE, SPLIT_PATTERN, Encodings, packed, pieces

MAGIC = b"TOKSHRD1"
HEADER = "<8s32sB"
TRAILER = "<QQ8s"

#: Documents drawn to train the dictionary, and the length up to which they count as short and take part.
SAMPLE_DOCS, SAMPLE_CHARS = 2_000, 4_000
DICTIONARY_BYTES = 64 << 10


class LibraryEncoder:
    """Encodes texts with a byte-level tokenizer file of the tokenizers library, without adding special tokens.

    Recurring pieces are encoded once; the library gets all new pieces of a batch together.
    """

    #: New words that are encoded as one text, as each call has a cost of its own.
    together = 2_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has its own core, not the machine
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # In a byte-level vocabulary every character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.known = Encodings(lambda piece: self._encode([piece])[0])

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [packed(e.ids) for e in found]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The packed ids of words that begin with a space, cut out of those of the joined words by their bytes."""
        groups = [words[i : i + self.together] for i in range(0, len(words), self.together)]
        for group, ids in zip(groups, self._encode(["".join(g) for g in groups])):
            done = np.cumsum(self.token_bytes[np.frombuffer(ids, ID_TYPE)])
            ends = 4 * (1 + np.searchsorted(done, np.cumsum([len(w.encode()) for w in group])))
            yield from (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        cut = [pieces(t, self.pattern) for t in texts]
        every = list(chain.from_iterable(cut))
        found = list(map(self.known.get, every))  # the only look-up for most pieces
        gaps = [i for i, ids in enumerate(found) if ids is None]
        new = {p for p in map(every.__getitem__, gaps) if len(p) <= Encodings.longest}
        if len(self.known) + len(new) > self.known.limit:
            recurring = {p: ids for p, ids in zip(every, found) if ids is not None}
            self.known.clear()
            self.known.update(recurring)
        words = [p for p in new if p[:1] == " " and not p[1:2].isspace() and not p[-1:].isspace()]
        self.known.update(zip(words, self._encode_words(words)))
        rest = list(new.difference(words))
        self.known.update(zip(rest, self._encode(rest)))
        for i in gaps:
            found[i] = self.known[every[i]]
        ids = iter(found)
        return [b"".join(islice(ids, len(parts))) for parts in cut]


@lru_cache(maxsize=1)
def _tools(shared: Broadcast) -> tuple[LibraryEncoder, zstandard.ZstdCompressor]:
    """One encoder and compressor for all tasks that a Python worker runs, so that later tasks find its pieces known."""
    definition, trained = shared.value
    return LibraryEncoder(definition), _compressor(trained)


def _serialized(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, dtype=ID_TYPE).astype(f"<u{width}").tobytes()


def train_dictionary(texts: list[str], definition: str, width: int) -> bytes:
    """A zstandard dictionary for serialized ids; empty if the texts are too few to train one."""
    samples = [_serialized(ids, width) for ids in LibraryEncoder(definition).encode(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame,
    definition: str,
    folder: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
) -> DataFrame:
    """Encodes every whole text and writes the ids to ``folder`` in ascending id order.

    ``definition`` is the text of a tokenizer file; ``end_id`` is appended to each
    document.  Null and empty texts give that id alone, or nothing.  Documents without
    an id have no place in the order and are left out.  Returns the
    stored manifest, one row per shard file: shard, file, n_docs, n_tokens.
    """
    spark = docs.sparkSession
    shards = shards or shuffle_parts(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("id is not null")
    bounds = range_bounds(rows.select("id"), shards)
    short = drawn(rows, "id", SAMPLE_DOCS).where(F.length("text").between(1, SAMPLE_CHARS)).orderBy("id")
    from tokenizers import Tokenizer

    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    trained = train_dictionary([r.text for r in short.select("text").collect()], definition, width)
    folder, digest = as_uri(folder), hashlib.sha256(trained).digest()
    with new_file(folder, f"dictionary-{digest.hex()}") as out:
        out.write(trained)
    shared = spark.sparkContext.broadcast((definition, trained))
    tail = packed([] if end_id is None else [end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = _tools(shared)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [found + tail for found in encoder.encode([t or "" for t in part.column(2).to_pylist()])]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                frames = pa.array([compressor.compress(_serialized(x, width)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), counts, frames], names=["shard", "id", "n_tokens", "frame"]
                )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        shard = first.column(0)[0].as_py()
        name = f"tokens-{shard:06d}"
        ids, sizes, counts = [], [], []
        with new_file(folder, name) as out:
            out.write(struct.pack(HEADER, MAGIC, digest, width))
            while first is not None:
                ids.append(first.column(1).to_numpy())
                counts.append(first.column(2).to_numpy())
                for frame in first.column(3):
                    frame = frame.as_py()
                    sizes.append(len(frame))
                    out.write(frame)
                first = next(batches, None)
            offsets = struct.calcsize(HEADER) + np.cumsum([0, *sizes])
            for array, kind in ((np.concatenate(ids), "<i8"), (offsets, "<u8"), (np.concatenate(counts), "<u4")):
                out.write(array.astype(kind).tobytes())
            out.write(struct.pack(TRAILER, int(offsets[-1]), len(sizes), MAGIC))
        n = int(np.concatenate(counts).sum())
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_docs": [len(sizes)], "n_tokens": [n]})

    written = (
        rows.select(range_of(F.col("id"), bounds).alias("shard"), "id", "text")
        .mapInArrow(encode, "shard int, id long, n_tokens long, frame binary")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("id")
        .mapInArrow(write, "shard long, file string, n_docs long, n_tokens long")
    )
    return stored(written, "token-manifest")


def _compressor(trained: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)


class TokenFile:
    """Random access to the documents of one shard file."""

    def __init__(self, folder: str, name: str):
        self.file = open_file(folder, name)
        magic, digest, width = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        at, n, end = struct.unpack(TRAILER, self.file.read_at(struct.calcsize(TRAILER), self.file.size() - struct.calcsize(TRAILER)))
        if magic != MAGIC or end != MAGIC:
            raise ValueError(f"{name} is not a complete token file")
        with open_file(folder, f"dictionary-{digest.hex()}") as source:
            trained = source.read()
        if hashlib.sha256(trained).digest() != digest:
            raise ValueError(f"the dictionary of {name} has changed")
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        self.kind = np.dtype(f"<u{width}")
        index = self.file.read_at(n * 20 + 8, at)
        self.ids = np.frombuffer(index, "<i8", n)
        self.offsets = np.frombuffer(index, "<u8", n + 1, 8 * n).astype(np.int64)
        self.counts = np.frombuffer(index, "<u4", n, 16 * n + 8)

    def read(self, first: int, count: int = 1) -> list[np.ndarray]:
        """The ids of ``count`` documents from the ``first``-th on, in one ranged read."""
        edges = self.offsets[first : first + count + 1]
        block = self.file.read_at(int(edges[-1] - edges[0]), int(edges[0]))
        cut = (edges - edges[0]).tolist()
        return [np.frombuffer(self.frames.decompress(block[a:b]), self.kind) for a, b in zip(cut, cut[1:])]

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document."""
        at = int(np.searchsorted(self.ids, doc_id))
        if at == len(self.ids) or self.ids[at] != doc_id:
            raise KeyError(doc_id)
        return self.read(at)[0]


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, start, n_tokens, tokens) of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the ids as
    little-endian unsigned 32-bit numbers.
    """
    folder = as_uri(folder)
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("shard", "file", F.coalesce(before, F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, name, start in zip(*(c.to_pylist() for c in batch.columns)):
                source = TokenFile(folder, name)
                starts = start + np.cumsum([0, *source.counts[:-1]], dtype=np.int64)
                for i in range(0, len(source.ids), 500):
                    tokens = [x.astype("<u4").tobytes() for x in source.read(i, min(500, len(source.ids) - i))]
                    columns = [source.ids[i : i + 500], starts[i : i + 500], source.counts[i : i + 500].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), pa.array(tokens, pa.binary())], names=["id", "start", "n_tokens", "tokens"]
                    )

    parts = shuffle_parts(spark)
    return (
        files.repartitionById(parts, F.expr(f"cast(shard % {parts} as int)"))
        .mapInArrow(run, "id long, start long, n_tokens long, tokens binary")
        .withColumnRenamed("id", id_col)
    )
