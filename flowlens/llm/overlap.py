"""Groups of texts whose word shingles mostly agree, by T-occurrence search.

Two texts are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold; linked texts form groups.  A link needs a number of common
shingles, T, that follows from the sizes of the two sets.  So the sets are turned
into inverted lists, one per shingle, and a text looks for the others that stand
on at least T of its own lists.

*Who can meet.*  Equal sets enter once.  Every set's shingles are put in one fixed
order, the rarest first, by a table of counts over all texts.  Linked texts share
``k`` shingles among the first ``n - T + k``, so only those are shuffled.  Texts that
share fewer than ``k`` of them with any others are out, which is nearly all that
have no partner.

*Leaders.*  Each remaining text is first compared with one other text, the one that
leads most of its lists.  That joins groups of near copies, however large, in one
comparison per member, and settles every list whose texts are then in one group.

*Search.*  What the unsettled lists hold together is dealt out in cells of bounded size and
searched with DivideSkip: the T - 1 longest lists of a text are set aside, the short ones are merged with a
heap, and what they bring up is looked for in the long lists by binary search
until T is reached or out of reach.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import stored
from flowlens.llm.components import components

#: Counters for the order of shingles.  A shingle found in few texts may share its counter
#: with a frequent one; that only moves it back in the order, which stays the same for all texts.
COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 14
#: Shingles of all the texts that a search task indexes at once.
CELL_SHINGLES = 65_536
#: Texts and their sets are looked up by a broadcast of ids up to this many rows.
BROADCAST_IDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, known: WordHashes, size: int = 5) -> np.ndarray:
    """The distinct hashes of a text's word shingles, ascending.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Fewer words than ``size`` make one shingle, no words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, dtype=np.uint64)
    for at in range(size):
        mixed = (mixed ^ hashes[at : at + n]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_overlap(a: int, b: int, percent: int) -> int:
    """Common elements that sets of ``a`` and ``b`` elements need for a similarity of ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


def least_common(n: int, percent: int) -> int:
    """Common elements that a set of ``n`` elements needs with any other, whatever its size."""
    return -(-percent * n // 100)


def margin(n: int) -> int:
    """How many of its first shingles a set of ``n`` shares with a partner of like size."""
    return -(-n // 10)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64) % COUNTERS


def _tag(copy: bytes) -> int:
    return int.from_bytes(copy[:8], "little", signed=True)


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, n, copy, tag) per text, and each task's shingle counts in blocks.

    Equal sets have the same ``copy``, of 128 bits; ``tag`` is half of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = WordHashes(), np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            sets = [shingle_set(text.as_py(), known, shingle) for text in batch.column(1)]
            if sets:
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
            copies = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield rows(
                id=batch.column(0),
                n=pa.array([len(s) for s in sets], pa.int64()),
                copy=pa.array(copies, pa.binary()),
                tag=pa.array([_tag(c) for c in copies], pa.int64()),
            )
        parts = counts.astype("<u4").reshape(-1, COUNTER_BLOCK)
        used = np.flatnonzero(parts.any(axis=1))
        yield rows(block=pa.array(used, pa.int32()), counts=pa.array([parts[i].tobytes() for i in used], pa.binary()))

    kinds = {"id": pa.int64(), "n": pa.int64(), "copy": pa.binary(), "tag": pa.int64(), "block": pa.int32(), "counts": pa.binary()}

    def rows(**given: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(given.values())))
        return pa.RecordBatch.from_pydict({c: given.get(c, pa.nulls(size, kind)) for c, kind in kinds.items()})

    return docs.mapInArrow(run, "id long, n long, copy binary, tag long, block int, counts binary")


def _ranks(counted: DataFrame) -> np.ndarray:
    """The place of every counter in the order of shingles, by the logarithm of its count."""

    def add(kind: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    total[block] = total.get(block, 0) + np.frombuffer(counts, kind).astype("<i8")
            if total:
                sums = pa.array([v.tobytes() for v in total.values()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), sums], names=["block", "counts"])

        return run

    # Summed twice, so that the number of tasks that counted doesn't weigh on one.
    halfway = counted.select("block", "counts").repartition("block", F.spark_partition_id() % 64)
    sums = halfway.mapInArrow(add("<u4"), "block int, counts binary").repartition("block").mapInArrow(add("<i8"), "block int, counts binary")
    counts = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK))
    for block, found in sums.collect():
        counts[block] = np.frombuffer(found, "<i8")
    return np.round(16 * np.log2(counts.ravel() + 1)).astype(np.uint16)


def _first_shingles(docs: DataFrame, ranks: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """(token, tag): of every text the shingles of which linked texts share one, and the start of its copy."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            tokens, tags, sizes = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), known, shingle)
                if len(found):
                    order = (ranks[_counter(found)].astype(np.uint64) << np.uint64(48)) | (found & np.uint64((1 << 48) - 1))
                    first = len(found) - least_common(len(found), percent) + margin(len(found))
                    tokens.append(found[np.argsort(order)[:first]])
                    tags.append(_tag(xxhash.xxh3_128_digest(found.tobytes())))
                    sizes.append(first)
            if tokens:
                columns = [np.concatenate(tokens).view(np.int64), np.repeat(np.array(tags, dtype=np.int64), sizes)]
                for at in range(0, len(columns[0]), 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 16)]) for c in columns], names=["token", "tag"])

    return docs.mapInArrow(run, "token long, tag long")


class InvertedLists:
    """The inverted lists of some sets, and the search for those with enough in common with a set."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        sizes = [len(s) for s in sets]
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")  # owners stay ascending within a list
        self.tokens, starts = np.unique(tokens[order], return_index=True)
        self.starts, self.ends = starts, np.append(starts[1:], len(tokens))
        self.owners, self.sizes, self.percent = owners[order].tolist(), sizes, percent

    def search(self, wanted: np.ndarray, skip) -> Iterator[int]:
        """Sets similar to ``wanted``, without those for which ``skip`` is true when their turn comes."""
        at = np.minimum(np.searchsorted(self.tokens, wanted), len(self.tokens) - 1)
        at = at[self.tokens[at] == wanted]
        least = least_common(len(wanted), self.percent)
        if len(at) < least:
            return
        lists = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        spans = list(zip(self.starts[lists].tolist(), self.ends[lists].tolist()))
        short, long = spans[: len(spans) - least + 1], spans[len(spans) - least + 1 :]
        for found, times in groupby(merge(*(self.owners[a:b] for a, b in short))):
            if skip(found):
                continue
            need = least_overlap(len(wanted), self.sizes[found], self.percent) - sum(1 for _ in times)
            for left, (a, b) in zip(range(len(long), 0, -1), long):
                if need <= 0 or need > left:
                    break
                i = bisect_left(self.owners, found, a, b)
                need -= i < b and self.owners[i] == found
            if need <= 0:
                yield found


def _find(parent: dict, x):
    while parent.get(x, x) != x:
        x = parent[x]
    return x


def _matched(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` joined by id with ``ids``, which are sent to the texts if they are few, so that no text is shuffled."""
    ids = stored(ids, "ids")
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id")


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Links between the texts of each cell that join texts not yet in one group.

    ``cells`` holds (cell, id, part, listed, asks, tokens): texts to index, texts to look up, and the
    group that each is already in.
    """

    def cell_links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        listed = [r for r in rows if r[2]]
        if not listed:
            return
        index, parent = InvertedLists([r[4] for r in listed], percent), {}
        for id_, part, _, asks, tokens in rows:
            if asks:
                known = lambda i: _find(parent, listed[i][1]) == _find(parent, part)
                for found in index.search(tokens, known):
                    parent[_find(parent, part)] = _find(parent, listed[found][1])
                    yield id_, listed[found][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [c.to_pylist() for c in batch.columns[:-1]]
                for cell, *rest, tokens in zip(*columns, batch.columns[-1]):
                    yield cell, (*rest, tokens.values.to_numpy().view(np.uint64))

        for _, group in groupby(rows(), key=lambda r: r[0]):
            found = list(cell_links([r for _, r in group]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    dealt = cells.select("cell", "id", "part", "listed", "asks", "tokens").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(run, "a long, b long")


def _leader_cells(shared: DataFrame) -> DataFrame:
    """Each text with the first text of most of its lists, in cells of bounded size."""
    leads = shared.groupBy("token").agg(F.min("doc").alias("leader"))
    named = shared.join(leads, "token").where("doc != leader").groupBy("doc", "leader").agg(F.count("*").alias("lists"), F.first("n").alias("n"))
    chosen = named.groupBy("doc").agg(F.max_by(F.struct("leader", "n"), F.struct("lists", -F.col("leader"))).alias("l")).select("doc", "l.*")
    sizes = chosen.groupBy("leader").agg(F.ceil(F.sum("n") / CELL_SHINGLES).alias("cells"))
    asks = chosen.join(sizes, "leader").withColumn("cell", F.xxhash64("leader", F.pmod(F.xxhash64("doc"), "cells")))
    listed = asks.select("cell", "leader", F.lit(True), F.lit(False)).distinct()
    cells = asks.select("cell", F.col("doc").alias("id"), F.lit(False).alias("listed"), F.lit(True).alias("asks")).union(listed)
    return cells.withColumn("part", F.col("id"))


def _cluster_cells(shared: DataFrame) -> DataFrame:
    """Clusters of texts that lists spanning several groups hold together, in cells of bounded size.

    Texts outside a cluster's largest group look for texts of all the others.
    """
    lists = shared.groupBy("token").agg(F.min("doc").alias("leader"), F.min("part").alias("low"), F.max("part").alias("high"))
    open_ = shared.join(lists.where("low < high"), "token").select("doc", "leader", "part", "n")
    clusters = components(open_.select("doc", "leader")).withColumnsRenamed({"id": "doc", "component": "cluster"})
    texts = open_.select("doc", "part", "n").distinct().join(clusters, "doc", "left").withColumn("cluster", F.coalesce("cluster", "doc"))
    parts = texts.groupBy("cluster", "part").agg(F.count("*").alias("texts"), F.sum("n").alias("n"))
    sizes = parts.groupBy("cluster").agg(
        F.max_by("part", F.struct("texts", "part")).alias("main"), F.ceil(F.sum("n") / CELL_SHINGLES).alias("blocks")
    )
    own, other, asks = F.pmod(F.xxhash64("doc"), "blocks"), F.col("other"), F.col("part") != F.col("main")
    spread = texts.join(sizes, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    listed = spread.select(
        F.xxhash64("cluster", own, other).alias("cell"), F.col("doc").alias("id"), F.lit(True).alias("listed"), (asks & (own == other)).alias("asks"), "part"
    )
    return listed.union(
        spread.where(asks & (own != other)).select(F.xxhash64("cluster", other, own), "doc", F.lit(False), F.lit(True), "part")
    )


def _wanted_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """(id, tokens): the whole sets of the texts in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, sets = [], []
            for id_, text, tag in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                found = shingle_set(text.as_py(), known, shingle)
                if _tag(xxhash.xxh3_128_digest(found.tobytes())) == tag:  # an id may be repeated with another text
                    ids.append(id_)
                    sets.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["id", "tokens"])

    docs = _matched(docs, wanted.withColumnRenamed("doc", "id"))
    return stored(docs.mapInArrow(run, "id long, tokens array<long>"), "wanted-sets")


def _mostly_shared(sets: DataFrame, percent: int) -> DataFrame:
    """The sets of which enough elements stand in other sets too.  Linked texts are always among them."""
    tokens = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    one = Window.partitionBy("token")
    tokens = tokens.withColumns({"low": F.min("id").over(one), "high": F.max("id").over(one)})
    enough = tokens.where("low < high").groupBy("id").agg(F.count("*").alias("shared"), F.max("n").alias("n"))
    return _matched(sets, enough.where(F.col("shared") * 100 >= F.col("n") * percent).select("id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to from the row, its own
    included.  Sets are compared by 64-bit hashes of their shingles.  A text that is null or
    has no words has no shingles and no links.  Rows without an id take the group of
    an equal text that has one, and are null otherwise.  Rows that repeat an id keep
    their own texts, and a group never depends on how often a row occurs.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(_sets(docs, shingle), "shingle-sets")
    texts = sets.where("copy is not null").select("id", "n", "copy", "tag")
    first = texts.where("n > 0").groupBy("copy").agg(F.min("id").alias("doc"), F.first("n").alias("n"), F.first("tag").alias("tag"))
    first = stored(first.where("doc is not null"), "distinct-texts")

    tokens = _first_shingles(docs, _ranks(sets.where("block is not null")), shingle, percent)
    one = Window.partitionBy("token")
    tokens = tokens.withColumns({"low": F.min("tag").over(one), "high": F.max("tag").over(one)}).where("low < high")
    shared = stored(tokens.select("token", "tag").distinct(), "shared-shingles")
    # A partner may be smaller, down to the share that the texts must have in common.
    enough = F.ceil(F.ceil(F.col("n") * percent / 100) / 10)
    texts_left = shared.groupBy("tag").count().join(first, "tag").where(F.col("count") >= enough).select("tag", "doc", "n")
    shared = stored(shared.join(texts_left, "tag"), "shared-by-candidates")
    wanted = _wanted_sets(docs, shared.select("doc", "tag").distinct(), shingle)
    wanted = stored(_mostly_shared(wanted, percent), "candidate-sets")

    shared = stored(shared.join(wanted.select(F.col("id").alias("doc")), "doc").select("token", "doc", "n").distinct(), "candidate-shingles")
    shared, links = shared.withColumn("part", F.col("doc")), None
    for cells in (_leader_cells, _cluster_cells):
        found = stored(_links(_matched(wanted, cells(shared)), percent), "links")
        links = links.union(found) if links else found
        groups = stored(components(links).withColumnsRenamed({"id": "doc", "component": "part"}), "groups")
        shared = shared.drop("part").join(groups, "doc", "left").withColumn("part", F.coalesce("part", "doc"))

    first = first.join(groups, "doc", "left").select("copy", F.coalesce("part", "doc").alias("group"))
    return texts.join(first, "copy", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("id")).alias("component_id")
    )
