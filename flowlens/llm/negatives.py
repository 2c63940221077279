"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

A score is the inner product with an anchor.  Two anchors c and p differ on a row x
by at most |c - p| |x|, so the anchors are joined in a spanning tree of short edges
and walked from its root: the scores at a parent, plus and minus that bound, enclose
the scores at a child.  Only rows whose interval meets the scores still wanted are
scored again; the others pass their interval on.

Anchors and rows meet in cells of one block of anchors and one share of the rows.  A
cell keeps the best rows of every anchor, and the best of all cells are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import stored
from flowlens.llm.vectors import finite_vectors, matrix, widened

#: Anchors of a cell, and rows that walk the tree together.
ANCHORS = 512
ROWS = 2_048
#: Rows of a cell.  Every cell reports its best, so more cells than the rows need would only add results to merge.
CELL_ROWS = 8_192


def scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    if np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) * max(1, rows.shape[1]) < 2**53:
        return (rows @ anchor).astype(np.int64)
    exact = [[int(v) for v in row] for row in (*rows, anchor)]
    return np.array([sum(a * b for a, b in zip(row, exact[-1])) for row in exact[:-1]], dtype=np.int64)


class AnchorTree:
    """A minimum spanning tree over anchors, and the rows that fall into each anchor's range of scores."""

    def __init__(self, anchors: np.ndarray):
        self.anchors = anchors
        nearest, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
        open_, self.walk, at = np.ones(len(anchors), dtype=bool), [], 0
        while open_.any():
            self.walk.append((at, int(parent[at]), float(nearest[at])))
            open_[at] = False
            gap = np.linalg.norm(anchors - anchors[at], axis=1)
            closer = open_ & (gap < nearest)
            nearest[closer], parent[closer] = gap[closer], at
            at = int(np.argmin(np.where(open_, nearest, np.inf)))
            if open_.any() and not open_[at]:  # what is left is infinitely far
                at = int(np.argmax(open_))

    def within(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor, rows, their scores) for rows that ``wanted(anchor)`` marks and that may score from low to high."""
        norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
        least, most = np.empty((2, len(self.anchors), len(rows)))
        for at, parent, edge in self.walk:
            if parent < 0:
                least[at] = most[at] = scores(rows, self.anchors[at])
            else:
                least[at], most[at] = least[parent] - edge * norms - 1, most[parent] + edge * norms + 1
            found = np.flatnonzero((most[at] >= low[at]) & (least[at] <= high[at]) & wanted(at))
            if len(found):
                exact = scores(rows if len(found) == len(rows) else rows[found], self.anchors[at])
                least[at, found] = most[at, found] = exact
                yield at, found, exact


class Best:
    """The ``size`` rows with the highest scores, ties by smaller id, within a range of scores."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, found: np.ndarray) -> None:
        inside = (found >= self.low) & (found <= self.high)
        ids, found = np.concatenate((self.ids, ids[inside])), np.concatenate((self.scores, found[inside]))
        first = np.lexsort((ids, -found))[: self.size]
        self.ids, self.scores = ids[first], found[first]

    @property
    def least(self) -> float:
        """The lowest score that could still enter."""
        return self.scores[-1] if len(self.ids) == self.size else self.low


def _cells(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors, then every row, in each of the cells where they meet."""
    blocks, shares = max(1, -(-anchors.count() // ANCHORS)), max(1, -(-rows.count() // CELL_ROWS))
    block, share = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit("share")), F.lit(shares))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = anchors.withColumns({"block": block, "share": every(shares), "asks": F.lit(True)})
    held = rows.withColumns({"ranges": F.lit(None).cast("array<array<long>>"), "share": share, "block": every(blocks), "asks": F.lit(False)})
    both = asked.unionByName(held)
    return both.repartition("block", "share").sortWithinPartitions("block", "share", F.col("asks").desc())


def _search(cells: DataFrame, size: int, same_label: bool) -> DataFrame:
    """(anchor, range, id, score): each cell's best rows of the anchor's label, or of others, per range of scores."""

    def search(anchors: list[pa.RecordBatch], rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in anchors]) for c in ("id", "label"))
        width = max(matrix(b.column("vector")).shape[1] for b in anchors)
        vectors, tree = np.concatenate([widened(matrix(b.column("vector")), width) for b in anchors]), None
        ranges = [r for b in anchors for r in b.column("ranges").to_pylist()]
        best = [[Best(size, *r) for r in of or []] for of in ranges]
        for batch in rows:
            found = matrix(batch.column("vector"))
            if tree is None or found.shape[1] > tree.anchors.shape[1]:
                tree = AnchorTree(widened(vectors, found.shape[1]))
            found = widened(found, tree.anchors.shape[1])
            row_ids, row_labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for at in range(0, len(found), ROWS):
                part = slice(at, at + ROWS)
                low = np.array([min((b.least for b in of), default=np.inf) for of in best])
                high = np.array([max((b.high for b in of), default=-np.inf) for of in best])
                if same_label:
                    wanted = lambda a: (row_labels[part] == labels[a]) & (row_ids[part] != ids[a])
                else:
                    wanted = lambda a: row_labels[part] != labels[a]
                for anchor, which, exact in tree.within(found[part], low, high, wanted):
                    for b in best[anchor]:
                        b.add(row_ids[part][which], exact)
        for id_, of in zip(ids, best):
            for i, b in enumerate(of):
                yield from ((id_, i, *r) for r in zip(b.ids, b.scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cell_parts() -> Iterator[tuple[tuple, pa.RecordBatch]]:
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "share", "asks")])
                cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
                for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                    if b > a:
                        yield tuple(keys[:, a]), batch.slice(a, b - a)

        parts = cell_parts()
        part = next(parts, None)
        while part:
            cell, anchors = part[0][:2], []
            while part and part[0] == (*cell, 1):
                anchors.append(part[1])
                part = next(parts, None)

            def rows() -> Iterator[pa.RecordBatch]:
                nonlocal part
                while part and part[0] == (*cell, 0):
                    yield part[1]
                    part = next(parts, None)

            found = list(search(anchors, rows())) if anchors else [None for _ in rows()][:0]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["anchor", "range", "id", "score"])

    return cells.mapInArrow(run, "anchor long, range long, id long, score long")


def _first(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor", "range").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    label: Column | str = "label",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers.
    An anchor's positives are the other rows of its label that score highest; the negatives
    of each are the highest-scoring rows of other labels between the two shares of the
    positive's score.  Equal scores are ordered by id.  Rows without an id, a label or a
    complete finite vector take no part; a vector that is shorter than another counts as
    ending in zeros.  Rows that repeat an id stand for themselves as candidates, but an id is an anchor
    once, by the least of its labels and vectors, and never its own positive.
    """
    of_label = F.col(label) if isinstance(label, str) else label
    rows = finite_vectors(rows, vector_col).select(
        F.col(id_col).cast("long").alias("id"), of_label.cast("long").alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("anchor")
    )
    rows = rows.where("id is not null and label is not null")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    anchors, rows = stored(anchors, "anchors"), rows.drop("anchor")

    anything = F.array(F.array(F.lit(-(2**63)), F.lit(2**63 - 1)))
    near = _first(_search(_cells(anchors.withColumn("ranges", anything), rows), positives, same_label=True), positives)
    near = stored(near.select("anchor", "id", "score", (F.col("rank") - 1).cast("long").alias("range")), "positives")

    # The whole scores s with low_percent * positive <= 100 * s <= high_percent * positive.
    low, high = F.col("score") * low_percent, F.col("score") * high_percent
    limits = F.array(F.expr("cast(range as long)"), ((low + F.pmod(-low, F.lit(100))) / 100).cast("long"), ((high - F.pmod(high, F.lit(100))) / 100).cast("long"))
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(limits)).alias("ranges"))
    ranges = ranges.withColumn("ranges", F.transform("ranges", lambda r: F.slice(r, 2, 2)))
    found = _first(_search(_cells(anchors.join(ranges, "id"), rows), negatives, same_label=False), negatives)

    near = near.select("anchor", "range", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor", "range"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
