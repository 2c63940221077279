"""Quality rules over document statistics: fixed limits, then boosted trees.

The trees are grown on a bounded sample of labelled documents by gradient boosting
over binned statistics.  Constraints keep the verdict explainable: more symbols,
repeats, capitals or exclamation marks never raise a score.  For scoring, all
trees lie in a few flat arrays, and a batch of documents walks them level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.textstats import SHAPE, counts, labelled, shape

#: Statistics of which more never means better.
FALLING = ("symbols_per_word", "duplicate_lines", "repeated_words", "upper_case", "exclamations_per_word")


@dataclass
class Trees:
    """Nodes of all trees in flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32
) -> Trees:
    """Boosted trees for labels 0 and 1; ``signs`` is -1 for features whose growth may only lower the score.

    With labels of one class only, every score is near that class.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1) if len(x) else x.astype(int)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, margin, penalty = [], np.full(len(y), base), 1.0

    def weight(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + penalty), low, high))

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, rate * weight(g[rows].sum(), h[rows].sum(), low, high)])
        best = (1e-6, None)
        if level < depth and len(rows) >= 20:
            total_g, total_h = g[rows].sum(), h[rows].sum()
            for f, edges in enumerate(cuts):
                size = len(edges) + 1
                gl = np.cumsum(np.bincount(binned[rows, f], g[rows], size))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], h[rows], size))[:-1]
                gr, hr = total_g - gl, total_h - hl
                wl, wr = (np.clip(-a / (b + penalty), low, high) for a, b in ((gl, hl), (gr, hr)))
                gain = -(gl * wl + (hl + penalty) * wl**2 / 2) - (gr * wr + (hr + penalty) * wr**2 / 2)
                gain -= total_g**2 / (total_h + penalty) / 2
                gain[(hl < 1) | (hr < 1) | (signs[f] * (wr - wl) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (wl[k] + wr[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            goes_left = binned[rows, f] <= k
            bounds = ((low, high), (low, high))
            if signs[f]:
                # The whole left side stays on its side of the middle, and so does the right one.
                bounds = ((middle, high), (low, middle)) if signs[f] < 0 else ((low, middle), (middle, high))
            left = grow(rows[goes_left], g, h, level + 1, *bounds[0])
            right = grow(rows[~goes_left], g, h, level + 1, *bounds[1])
            nodes[at][:4] = [f, cuts[f][k], left, right]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        start = grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf) if len(y) else None
        if start is None:
            break
        roots.append(start)
        part = Trees(*_flat(nodes), np.array([start]), depth, 0.0)
        margin = margin - np.log(1 / part.score(x) - 1)
    return Trees(*_flat(nodes), np.array(roots, dtype=np.int64), depth, base)


def _flat(nodes: list[list[float]]) -> tuple[np.ndarray, ...]:
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    return table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3].astype(np.int64), table[:, 4]


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> Trees:
    """Trees fitted to at most ``sample_rows`` labelled documents, none of them held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shape(t, counts(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows, pa.list_(pa.float64()))], names=["id", "label", "x"]
            )

    found = labelled(docs, labels, sample_rows).mapInArrow(run, "id long, label double, x array<double>").collect()
    found.sort(key=lambda r: r.id)
    x = np.array([r.x for r in found], dtype=float).reshape(-1, len(SHAPE))
    signs = np.array([-1 if name in FALLING else 0 for name in SHAPE])
    return fit_trees(x, np.array([r.label for r in found], dtype=float), signs)


def apply_quality_rules(
    docs: DataFrame,
    trees: Trees,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeated: int = 20,
    min_score: float = 0.3,
) -> DataFrame:
    """Each document's counts and verdict.

    A document fails the fixed limits with under ``min_words`` words, or with over
    ``max_repeated`` percent of them in repeated windows.  It is kept if it passes
    them and the trees give it at least ``min_score``.  Null texts count as empty.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [counts(t) for t in texts]
            table = np.array(found, dtype=np.int64).reshape(-1, 5)
            score = trees.score(np.array([shape(t, c) for t, c in zip(texts, found)]).reshape(-1, len(SHAPE)))
            failed = (table[:, 0] < min_words) | (100 * table[:, 4] > max_repeated * table[:, 0])
            columns = [*table.T, failed, ~failed & (score >= min_score), score]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], names=["id", *names, "base_failed", "kept", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    longs = ", ".join(f"{name} long" for name in names)
    schema = f"id long, {longs}, base_failed boolean, kept boolean, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
