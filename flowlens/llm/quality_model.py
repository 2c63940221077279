"""A quality classifier: a factorisation machine over words and document structure.

A document is a sparse vector of hashed words, binned shape statistics and its
binned length.  Besides a weight, every feature has a short vector; the products of
these vectors score all pairs of features.  Their sum takes linear time, because

    sum over i < j of <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowlens.llm.textstats import SHAPE, counts, labelled, shape

WORDS = 1 << 15
BINS = 16
#: The shape statistics, then the number of characters of the document.
DENSE = len(SHAPE) + 1


def features(text: str) -> tuple[np.ndarray, list[float]]:
    """The distinct word buckets of a text, and its dense statistics."""
    words = {xxhash.xxh32_intdigest(w) % WORDS for w in set(text.encode().split())}
    return np.sort(np.fromiter(words, np.int64, len(words))), [*shape(text, counts(text)), float(np.log1p(len(text)))]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    cuts: list[np.ndarray]

    def inputs(self, words: list[np.ndarray], dense: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, values and row starts.  Every row holds its dense features, so none is empty."""
        bins = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, dense.T)], axis=1)
        bins += WORDS + BINS * np.arange(DENSE)
        number = np.concatenate([part for row in zip(bins, words) for part in row]) if len(words) else np.zeros(0, int)
        size = np.array([len(w) for w in words], dtype=np.int64)
        starts = np.concatenate(([0], np.cumsum(size + DENSE)))[:-1]
        is_word = number < WORDS
        value = np.where(is_word, 1 / np.sqrt(np.maximum(1, np.repeat(size, size + DENSE))), 1 / np.sqrt(DENSE))
        return number, value, starts

    def parts(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the sums of vectors by row."""
        scaled = self.vectors[number] * value[:, None]
        total = np.add.reduceat(scaled, starts, axis=0)
        pairs = (total**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[number] * value, starts) + pairs / 2, total

    def score(self, words: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each document."""
        if not len(words):
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.parts(*self.inputs(words, dense))[0]))


def fit_machine(
    words: list[np.ndarray], dense: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 1_000, rate: float = 0.1
) -> FactorisationMachine:
    """Fits the machine by about ``steps`` AdaGrad steps over small batches; the same rows give the same machine."""
    draw = np.random.default_rng(0)
    size = WORDS + BINS * DENSE
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in dense.T]
    share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(size), draw.normal(0, 0.05, (size, rank)), cuts
    )
    seen = np.full((size, rank + 1), 1e-2)
    batches = max(1, len(y) // 64)
    for _ in range(-(-steps // batches) if len(y) else 0):
        for rows in np.array_split(draw.permutation(len(y)), batches):
            number, value, starts = model.inputs([words[i] for i in rows], dense[rows])
            margin, total = model.parts(number, value, starts)
            error = (1 / (1 + np.exp(-margin)) - y[rows]) / len(rows)
            of = np.repeat(np.arange(len(rows)), np.diff([*starts, len(number)]))
            slope = np.empty((len(number), rank + 1))
            slope[:, 0] = error[of] * value
            slope[:, 1:] = slope[:, :1] * (total[of] - model.vectors[number] * value[:, None])
            used, where = np.unique(number, return_inverse=True)
            sums = np.stack([np.bincount(where, c, len(used)) for c in slope.T], axis=1)
            sums[:, 0] += 1e-5 * model.weights[used]
            sums[:, 1:] += 1e-5 * model.vectors[used]
            seen[used] += sums**2
            step = rate * sums / np.sqrt(seen[used])
            model.weights[used] -= step[:, 0]
            model.vectors[used] -= step[:, 1:]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> FactorisationMachine:
    """A machine fitted to at most ``sample_rows`` labelled documents, none of them held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.list_(pa.int32()), pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names=["id", "label", "words", "dense"])

    schema = "id long, label double, words array<int>, dense array<double>"
    found = labelled(docs, labels, sample_rows).mapInArrow(run, schema).toArrow().sort_by("id")
    words = [np.asarray(w.values, dtype=np.int64) for w in found.column("words")]
    dense = np.array(found.column("dense").to_pylist(), dtype=float).reshape(-1, DENSE)
    return fit_machine(words, dense, found.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the size of the model is fixed
    names = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [features(t or "") for t in part.column(names.index(text_col)).to_pylist()]
                score = shared.value.score([f[0] for f in found], np.array([f[1] for f in found]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*names, "score"])

    rows = docs.select(*[F.col(f"`{c}`") for c in names])
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType())]))
