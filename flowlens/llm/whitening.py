"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are reduced to a small bidiagonal matrix B with X V = U B, where
V and U have orthonormal columns.  Every step is one pass over the rows that
multiplies them with the newest direction v and carries the result back: X v and
X'(X v).  Both sides are made orthogonal to all earlier directions again.  U has an
entry for every row, so it is never stored: each of its columns is X w for a short
vector w, and its products are summed in the same pass.

The singular values of B, with V, give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import stored
from flowlens.llm.vectors import finite_vectors, matrix, widened

#: Components with less than this share of the largest variance count as having none.
NO_VARIANCE = 1e-12


def _packed(rows: DataFrame) -> DataFrame:
    """Blocks of rows: their ids, their numbers in one buffer, and the sums of their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(1))
                columns = [[batch.column(0).to_pylist()], [found.tobytes()], [[int(s) for s in found.sum(axis=0)]]]
                kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["ids", "x", "sums"])

    return stored(rows.mapInArrow(run, "ids array<long>, x binary, sums array<long>"), "vector-blocks")


class Centring:
    """The number of rows and the sums of their columns, as whole numbers."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.width = n, len(sums)
        self.whole = np.array([s // n for s in sums], dtype=np.float64)
        self.rest = np.array([s % n for s in sums], dtype=np.int64)

    def offsets(self, ids: int, block: bytes) -> np.ndarray:
        """A block's rows less the whole part of the mean."""
        return widened(np.frombuffer(block).reshape(ids, -1), self.width) - self.whole

    def centred(self, ids: int, block: bytes) -> np.ndarray:
        return self.offsets(ids, block) - self.rest / self.n

    def deviations(self, ids: int, block: bytes) -> list[int | None]:
        """Per row the sum over columns of (n x - sum)^2; None where it needs more than 64 bits."""
        offsets = self.offsets(ids, block)
        if (self.n * (np.abs(offsets).max(initial=0) + 1)) ** 2 * self.width < 2**62:
            return ((self.n * offsets.astype(np.int64) - self.rest) ** 2).sum(axis=1).tolist()
        rest = self.rest.tolist()
        exact = (sum((self.n * int(x) - r) ** 2 for x, r in zip(row, rest)) for row in offsets)
        return [d if d < 2**63 else None for d in exact]


def _summed(blocks: DataFrame, centring: Centring, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``products`` makes of a block's centred rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for size, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = products(centring.centred(size, block))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = blocks.select(F.size("ids"), "x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its part in the span of the orthonormal rows of ``basis``."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with X V = U B, from ``product(v, W)`` = (X'X v, (X W')'(X v)).

    Takes as many steps as there are columns.  Where a direction leads nowhere new, the
    next one starts afresh, so repeated deviations are all found.
    """
    draw = np.random.default_rng(0)
    v, w, back = np.zeros((3, width, width))  # rows: directions, what makes U from X, and X'U
    b = np.zeros((width, width))
    step = draw.normal(size=width)
    scale = 0.0
    for k in range(width):
        v[k] = step / np.linalg.norm(step)
        carried, common = product(v[k], np.vstack([w[:k], v[k]]))
        common, squared = common[:-1], common[-1]
        scale = max(scale, np.sqrt(max(squared, 0.0)))
        alpha = np.sqrt(max(squared - common @ common, 0.0))
        if k:
            b[k - 1, k] = common[k - 1]
        if alpha > 1e-9 * scale:
            b[k, k] = alpha
            w[k], back[k] = (v[k] - common @ w[:k]) / alpha, (carried - common @ back[:k]) / alpha
        step = _orthogonal(back[k], v[: k + 1])
        if np.linalg.norm(step) <= 1e-9 * scale or not scale:
            step = _orthogonal(draw.normal(size=width), v[: k + 1])
    return v.T, b


def whiten(rows: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every complete finite vector of whole numbers.

    ``deviation`` is the row's squared distance from the mean times n squared, null where
    that needs more than 64 bits.  ``whitened`` is the centred row on the component, over the
    component's standard deviation; ``explained`` the component's share of the variance;
    ``identity_error`` how far the covariance of the whitened rows is from the identity, the
    same on all rows.  Components without variance are left out, so rows that are all equal
    give no result.  Shorter vectors count as ending in zeros; ids may be null or repeated.
    """
    spark = rows.sparkSession
    result = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = finite_vectors(rows, vector_col).select(F.col(id_col).cast("long").alias("id"), vector_col)
    blocks = _packed(rows)
    n = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    sums = blocks.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum(F.col("s").cast("decimal(38,0)"))).collect()
    if not n or not sums:
        return spark.createDataFrame([], result)
    centring = Centring(n, [int(s) for _, s in sorted(sums)])
    width = centring.width

    def product(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def products(x: np.ndarray) -> np.ndarray:
            along = x @ v
            return np.concatenate((along @ x, (x @ w.T).T @ along))

        found = _summed(blocks, centring, products)
        return found[:width], found[width:]

    v, b = bidiagonalise(product, width)
    _, singular, turn = np.linalg.svd(b)
    variance = singular**2 / n
    kept = int((variance > NO_VARIANCE * variance[0]).sum()) if variance[0] > 0 else 0
    kept = min(components, kept)
    if not kept:
        return spark.createDataFrame([], result)
    onto = (v @ turn[:kept].T) / np.sqrt(variance[:kept])
    covariance = _summed(blocks, centring, lambda x: ((x @ onto).T @ (x @ onto)).ravel()) / n
    error = float(np.abs(covariance.reshape(kept, kept) - np.eye(kept)).max())
    explained = variance[:kept] / variance.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column(0), batch.column(1).to_pylist()):
                ids, size = ids.values, len(ids)
                each = np.repeat(np.arange(size), kept)
                columns = [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, n)),
                    pa.array(centring.deviations(size, block), pa.int64()).take(pa.array(each)),
                    pa.array((centring.centred(size, block) @ onto).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * kept, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in result.split(", ")])

    return blocks.select("ids", "x").mapInArrow(run, result)
