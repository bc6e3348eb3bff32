"""Whiten vectors along their main components, found by Chebyshev-filtered subspace iteration.

The covariance is never formed. A pass over the data multiplies it with a thin
block of directions: every task adds up Xᵀ(XQ) of its own centred rows, and only
these sums travel. A Chebyshev polynomial of such passes damps the directions of
small variance, then QR and Rayleigh-Ritz turn the block towards the components,
until the residuals of all wanted ones are down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import write_once
from .vectors import as_matrix

#: Passes of one filter, and the block's width for each wanted component.
DEGREE, GUARD = 8, 4
#: Residual of a certified component, as a share of the largest variance.
RESIDUAL = 1e-14
MOST_FILTERS = 40
#: Values in one stored matrix.
BLOCK_VALUES = 1 << 20
#: Components with less than this share of all variance are rounding noise.
LEAST_SHARE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """Mean, components (columns, by falling variance) and what they explain."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.axes / np.sqrt(self.variances)


def to_matrices(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors written once as matrices of bounded size, which each pass reads again."""
    def run(batches):
        for batch in batches:
            x = as_matrix(batch.column(0), width).astype(float)
            step = max(1, BLOCK_VALUES // max(1, width))
            yield pa.RecordBatch.from_arrays([pa.array([x[i:i + step].tobytes() for i in range(0, len(x), step)], pa.binary())], ["matrix"])

    return write_once(vectors.select("vector").mapInArrow(run, "matrix binary"), "whitening/matrices")


def added_up(matrices: DataFrame, width: int, part: Product) -> np.ndarray:
    """The sum of ``part`` over all matrices; tasks add their own, and executors add the tasks' sums."""
    def run(frames):
        total = None
        for f in frames:
            for raw in f["matrix"]:
                own = part(np.frombuffer(raw).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    sums = matrices.mapInPandas(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return sums.toPandas().sort_values("place")["total"].to_numpy()


def chebyshev_filter(product: Product, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """``block`` with its parts of variance between ``low`` and ``high`` damped against those near ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (product(block) - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (product(now) - centre * now) - scale * following * before
        scale = following
    return now


def main_components(product: Product, width: int, wanted: int, trace: float, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(variances, components as columns) of the ``wanted`` largest variances of the matrix behind ``product``.

    Stops when the residuals of all wanted components are certified, or when
    rounding keeps them from falling further.
    """
    size = min(width, GUARD * wanted)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, size)))[0]
    lowest, best = np.inf, np.inf
    for _ in range(MOST_FILTERS):
        image = product(block)
        found, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * found, axis=0)[:wanted].max()
        if size == width or residual <= RESIDUAL * found[0] or (residual > best / 2 and best <= 1e3 * RESIDUAL * found[0]):
            break
        best, lowest = min(best, residual), min(lowest, found[-1])
        # What the block leaves out lies around its mean variance, below the block's smallest.
        rest = max(0.0, trace - found.sum()) / (width - size)
        high = max(found[-1], rest)
        low = max(0.0, min(lowest, rest - 2 * (high - rest)))
        if not high > low:
            high = low + 1e-3 * found[0]
        block = np.linalg.qr(chebyshev_filter(product, block, low, min(high, (low + found[0]) / 2), found[0]))[0]
    return found[:wanted], block[:, :wanted]


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit to all rows of ``vectors`` (vector); None if there are none.

    Vectors shorter than the longest count as padded with zeros. Equal vectors
    count once each. Fewer components are found where the rows span fewer.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    if not width:
        return Whitening(vectors.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    matrices = to_matrices(vectors, width)
    sums = added_up(matrices, width, lambda x: np.append(x.sum(axis=0), len(x)))
    rows, mean = int(sums[-1]), sums[:-1] / sums[-1]
    trace = added_up(matrices, width, lambda x: ((x - mean) ** 2).sum(axis=0)).sum() / rows

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ block)

        return added_up(matrices, width, part).reshape(block.shape) / rows

    if not trace > 0:
        return Whitening(rows, mean, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    variances, axes = main_components(product, width, min(components, width), trace)
    real = variances > LEAST_SHARE * trace
    model = Whitening(rows, mean, axes[:, real], variances[real], variances[real] / trace, 0.0)

    def squares(x: np.ndarray) -> np.ndarray:
        z = model.transform(x)
        return z.T @ z

    k = len(model.variances)
    error = np.abs(added_up(matrices, width, squares).reshape(k, k) / rows - np.eye(k)).max()
    return Whitening(rows, mean, model.axes, model.variances, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening | None, keep: list[str] = []) -> DataFrame:
    """(vec_id, component, whitened, explained): a row for each vector and component, numbered from 1.

    Columns named in ``keep`` are repeated on each of these rows. Rows that share
    an id or have none are kept one by one.
    """
    carried = vectors.select("vec_id", *keep).schema
    names = [*carried.names, "component", "whitened", "explained"]

    def run(batches):
        for batch in batches:
            if model is None or not len(model.variances) or not batch.num_rows:
                continue
            z, k = model.transform(as_matrix(batch.column(0), len(model.mean))), len(model.variances)
            rows = pa.array(np.repeat(np.arange(len(z)), k))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(rows) for c in batch.columns[1:]), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(z))),
                 pa.array(z.ravel()), pa.array(np.tile(model.explained, len(z)))], names)

    return vectors.select("vector", "vec_id", *keep).mapInArrow(
        run, StructType([*carried, *StructType.fromDDL("component int, whitened double, explained double")]))
