"""Whitening vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X. Starting from a random direction v, the
method takes u = Xv, then Xᵀu, then X times what is new in that, and so on, each time
orthogonalised against all earlier directions. In these bases X is a small bidiagonal
matrix, whose singular values and vectors give the deviations and components of X.

One pass over the vectors takes one step. A left direction u has an entry for every
vector, so it is never stored: u is X times a short list of coefficients, and each task
makes its own entries of u from them and multiplies them back at once. Only sums as long
as a vector travel. As many steps are taken as vectors have entries, so that components
with equal deviations are all found; where a direction runs dry, a new random one starts.

Entries are first turned into whole numbers, so that sums, means and distances are exact. Vectors
that are null or hold null, infinite, NaN or enormous entries (whole numbers beyond 2^53)
are left out, and so are those whose length is not the most frequent one. Repeated rows all
count. Components without deviation are left out; equal vectors alone give no rows.
Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import saved

#: Deviations below this share of the largest are rounding errors.
_NOTHING = 1e-7


def whole_numbers(vectors: DataFrame, id_column: str, vector: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(id, x): floor(scale * entry) + offset of each usable vector."""
    entry = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double") * scale) < 2.0**53))
    rows = (vectors.filter(F.col(vector).isNotNull()).filter(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_column).alias("id"), F.transform(entry, lambda c: c + offset).alias("x")))
    usual = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    return rows.filter(F.size("x") == (usual.dim if usual else 0))


@dataclass
class Mean:
    """The mean of ``n`` rows of whole numbers, held as exact sums."""
    n: int
    sums: np.ndarray

    def scaled(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times each row's distance from the mean, in whole numbers."""
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
        return self.n * x.reshape(-1, len(self.sums)) - self.sums


def mean_of(rows: DataFrame) -> Mean:
    sums = (rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n"))
            .orderBy("pos").collect())
    return Mean(sums[0].n if sums else 0, np.array([r.total for r in sums], dtype=np.int64))


def summed(rows: DataFrame, mean: Mean, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part``, an array of ``size`` numbers, over blocks of centred rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                out += part(mean.scaled(batch) / mean.n)
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "value": out})

    out = np.zeros(size)
    for at, value in rows.select("x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


def _new_part(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What of ``vector`` lies outside the orthonormal columns of ``basis``."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(times: Callable[[np.ndarray], np.ndarray], dim: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns V and the bidiagonal B of X = U B Vᵀ. ``times(y)`` is Xᵀ(Xy).

    For each left direction, ``coefficients`` holds the w of u = Xw, ``back`` holds Xᵀu."""
    random = np.random.default_rng(seed)
    right, coefficients, back = np.zeros((dim, dim)), np.zeros((dim, dim)), np.zeros((dim, dim))
    small = np.zeros((dim, dim))
    largest = 0.0
    for j in range(dim):
        fresh, beta = np.zeros(dim), 0.0
        if j:
            fresh = _new_part(back[:, j - 1] - small[j - 1, j - 1] * right[:, j - 1], right[:, :j])
            beta = float(np.linalg.norm(fresh))
        if beta <= _NOTHING * largest:
            beta = 0.0
            fresh = _new_part(random.standard_normal(dim), right[:, :j])
        right[:, j] = fresh / np.linalg.norm(fresh)
        weights = right[:, j] - (beta * coefficients[:, j - 1] if j else 0)
        product = times(weights)
        for _ in range(2):
            shared = coefficients[:, :j].T @ product
            weights, product = weights - coefficients[:, :j] @ shared, product - back[:, :j] @ shared
        alpha = float(np.sqrt(max(weights @ product, 0.0)))
        largest = max(largest, alpha, beta)
        if j:
            small[j - 1, j] = beta
        if alpha > _NOTHING * largest:
            small[j, j], coefficients[:, j], back[:, j] = alpha, weights / alpha, product / alpha
    return right, small


def whiten(rows: DataFrame, components: int = 32) -> DataFrame:
    """Per row of ``rows`` (id, x): ``whitened``, its place along up to ``components``
    components in units of their deviation, largest deviation first.

    ``n`` counts the rows, ``distance`` is n² times the squared distance from the mean (null
    beyond a long), ``explained`` is each component's share of the variance and
    ``identity_error`` how far the covariance of ``whitened`` is from the identity."""
    rows = saved(rows, "vectors")
    mean = mean_of(rows)
    n, dim = mean.n, len(mean.sums)
    right, small = bidiagonalise(lambda y: summed(rows, mean, lambda x: (x @ y) @ x, dim), dim)
    _, deviations, mixed = np.linalg.svd(small)
    largest = deviations.max(initial=0.0)
    count = min(components, int((deviations > _NOTHING * largest).sum()))
    if not count:
        return rows.sparkSession.createDataFrame([], _whitened_schema(rows))
    units = right @ mixed.T[:, :count] / deviations[:count] * np.sqrt(n)

    def products(x: np.ndarray) -> np.ndarray:
        own = np.column_stack([x @ units, np.ones(len(x))])
        return (own.T @ own).ravel()

    moments = summed(rows, mean, products, (count + 1)**2).reshape(count + 1, count + 1) / n
    centre = moments[:-1, -1]
    error = float(np.abs(moments[:-1, :-1] - np.outer(centre, centre) - np.eye(count)).max())
    constant = {"n": n, "explained": (deviations[:count]**2 / (deviations**2).sum()).tolist(), "identity_error": error}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = mean.scaled(batch)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "distance": pa.array(_squares(scaled), pa.int64()),
                "whitened": pa.array(list(scaled / n @ units), pa.list_(pa.float64())),
                **{name: pa.array([value] * batch.num_rows) for name, value in constant.items()}})

    return rows.mapInArrow(place, _whitened_schema(rows))


def _whitened_schema(rows: DataFrame) -> str:
    return (f"id {rows.schema['id'].dataType.simpleString()}, distance long, whitened array<double>, n long, "
            "explained array<double>, identity_error double")


def _squares(rows: np.ndarray) -> list[int | None]:
    """The sum of squares of each row, null beyond a long."""
    if float(np.abs(rows).max(initial=0))**2 * rows.shape[1] < 2.0**62:
        return (rows * rows).sum(axis=1).tolist()
    exact = [sum(c * c for c in row) for row in rows.tolist()]
    return [total if total < 2**63 else None for total in exact]
