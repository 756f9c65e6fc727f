"""Whitening of embeddings: uncorrelated components of variance one.

Covariances come from variances alone: Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2.
So Spark sums squares of centred values, one sum for each dimension and one for each
pair's sum.  Entries are turned into whole numbers first, which makes every
sum exact, whatever the order in which tasks deliver it.

Values are centred at the whole number next to their mean.  What that leaves of the
mean is below a half, and is taken off the sums exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.stored import stored

# An entry's whole number is its value in steps of 1/1024, shifted by this.
STEPS, SHIFT = 1024, 100_000

# Values taken into memory at a time.
VALUES = 1 << 20

# Above this, squares of sums are added up as Python integers rather than 64-bit ones.
SMALL = 1 << 20


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vector.isNotNull() & finite


def _whole_numbers(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors as rows of whole numbers, some rows at a time."""
    if not len(vectors):
        return
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes != sizes[0]).any() or not sizes[0]:
        raise ValueError("embeddings must have one length, and at least one dimension")
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = max(1, VALUES // values.shape[1])
    for start in range(0, len(values), rows):
        steps = np.floor(values[start:start + rows].astype(np.float64) * STEPS)
        if np.abs(steps).max() < SMALL * SMALL:
            yield steps.astype(np.int64) + SHIFT
        else:
            yield np.frompyfunc(int, 1, 1)(steps) + SHIFT


def _sum_over_rows(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sums over all rows of what ``measure`` gives for some of them, an entry for each place.

    Each task sends one row per place, and Spark adds them up.  The driver gets as many
    numbers as there are places, which depends on the dimensions alone.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for values in _whole_numbers(batch.column(0)):
                found = measure(values).astype(object)
                if total is not None and len(total) != len(found):
                    raise ValueError("embeddings must have one length")
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(total)] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                 pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["places", "place", "total"])

    sums = (vectors.mapInArrow(partial, "places int, place int, total decimal(38,0)")
            .groupBy("places", "place").agg(F.sum("total").alias("total")).collect())
    if len({row["places"] for row in sums}) > 1:
        raise ValueError("embeddings must have one length")
    return [int(row["total"]) for row in sorted(sums, key=lambda row: row["place"])]


def _centred_squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """For each dimension i, the squares of i, then those of i's sum with each later dimension."""
    def squares(values: np.ndarray) -> np.ndarray:
        centred = values - centre
        exact = np.int64 if np.abs(centred).max() < SMALL else object
        centred, out = centred.astype(exact), []
        for i in range(centred.shape[1]):
            sums = centred[:, i:].copy()
            sums[:, 1:] += centred[:, i:i + 1]
            out.append((sums * sums).sum(axis=0))
        return np.concatenate(out)
    return squares


@dataclass(frozen=True)
class Whitening:
    """What a fit has found: n vectors, their sums, and components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    trace: float

    def explained(self) -> list[float]:
        """Each component's share of the total variance; 0 where nothing varies."""
        return [float(v / self.trace) if self.trace else 0.0 for v in self.variances]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """The largest ``components`` components of all complete vectors; None if there are none.

    Two passes: one for the sums, one for the squares.
    """
    found = vectors.where(complete(F.col(vector_col))).select(vector_col)
    *sums, n = _sum_over_rows(found, lambda x: np.append(x.sum(axis=0), len(x))) or [0]
    if not n:
        return None
    centre = [(2 * s + n) // (2 * n) for s in sums]
    squares = iter(_sum_over_rows(found, _centred_squares(np.array(centre))))
    left = [s - n * c for s, c in zip(sums, centre)]
    dims = len(sums)
    # n * n * variance, exactly: of dimension i where i == j, else of the sum of both.
    spread = {(i, j): n * next(squares) - (left[i] + (left[j] if i != j else 0)) ** 2
              for i, j in combinations_with_replacement(range(dims), 2)}
    covariance = np.empty((dims, dims))
    for (i, j), both in spread.items():
        twice = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    variances, basis = np.linalg.eigh(covariance)
    top = slice(None, -components - 1, -1)
    return Whitening(n, sums, basis.T[top].copy(), np.maximum(variances[top], 0), float(np.trace(covariance)))


def whiten(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns vec_id, deviation and whitened for every complete vector.

    ``whitened`` holds the vector's value on each component.  It is null on components
    along which nothing varies (fewer vectors than dimensions, or equal ones).
    ``deviation`` is the sum over dimensions of (n * x - S) squared, exactly.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    n, centre = fit.n, np.array([(2 * s + fit.n) // (2 * fit.n) for s in fit.sums])
    left = np.array([s - n * c for s, c in zip(fit.sums, centre.tolist())])
    varies = fit.variances > fit.trace * len(centre) * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, fit.variances, 1)), np.nan)
    to_components = (fit.components * scale[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for values in _whole_numbers(batch.column(1)):
                centred = values - centre
                exact = centred if np.abs(centred).max() < SMALL else centred.astype(object)
                squares, across = (exact * exact).sum(axis=1).tolist(), (exact * left).sum(axis=1).tolist()
                rest = sum(part * part for part in left.tolist())
                deviation = [Decimal(n * (n * a - 2 * b) + rest) for a, b in zip(squares, across)]
                whitened = (centred.astype(np.float64) - left / n) @ to_components
                flat = pa.array(whitened.ravel(), pa.float64(), from_pandas=True)
                offsets = np.arange(0, len(flat) + 1, whitened.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(values)), pa.array(deviation, pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(offsets, flat)], ["vec_id", "deviation", "whitened"])
                done += len(values)

    found = vectors.where(complete(F.col(vector_col))).select(id_col, vector_col)
    return found.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """How far the whitened vectors' covariance is from the identity, at most, measured over all of them."""
    pairs = list(combinations_with_replacement(range(components), 2))
    value = [F.col("whitened")[i] for i in range(components)]
    measured = whitened.agg(*(F.covar_pop(value[i], value[j]).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(measured, pairs) if c is not None), default=None)


def fit_and_whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """One row per complete vector and component: its value there, and what the fit says of the component.

    Columns: vec_id, component (from 1), n, deviation, whitened, explained and
    identity_error.  Vectors that are null or hold a null or an infinite or undefined entry
    are left out.  Repeated vectors count as often as they occur.  Without a complete vector,
    there are no rows.  Vectors of different lengths, or without entries, are an error.
    """
    fit = fit_whitening(vectors, vector_col, components)
    id_type = vectors.schema[id_col].dataType.simpleString()
    if fit is None:
        return vectors.sparkSession.createDataFrame([], (
            f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double"))
    rows = stored(whiten(vectors, fit, id_col, vector_col), "whitened")
    error = identity_error(rows, len(fit.variances))
    explained = F.array(*map(F.lit, fit.explained()))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
