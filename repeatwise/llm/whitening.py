"""Whitening of embeddings: their leading principal components, scaled so that all have variance 1 and none correlate.

The eigenvectors of the covariance come from subspace iteration. A block of vectors is multiplied by the covariance
in passes over the rows, each of which centres a row before it multiplies and returns one small matrix. A Chebyshev
recurrence over such passes damps everything below the wanted part of the spectrum; an orthogonal basis of the block
(QR) and the eigenvectors within it (Rayleigh-Ritz) follow. This repeats until the residuals certify the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatwise.llm.tables import written

COMPONENTS = 32
#: Vectors in the block beyond the wanted components; they keep the last of those apart from the rest of the spectrum.
GUARD = 16
#: Largest residual of an eigenvector, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Passes that estimate the ends of the spectrum.
END_STEPS = 10
#: Most that one filter may amplify; more would leave too few digits for the vectors that it amplifies least.
AMPLIFIED = 1e7
#: Filters before the block takes all dimensions, which needs no filter.
ROUNDS = 20
#: Whole numbers up to this size are exact as doubles.
LARGEST = 2**52

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What is needed to whiten vectors: `low` and `rest` with mean = low + rest / rows, and components as columns."""

    rows: int
    low: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.low) - self.rest / self.rows


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(rows: DataFrame, partial: Callable[[Iterator[np.ndarray]], np.ndarray], length: int, kind: str) -> np.ndarray:
    """Sum over all tasks of the flat array that `partial` makes of a task's vectors."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial(_matrix(b.column(0), length) for b in batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["cell", "value"])

    found = rows.select("vector").mapInArrow(cells, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(len(found), dtype=np.int64 if kind == "long" else np.float64)
    out[found.column("cell").to_numpy()] = found.column("value").to_numpy()
    return out


def _exact_sums(rows: DataFrame, length: int) -> list[int]:
    """Sum of each dimension, from sums of the entries' upper and lower halves, which can't overflow."""

    def halves(vectors: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((2, length), dtype=np.int64)
        for x in vectors:
            total += [(x >> 26).sum(axis=0), (x & (2**26 - 1)).sum(axis=0)]
        return total.ravel()

    upper, lower = _summed(rows, halves, length, "long").reshape(2, length).tolist()
    return [(a << 26) + b for a, b in zip(upper, lower, strict=True)]


def _covariance_product(rows: DataFrame, mean: Whitening) -> Product:
    """Multiplies the columns of a matrix by the covariance of `rows`, in one pass over them."""
    length = len(mean.low)

    def product(basis: np.ndarray) -> np.ndarray:
        def partial(vectors: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros(basis.shape)
            for x in map(mean.centred, vectors):
                total += x.T @ (x @ basis)
            return total.ravel()

        return _summed(rows, partial, length, "double").reshape(basis.shape) / mean.rows

    return product


def _least_eigenvalue(product: Product, length: int, random: np.random.Generator) -> float:
    """About the least eigenvalue, from a few Lanczos steps; rather too small than too large."""
    basis, diagonal, beside = [random.normal(size=length)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(END_STEPS, length)):
        image = product(basis[-1][:, None])[:, 0]
        diagonal.append(image @ basis[-1])
        for _ in range(2):
            image = image - np.stack(basis, axis=1) @ (np.stack(basis) @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(image / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _filtered(product: Product, basis: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times `basis`: of size 1 between `low` and `high`, and growing fast above.

    `image` is the covariance times `basis`, `top` the largest eigenvalue.
    """
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-6 * top)
    degree = max(2, int(math.log(2 * AMPLIFIED) / math.acosh(max((top - middle) / half, 1 + 1e-3))))
    before, now = basis, (image - middle * basis) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (product(now) - middle * now) - before
    return now


def leading_components(product: Product, length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their eigenvectors as columns, to double precision."""
    random = np.random.default_rng(length)
    size = min(length, wanted + GUARD)
    low = _least_eigenvalue(product, length, random) if size < length else 0.0
    basis = np.linalg.qr(random.normal(size=(length, size)))[0]
    for turn in range(ROUNDS + 1):
        image = product(basis)
        inner = basis.T @ image
        values, turned = np.linalg.eigh((inner + inner.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        basis, image = basis @ turned, image @ turned
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max()
        if basis.shape[1] == length or residual <= TOLERANCE * values[0]:
            break
        if turn == ROUNDS - 1:
            basis = np.eye(length)
        else:
            basis = np.linalg.qr(_filtered(product, basis, image, min(low, values[-1]), values[-1], values[0]))[0]
    return values[:wanted], basis[:, :wanted]


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(vec_id, vector) of the rows that can be whitened: no null, and as long as most; of equally common lengths, the longest."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector"))
    rows = written(rows.filter((F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))), "vectors")
    length = rows.groupBy(F.size("vector").alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.filter(F.size("vector") == (length or 0))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of `rows` from `usable_vectors`; none if there are no rows.

    Directions without variance are no components, so there may be fewer than asked for.
    """
    first = rows.first()
    if first is None:
        return None
    length, n = len(first["vector"]), rows.count()
    low, rest = (np.array(x, dtype=np.int64) for x in zip(*(divmod(total, n) for total in _exact_sums(rows, length)), strict=True))
    mean = Whitening(n, low, rest, np.zeros((length, 0)), np.zeros(0), 0.0, 0.0)
    variance = lambda vectors: np.array([sum(((mean.centred(x) ** 2).sum() for x in vectors), 0.0)])
    total = float(_summed(rows, variance, length, "double")[0]) / n
    if not total:
        return mean
    product = _covariance_product(rows, mean)
    values, basis = leading_components(product, length, min(components, length))
    some = values > values[0] * length * np.finfo(float).eps
    values, basis = values[some], basis[:, some]
    scaled = basis / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()
    return mean._replace(components=basis, variances=values, total_variance=total, identity_error=float(error))


def whitened(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per row of `rows` and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    `n` is the number of fitted vectors. `deviation` is the exact squared distance of n times the vector from the sum of
    them, or null where that is no 64-bit number. `explained` is the component's share of the total variance,
    `identity_error` the largest difference between the covariance of the whitened vectors and the identity.
    """
    names = "vec_id, component, n, deviation, whitened, explained, identity_error".split(", ")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.components / np.sqrt(model.variances)
        k = len(model.variances)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), len(model.low))
            values = model.centred(vectors) @ scaled
            fits = ((model.rows * model.centred(vectors)) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = np.zeros(len(vectors), dtype=np.int64)
            deviation[fits] = ((model.rows * (vectors[fits] - model.low) - model.rest) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(vectors)), k)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(vectors))),
                pa.array(np.full(len(each), model.rows, dtype=np.int64)),
                pa.array(deviation[each], mask=~fits[each]),
                pa.array(values.ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(vectors))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    return rows.select("vec_id", "vector").mapInArrow(project, schema)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Whiten all vectors of whole numbers, such as quantised embeddings, by their own covariance; see `whitened`.

    Rows without an id take part. Left out are null and empty vectors, those with a null entry or one beyond 2**52, and
    those of another length than most. Repeated rows count each. Equal vectors and empty tables give no rows.
    """
    rows = usable_vectors(vectors, vec_id, vector)
    return whitened(rows, fit_whitening(rows, components))
