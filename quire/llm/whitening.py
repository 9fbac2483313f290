"""Embeddings whitened on their principal components.

Entries are put on a grid of 1/1024 first, so counts and sums are exact integers.
Spark sums the products of the centred vectors; tasks pass on one small matrix
each, and these are added up row by row, so only a matrix of the vectors' own
length reaches the driver.  There it is taken apart by spectral divide and
conquer: the polar factor of the covariance minus a shift (found by the QDWH
iteration) tells the directions with more variance than the shift from those with
less, and each side is split again until single components are left.  Every vector
is then projected in place.

Edge cases: null vectors and vectors with a null, NaN or infinite entry are left
out; so are those of another length than most.  Repeated rows and null ids are
treated like any other.  Where all vectors agree in some directions, components
without variance have a null value.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.catalog import table

GRID = 1024
OFFSET = 100_000
COMPONENTS = 8
ROWS_AT_ONCE = 10_000
_EPS = np.finfo(float).eps
_LARGEST = 2.0**52  # grid values beyond it are set to it, so that integers stay exact


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric regular matrix, by dynamically weighted Halley steps."""
    x = a / np.linalg.norm(a)
    low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))  # no singular value of x is smaller
    eye = np.eye(len(a))
    for _ in range(20):
        before = x
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, eye]))
        x = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        if np.linalg.norm(x - before) < 10 * _EPS * len(a):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below a shift; None if no shift parts them."""
    size, scale = len(a), np.linalg.norm(a)
    draw = np.random.default_rng(size)
    middle, mean = np.median(np.diag(a)), np.trace(a) / size
    for shift in (middle, mean, *(mean + scale * draw.uniform(-0.5, 0.5, 50) / np.arange(50, 0, -1))):
        try:
            above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            continue
        rank = round(np.trace(above))
        if not 0 < rank < size:
            continue
        basis = draw.standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(above @ basis)
        both, _ = np.linalg.qr(np.hstack([basis, draw.standard_normal((size, size - rank))]))
        high, low = both[:, :rank], both[:, rank:]
        if np.linalg.norm(low.T @ a @ high) <= 100 * size * _EPS * scale:
            return high, low
    return None


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)

    def take(a: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        alike = np.linalg.norm(a - np.diag(np.diag(a))) <= 4 * _EPS * scale
        parts = None if len(a) == 1 or alike else _split(a)
        if parts is None:  # one direction, or several that are components already
            order = np.argsort(-np.diag(a), kind="stable")[:wanted]
            return [(float(a[i, i]), basis[:, i]) for i in order]
        found: list[tuple[float, np.ndarray]] = []
        for part in parts:
            if len(found) < wanted:
                inner = part.T @ a @ part
                found += take((inner + inner.T) / 2, basis @ part, wanted - len(found))
        return found

    found = take(covariance, np.eye(len(covariance)), count)
    return np.array([value for value, _ in found]), np.stack([vector for _, vector in found], axis=1)


@dataclass
class Whitening:
    """What ``fit`` learned: how many vectors, their sums, and the leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def white(self, x: np.ndarray) -> np.ndarray:
        """``x`` on each component, in units of its standard deviation; NaN without variance."""
        used = self.values > len(self.sums) * _EPS * max(self.total, _EPS)
        return self.centred(x) @ self.vectors / np.sqrt(np.where(used, self.values, np.nan))

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared, exact; None if it exceeds 64 bits."""
        apart = self.n * x.astype(object) - self.sums if self.n * _span(x, self.sums, self.n) >= 2**31 else self.n * x - self.sums
        squares = (apart * apart).sum(axis=1).tolist()
        return [value if value < 2**63 else None for value in squares]


def _span(x: np.ndarray, sums: np.ndarray, n: int) -> float:
    """A bound of the distances from the mean, with room for a sum over all dimensions."""
    return float(np.abs(x - sums / n).max(initial=0) + 1) * np.sqrt(max(x.shape[1], 1))


def usable(embeddings: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector is whole, finite and of the most frequent length, and that length."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = embeddings.where(embeddings[column].isNotNull() & F.forall(embeddings[column], finite))
    length = F.size(whole[column])
    most = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = most["length"] if most else 0
    return whole.where(length == size), size


def on_grid(column: pa.Array, size: int) -> np.ndarray:
    """A column of vectors as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)
    return np.clip(np.floor(GRID * values), -_LARGEST, _LARGEST).astype(np.int64) + OFFSET


def _summed(rows: DataFrame, column: str, size: int, matrix: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``matrix(x)`` over all vectors; every task passes on one matrix, row by row."""
    names = ["i", "row"]
    arrow = pa.list_(pa.int64() if kind == "bigint" else pa.float64())

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = matrix(on_grid(batch.column(0).slice(i, ROWS_AT_ONCE), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), arrow)], names=names)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = row.values.to_numpy(zero_copy_only=False)
                total[i] = total[i] + values if i in total else values.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), arrow)], names=names)

    schema = f"i bigint, row array<{kind}>"
    parts = rows.select(rows[column]).mapInArrow(partial, schema)
    found = parts.repartition("i").mapInArrow(added, schema).collect()
    return np.array([r.row for r in sorted(found, key=lambda r: r.i)])


def fit(rows: DataFrame, size: int, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``rows``, whose vectors all have length ``size``; None without rows."""
    ones = lambda x: np.append(x.sum(axis=0), len(x))[None, :]
    counted = _summed(rows, column, size, ones, "bigint") if size else np.zeros((0, 1))
    if not len(counted):
        return None
    n, sums = int(counted[0, -1]), counted[0, :-1]
    model = Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        y = model.centred(x)
        return y.T @ y

    covariance = _summed(rows, column, size, products, "double") / n
    values, vectors = leading_components((covariance + covariance.T) / 2, min(components, size))
    model = Whitening(n, sums, values, vectors, float(np.trace(covariance)))

    def white_products(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([model.white(x), np.ones(len(x))])
        return y.T @ y

    found = _summed(rows, column, size, white_products, "double") / n
    white = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    errors = np.abs(white - np.eye(len(white)))
    return Whitening(n, sums, values, vectors, model.total, float(np.nanmax(errors, initial=0.0)))


def whiten(embeddings: DataFrame, *keep: Column, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The columns ``keep`` of every usable row with component, n, deviation, whitened, explained, identity_error."""
    rows, size = usable(embeddings, column)
    model = fit(rows, size, column, components)
    chosen = rows.select(F.struct(*keep).alias("kept"), rows[column])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows if model else 0, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                x = on_grid(part.column(1), size)
                white = pa.array(model.white(x).ravel(), from_pandas=True)
                values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(model.values), white)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.deviation(x), pa.int64()), values], names=["kept", "deviation", "white"]
                )

    kind = chosen.schema["kept"].dataType.simpleString()
    found = chosen.mapInArrow(run, f"kept {kind}, deviation bigint, white array<double>")
    shares = [value / model.total if model.total else 0.0 for value in model.values.tolist()] if model else []
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return found.select("kept", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "kept.*",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row of ``embeddings`` on the eight leading components of them all."""
    rows = table(spark, data_dir, "embeddings")
    return whiten(rows, rows["vec_id"])
