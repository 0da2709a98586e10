"""Whitening of embeddings: uncorrelated directions, each with unit variance.

The centred rows are never multiplied with each other.  Blocks of them are
reduced by QR, and their triangular factors again, until one small factor R is
left, with the singular values and right singular vectors of all rows.  R is
brought to two diagonals by Householder reflections, the differential qd
algorithm with shifts finds its singular values to high relative accuracy, and
a twisted factorisation for each gives its direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.product_search import finite, in_steps, matrix
from lendwise.llm.storage import written
from lendwise.sources.tables import read_table

EPS = float(np.finfo(float).eps)
TINY = 1e-300
#: Triangular factors combined at a time.
FACTORS = 16
#: Directions with less than this share of the largest variance have none but rounding errors.
NO_SPREAD = 1e-24
#: Squares are summed in two halves of this many bits, so that they stay exact.
HALF = 24


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections to an upper bidiagonal matrix: its diagonal, the one above, and the right vectors."""

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size > 0 else v

    b, right = r.copy(), np.eye(len(r))
    for k in range(len(r)):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < len(r):
            v = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transformation with a shift; None if the shift exceeds the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for following, off in zip(q[1:], e):
        if d < 0:
            return None
        total = d + off
        new_q.append(total)
        new_e.append(off * (following / total) if total > 0 else 0.0)
        d = following * (d / total if total > 0 else 1.0) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix by dqds, largest first."""
    found: list[float] = []
    # Blocks between zeros above the diagonal, each with the shifts taken from it so far.
    blocks = [(list(diagonal**2), list(above**2), 0.0)]
    while blocks:
        q, e, taken = blocks.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (taken + min(q[i], q[i + 1]))), None)
            if cut is not None and cut < len(q) - 2:
                blocks.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if len(q) == 1 or cut is not None:
                found.append(taken + q.pop())
                e = e[: max(len(q) - 1, 0)]
                continue
            # The smaller eigenvalue of the last two rows is near the smallest; too large a shift is halved.
            half = (q[-1] + e[-1] + q[-2]) / 2
            shift = q[-1] * q[-2] / (half + math.sqrt(max(half**2 - q[-1] * q[-2], 0.0))) if half > 0 else 0.0
            step = None
            while step is None:
                step = qd_step(q, e, shift)
                taken, shift = taken + (shift if step else 0.0), shift / 2 if shift > EPS * (taken + q[-1]) else 0.0
            q, e = step
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit eigenvectors of B'B for an eigenvalue, best first, each from a factorisation that meets at another row."""
    a, b, size = diagonal**2, above**2, len(diagonal)
    off = diagonal[:-1] * above
    down, up = np.full(size, -value), np.full(size, a[-1] - value)
    low, high = np.zeros(size - 1), np.zeros(size - 1)
    for i in range(size - 1):
        pivot = down[i] + a[i] or TINY
        low[i] = off[i] / pivot
        down[i + 1] = b[i] * (down[i] / pivot) - value
    for i in range(size - 2, -1, -1):
        pivot = b[i] + up[i + 1] or TINY
        high[i] = off[i] / pivot
        up[i] = a[i] * (up[i + 1] / pivot) - value
    for k in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(size)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -low[i] * z[i + 1]
        for i in range(k, size - 1):
            z[i + 1] = -high[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right singular vectors, one to a row."""
    diagonal, above, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)[:components]
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        # Values that agree to many digits share a plane, in which their directions are set at right angles.
        close = [v for v, other in zip(vectors, values) if other - value <= 1e-6 * other]
        best = np.zeros(len(r))
        for z in twisted_vectors(diagonal, above, value):
            for _ in range(2):
                for v in close:
                    z = z - (v @ z) * v
            if np.linalg.norm(z) > np.linalg.norm(best):
                best = z
            if np.linalg.norm(best) > 0.1:
                break
        vectors.append(best / max(np.linalg.norm(best), TINY))
    return values, np.array(vectors).reshape(len(values), len(r)) @ right.T


@dataclass
class Whitening:
    """What whitening learns: number of rows, sums of each component, variances and directions."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """count * row - sums, in whole numbers."""
        return self.count * rows - self.sums


def triangular_factor(rows: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The factor R of the QR decomposition of all centred rows, block by block."""
    width = len(sums)

    def reduce(blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
        r = np.zeros((width, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduce((count * matrix(pa.chunked_array([batch["vector"]]), width) - sums) / count for batch in batches)

    def of_factors(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([reduce(r.values.to_numpy().reshape(width, width) for r in table["r"])])

    factors = rows.select("vector").mapInArrow(of_rows, "r array<double>")
    while True:
        factors = written(factors.withColumn("part", F.monotonically_increasing_id()), "triangular-factors")
        left = factors.count()
        if left == 1:
            return np.array(factors.first()["r"]).reshape(width, width)
        group = F.pmod(F.xxhash64("part"), F.lit(math.ceil(left / FACTORS)))
        factors = factors.groupBy(group).applyInArrow(of_factors, "r array<double>")


def fit_whitening(rows: DataFrame, components: int) -> Whitening:
    """Learn from ``vector``, arrays of equally many whole numbers; there must be a row."""
    summed = rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"), F.count("*").alias("n"))
    sums = sorted(tuple(r) for r in summed.collect())
    count, totals = sums[0][2], np.array([x for _, x, _ in sums], dtype=np.int64)
    r = triangular_factor(rows, count, totals)
    values, directions = principal_directions(r, components)
    return Whitening(count, totals, values / count, directions, float((r**2).sum()) / count)


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """Whitened components of each row, null where there is no spread, and its squared deviation in parts of 2**24."""
    width, spread = len(model.sums), model.variances > NO_SPREAD * max(model.variances.max(), TINY)
    scaled = (model.directions[spread] / np.sqrt(model.variances[spread])[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(matrix(pa.chunked_array([batch["vector"]]), width))
            high, low = np.abs(centred) >> HALF, np.abs(centred) & ((1 << HALF) - 1)
            whitened = (centred / model.count) @ scaled
            parts = [(high * high).sum(axis=1), (2 * high * low).sum(axis=1), (low * low).sum(axis=1)]
            arrays = [batch["key"], *map(pa.array, parts), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "high", "middle", "low", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, high bigint, middle bigint, low bigint, whitened array<double>")


def covariance_error(projected: DataFrame, count: int, size: int) -> float | None:
    """The largest difference between the covariance of whitened rows, which are centred, and the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy().reshape(-1, size)
            products += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(products.ravel())], names=["i", "x"])

    if not size:
        return None
    summed = projected.select("whitened").mapInArrow(run, "i int, x double").groupBy("i").agg(F.sum("x")).collect()
    return max(abs(x / count - (i % (size + 1) == 0)) for i, x in summed)


def whiten(
    vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding", steps: int = 1024, offset: int = 0
) -> DataFrame:
    """Project all vectors on their directions of largest variance, each scaled to variance 1.

    Components count as whole numbers, floor(steps * x) + offset, so that means
    and deviations are exact.  Returns a row for each vector and direction:
    key, component (from 1, largest variance first), n (vectors), deviation
    (the sum of (n x - sum of all x)**2, a decimal), whitened, explained (share
    of the variance) and identity_error, how far the covariance of the whitened
    vectors is from the identity at most.

    Vectors that are null or hold a null or a number that is not finite are
    left out, and so are those whose length is not the most frequent one.
    Repeated rows count each time; a null key stays.  There are no more
    directions than components; one without any spread has whitened null.  An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(finite(F.col(vector)) & (F.size(vector) > 0))
    common = usable.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = usable.filter(F.size(vector) == (common["width"] if common else 0)).select(
        F.col(key).alias("key"), F.transform(in_steps(F.col(vector), steps), lambda x: x + offset).alias("vector")
    )
    kind = vectors.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], columns)
    model = fit_whitening(rows, components)
    projected = written(project(rows, model), "whitened")
    size = int((model.variances > NO_SPREAD * max(model.variances.max(), TINY)).sum())
    error = covariance_error(projected, model.count, size)
    whole = lambda part, bits: F.col(part).cast("decimal(38,0)") * F.lit(1 << bits).cast("decimal(19,0)")
    deviation = (whole("high", 2 * HALF) + whole("middle", HALF) + F.col("low")).cast("decimal(38,0)")
    shares = F.array(*[F.lit(float(v / model.total) if model.total > 0 else None).cast("double") for v in model.variances])
    each = projected.select("key", deviation.alias("deviation"), "whitened", F.posexplode(shares).alias("i", "explained"))
    return each.select(
        F.col("key").alias(key), (F.col("i") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
        F.get("whitened", F.col("i")).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error"),
    )


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight directions of largest variance; a deviation beyond 64 bits is null."""
    whitened = whiten(read_table(spark, data_dir, "embeddings"), offset=100_000)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
