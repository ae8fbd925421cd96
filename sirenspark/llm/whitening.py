"""Whiten embeddings: project them on their main directions, each scaled to variance 1.

The directions are the right singular vectors of the centred vectors. They come
from Golub-Kahan-Lanczos bidiagonalization: every step sends one direction to
the data and gets back the length of its image and the product with the
transposed data, both summed by Spark. A left vector has one entry per row of
the data; it is never stored, but kept as the direction it is the image of. All
state between steps is therefore a few vectors of the embeddings' dimension, and
a lost executor repeats part of one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

COMPONENTS = 8
#: Entries are taken on a grid of this many steps per unit, so that sums are exact in any order.
GRID = 1024
#: Bytes of vectors in a row of the packed table.
BLOCK_BYTES = 4 << 20
#: Error of a direction, as a part of its length, at which the steps end.
PRECISION = 1e-13
#: Standard deviation, as a part of the largest, below which a direction has no variance.
LEAST_DEVIATION = 1e-9

Product = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass
class Directions:
    """Unit vectors as columns, with the singular value of each, from the largest."""

    vectors: np.ndarray
    values: np.ndarray


def _without(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of a vector outside a space with an orthonormal basis; done twice, as rounding leaves a little."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def leading_directions(product: Product, dims: int, most: int, scale: float, seed: int = 11) -> Directions:
    """The ``most`` main right singular vectors of a matrix A with ``dims`` columns.

    ``product(p)`` returns the squared length of Ap and the product of A's
    transpose with Ap. ``scale`` is the matrix's Frobenius norm. Both sequences
    of vectors are fully reorthogonalized. Where a sequence ends early, because
    the matrix has fewer directions, it goes on with a new random one.
    """
    draw = np.random.default_rng(seed)
    none = scale * 1e-14

    def fresh(basis):
        v = _without(draw.standard_normal(dims), basis)
        return v / np.linalg.norm(v)

    right = fresh(np.zeros((dims, 0)))[:, None]
    left, back = np.zeros((dims, 0)), np.zeros((dims, 0))  # left vectors as images of these; A's transpose times them
    diagonal, above = [], []
    while True:
        k = right.shape[1]
        p = right[:, -1]
        for _ in range(2):
            p = p - left @ (back.T @ p)
        squared, z = product(p)
        alpha = float(np.sqrt(squared))
        found = alpha > none
        left = np.column_stack([left, p / alpha if found else np.zeros(dims)])
        back = np.column_stack([back, z / alpha if found else np.zeros(dims)])
        diagonal.append(alpha if found else 0.0)
        rest = _without(back[:, -1], right)
        beta = float(np.linalg.norm(rest))

        _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        if k == dims:
            break
        if k > most and beta > none:
            # How far the next step could still turn each direction.
            last = np.abs((np.diag(diagonal) + np.diag(above, 1)) @ turned.T)[-1] * beta
            squares = values ** 2
            gaps = np.minimum(np.abs(np.diff(squares, prepend=np.inf)), np.abs(np.diff(squares, append=-np.inf)))[:most]
            if (last[:most] <= PRECISION * np.maximum(gaps, none ** 2)).all():
                break
        above.append(beta if beta > none else 0.0)
        right = np.column_stack([right, rest / beta if beta > none else fresh(right)])
    return Directions((right @ turned.T)[:, :most], values[:most])


def _matrix(data: pa.Scalar, dims: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.int64).reshape(-1, dims)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors of equal length as blocks, with their ids and sums. Vectors with a gap are left out."""
    for batch in batches:
        column = batch.column(1)
        sizes = np.where(column.is_valid(), column.value_lengths().fill_null(0), 0)
        entries = column.flatten()
        sound = np.isfinite(entries.fill_null(float("nan")).to_numpy(zero_copy_only=False).astype(np.float64))
        values = np.where(sound, entries.fill_null(0.0).to_numpy(zero_copy_only=False).astype(np.float64), 0.0)
        ends = np.cumsum(sizes)
        faults = np.concatenate([[0], np.cumsum(~sound)])
        whole = (sizes > 0) & (faults[ends] == faults[ends - sizes])
        for dims in np.unique(sizes[whole]).tolist():
            rows = np.flatnonzero(whole & (sizes == dims))
            step = max(1, BLOCK_BYTES // (8 * dims))
            for own in np.split(rows, list(range(step, len(rows), step))):
                at = (ends - sizes)[own][:, None] + np.arange(dims)
                x = np.floor(GRID * values[at]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dims], pa.int32()), pa.array([len(own)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), batch.column(0).take(pa.array(own))),
                     pa.array([x.sum(axis=0)], pa.list_(pa.int64())), pa.array([x.tobytes()], pa.binary())],
                    names=["dims", "n", "ids", "sums", "data"])


def _summed(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dims: int, size: int) -> np.ndarray:
    """Sum of ``measure`` over all blocks: ``size`` numbers, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for data in batch.column(0):
                total += measure(_matrix(data, dims))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size, dtype=np.int32), "value": total})

    out = np.zeros(size)
    for r in blocks.select("data").mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r["place"]] = r["value"]
    return out


def squared_deviations(off: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row of whole numbers."""
    if not off.size or int(np.abs(off).max()) <= isqrt((2 ** 63 - 1) // off.shape[1]):
        return pa.array((off * off).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(x)) for x in (off.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Vectors that are null or empty or hold a null or non-finite entry are left
    out, as are those of another length than most vectors (the longer of equally
    frequent lengths counts). Entries are rounded down to a grid of 1/1024 and
    counted in its steps. Returns id_col, component (from 1, by falling
    variance), n (vectors used), deviation (n squared times the vector's squared
    distance from the mean, exact), whitened, explained (the component's share of
    the variance) and identity_error (largest entry by which the covariance of all
    whitened coordinates differs from the identity). Directions without variance
    are no components, so equal vectors alone give no row. Repeated rows all count.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    packed = ss.materialize(rows.mapInArrow(
        _pack, f"dims int, n bigint, ids array<{id_type}>, sums array<bigint>, data binary"), "vectors")
    out = f"`{id_col}` {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usual = packed.groupBy("dims").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if usual is None:
        return spark.createDataFrame([], out)
    dims, n = usual["dims"], usual["n"]
    blocks = packed.where(F.col("dims") == dims)
    sums = np.zeros(dims, np.int64)
    for r in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).collect():
        sums[r["pos"]] = r["s"]

    def centred(x):
        return (n * x - sums) / n

    def image(p):
        def measure(x):
            a = centred(x)
            t = a @ p
            return np.append(t @ a, t @ t)
        *z, squared = _summed(blocks, measure, dims, dims + 1)
        return squared, np.array(z)

    total = float(_summed(blocks, lambda x: np.array([np.square(centred(x)).sum()]), dims, 1)[0])
    if not total:
        return spark.createDataFrame([], out)
    found = leading_directions(image, dims, min(components, dims), total ** 0.5)
    k = int((found.values > LEAST_DEVIATION * found.values[0]).sum())
    scaled = found.vectors[:, :k] / (found.values[:k] / n ** 0.5)
    explained = found.values[:k] ** 2 / total

    def moments(x):
        t = centred(x) @ scaled
        return np.append(t.T @ t, t.sum(axis=0))

    seen = _summed(blocks, moments, dims, k * k + k) / n
    covariance = seen[:k * k].reshape(k, k) - np.outer(seen[k * k:], seen[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column(0), batch.column(1), strict=True):
                x = _matrix(data, dims)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                     squared_deviations(n * x - sums).take(each), pa.array((centred(x) @ scaled).reshape(-1)),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "data").mapInArrow(project, out)


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """The embeddings table on its eight main directions. A deviation beyond a long is null."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
