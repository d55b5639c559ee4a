"""Whitening of embeddings: project vectors on their main directions, each with unit variance.

Vectors are scaled to integers first, so that copies are equal to the last bit. The directions
come from the distinct vectors by shifted CholeskyQR:

1. The distinct vectors are stored once; their sums per dimension give the centre.
2. A pass over them adds up the Gram matrix of the centred rows. Its Cholesky factor R, taken
   after a small shift of the diagonal, turns the rows into nearly orthogonal ones by a
   triangular solve. Further passes do the same with the rows solved so far, without a shift,
   until the Gram matrix is the identity. The product of all factors R is that of a QR
   decomposition of the centred vectors, which none of the passes ever holds.
3. The singular value decomposition of that product, as small as one Gram matrix, gives the
   directions and their variances.

Dimensions that are constant, or sums of others, have no orthogonal row of their own. They
are left out of the passes and put back into the last factor.

Tasks hold one batch of vectors and a few square matrices of the number of dimensions; Spark's
driver holds the same matrices.

Defined cases: vectors that are NULL, empty or hold NULL or non-finite entries take no part; all
others must have the same number of dimensions; repeated rows are returned one by one but count once
in the fit; extra columns are ignored; directions without variance are not returned, so an
empty table or a single vector gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.storage import stored

# Part of a dimension's variance that must be left after its share in others, or it is their sum.
DEPENDENT = 1e-11


@dataclass(frozen=True)
class WhitenSettings:
    scale: int = 256           # steps per unit of an entry
    components: int = 4
    passes: int = 6            # after which orthogonal rows have failed


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, sums, directions and variances."""

    count: int
    sums: tuple[int, ...]
    directions: np.ndarray     # one column per direction
    variances: np.ndarray
    total_variance: float
    identity_error: float


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and the integer entries, packed, of every usable vector."""
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where(usable).select("vec_id", entries.alias("entries"))

    def pack(batches):
        for batch in batches:
            packed = [np.asarray(x.values, np.int64).tobytes() for x in batch.column("entries")]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())],
                                             names=["vec_id", "packed"])
    return whole.mapInArrow(pack, "vec_id long, packed binary")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The packed vectors of a batch, one per row."""
    packed = batch.column("packed").to_pylist()
    return np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), -1)


def gram(distinct: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Product of all rows, transposed, with themselves; `rows_of` makes them from integer vectors."""
    upper = np.triu_indices(size)

    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(matrix(batch))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0])), pa.int32()), pa.array(total[upper])], names=["cell", "value"])
    sums = distinct.select("packed").mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    result = np.zeros((size, size))
    for cell, value in sums.collect():  # one row per cell of the matrix
        result[upper[0][cell], upper[1][cell]] = result[upper[1][cell], upper[0][cell]] = value
    return result


def exact_sums(distinct: DataFrame, size: int) -> list[int]:
    """Sum of each dimension, exact at any size."""
    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), pa.array(matrix(batch).sum(0))], names=["dimension", "value"])
    sums = distinct.select("packed").mapInArrow(add, "dimension int, value long").groupBy("dimension").agg(
        F.sum(F.col("value").cast("decimal(38,0)")))
    found = dict(sums.collect())  # one row per dimension
    return [int(found[i]) for i in range(size)]


def independent(products: np.ndarray) -> np.ndarray:
    """Dimensions that are not sums of others, by a Cholesky decomposition that takes the largest rest first."""
    scale = np.sqrt(np.maximum(np.diag(products), 1e-300))
    left = products / scale / scale[:, None]
    left[:, np.diag(products) <= 0] = 0
    chosen = []
    while len(chosen) < len(left):
        rest = np.diag(left).copy()
        rest[chosen] = 0
        best = int(rest.argmax())
        if rest[best] <= DEPENDENT:
            break
        chosen.append(best)
        left = left - np.outer(left[:, best], left[best]) / rest[best]
    return np.sort(np.array(chosen, np.int64))


def orthogonal_factor(distinct: DataFrame, centred: Callable[[np.ndarray], np.ndarray], count: int,
                      size: int, passes: int) -> np.ndarray:
    """R of a QR decomposition of all centred rows, by shifted CholeskyQR."""
    products = gram(distinct, centred, size)
    kept = independent(products)
    if not len(kept):
        return np.zeros((0, size))
    # The other dimensions as sums of those kept.
    spread = np.linalg.lstsq(products[np.ix_(kept, kept)], products[kept], rcond=None)[0]
    spread[:, kept] = np.eye(len(kept))
    n = len(kept)
    current = products[np.ix_(kept, kept)]
    # Large enough for the rounding errors of a sum of `count` rows.
    shift = 11 * (count * n + n * (n + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(current, 2)
    factor = np.eye(n)
    for turn in range(passes):
        step = np.linalg.cholesky(current + (shift if turn == 0 else 0) * np.eye(n)).T
        factor = step @ factor
        solve = np.linalg.inv(factor)
        current = gram(distinct, lambda x, solve=solve: centred(x)[:, kept] @ solve, n)
        if np.abs(current - np.eye(n)).max() < 1e-12 * n:
            return factor @ spread
    return np.linalg.cholesky(current).T @ factor @ spread


def fit(vectors: DataFrame, settings: WhitenSettings = WhitenSettings()) -> Whitening:
    """Directions and variances of packed integer vectors (column `packed`), each distinct one counted once."""
    distinct = stored(vectors.select("packed").distinct(), "distinct")
    lengths = distinct.agg(F.count(F.lit(1)), F.min(F.length("packed")), F.max(F.length("packed"))).first()
    count, size = lengths[0], (lengths[2] or 0) // 8
    if lengths[1] != lengths[2]:
        raise ValueError(f"vectors have between {lengths[1] // 8} and {size} dimensions")
    if not size:
        return Whitening(count, (), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    sums = exact_sums(distinct, size)
    centre = np.array([s / count for s in sums])
    centred = lambda x: x - centre
    factor = orthogonal_factor(distinct, centred, count, size, settings.passes)
    _, singular, directions = np.linalg.svd(factor, full_matrices=False)
    variances = singular ** 2 / count
    used = int((variances[:settings.components] > 0).sum())
    whiten = directions[:used].T / np.sqrt(variances[:used])
    error = np.abs(gram(distinct, lambda x: centred(x) @ whiten, used) / count - np.eye(used)).max() if used else 0.0
    return Whitening(count, tuple(sums), directions[:used].T, variances[:used], float(variances.sum()), float(error))


def deviations(rows: np.ndarray, count: int, sums: tuple[int, ...]) -> list[int]:
    """Sum over dimensions of (count * x - sum) squared, exact: in whole numbers of any size."""
    reach = max(int(np.abs(rows).max(initial=0)) * count + max(map(abs, sums)), 1)
    kind = np.int64 if reach * reach * len(sums) < 2 ** 63 else object
    gaps = rows.astype(kind) * count - np.array(sums, kind)
    return (gaps * gaps).sum(1).tolist()


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, component (from 1), whitened and deviation of every packed vector and direction.

    `deviation` is a vector's squared distance from the centre times the squared number of
    distinct vectors, which is a whole number.
    """
    used = len(model.variances)
    centre = np.array([s / model.count for s in model.sums])
    matrix_of = model.directions / np.sqrt(model.variances)

    def run(batches):
        for batch in batches:
            if not batch.num_rows or not used:
                continue
            rows = matrix(batch)
            values = (rows - centre) @ matrix_of
            deviation = deviations(rows, model.count, model.sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(rows)), used))),
                 pa.array(np.tile(np.arange(1, used + 1), len(rows)), pa.int32()), pa.array(values.ravel()),
                 pa.array([d for d in deviation for _ in range(used)], pa.decimal128(38, 0))],
                names=["vec_id", "component", "whitened", "deviation"])
    return vectors.mapInArrow(run, "vec_id long, component int, whitened double, deviation decimal(38,0)")


def whiten_embeddings(vectors: DataFrame, settings: WhitenSettings = WhitenSettings()) -> DataFrame:
    """Every usable vector on its main directions.

    `vectors` has vec_id and embedding. Returns vec_id, component, n (distinct vectors), deviation,
    whitened, explained (the direction's share of all variance) and identity_error (how far the
    whitened vectors' covariance is from the identity).
    """
    packed = integer_vectors(vectors, settings.scale)
    model = fit(packed, settings)
    explained = F.lit(None).cast("double")
    for k, variance in enumerate(model.variances):
        explained = F.when(F.col("component") == k + 1, float(variance / model.total_variance)).otherwise(explained)
    return whiten(packed, model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
