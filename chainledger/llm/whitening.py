"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A that no machine holds.  One pass over them gives A's Gram
matrix, which is no larger than a vector squared.  Its Cholesky factor R turns the rows into nearly orthogonal
ones by a triangular solve, and two more passes over the solved rows make them orthogonal to double precision.
A small shift keeps every factorisation possible, also where components depend on each other.  The product of the
factors has the singular values and right singular vectors of A, so a small SVD gives the whitening components
without squaring A's condition number.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm import vectors as v
from chainledger.llm.batches import map_batches, stored

PASSES = 3
#: Directions with less than this share of the largest singular value count as constant.
FLAT = 1e-12
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def cholesky(gram: np.ndarray) -> np.ndarray:
    """An upper triangular R with R'R close to ``gram``, which may be singular."""
    shift = 11 * len(gram) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:  # rounding left an eigenvalue below the shift
            shift *= 100


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, by forward substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for k in range(len(r)):
            out[:, k] = (rows[:, k] - out[:, :k] @ r[:k, k]) / r[k, k]
        rows = out
    return rows


def squares(differences: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row of integers."""
    if len(differences) and int(np.abs(differences).max()) ** 2 * differences.shape[1] >= 1 << 63:
        differences = differences.astype(object)
    return [Decimal(int(x)) for x in np.square(differences).sum(axis=1)]


def whiten(vectors: DataFrame, scale: int = 1024, shift: int = 100_000, components: int = 8) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; each entry c counts as x = floor(scale * c) + shift.  A row of the
    result is a vector and a component, numbered from 1 by falling variance.  ``n`` is the number of vectors,
    ``deviation`` the exact sum of (n x - S)^2 with S the sums of x, ``whitened`` the coordinate, ``explained`` the
    component's share of the variance, and ``identity_error`` how far the covariance of all whitened coordinates is
    from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries are left out.  Repeated rows each count and are
    returned.  Components without variance don't exist, so an empty table, a single vector or only copies of one
    give no rows.  Vectors of several lengths have no common covariance and are an error, as are entries of 2^31
    or more after scaling.
    """
    rows = stored(v.whole(vectors, scale, shift), "whole-vectors")
    spark = rows.sparkSession
    least, size = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if size is None:
        return spark.createDataFrame([], SCHEMA)
    if least != size:
        raise ValueError(f"the vectors have from {least} to {size} components; whiten each length by itself")

    found = v.total(rows, lambda batch: np.append(v.matrix(batch["vector"]).sum(0), batch.num_rows), "long")
    sums, n = found[:-1], int(found[-1])
    mean, rest = np.divmod(sums, n)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (v.matrix(batch["vector"]) - mean) - rest / n  # the first difference is exact

    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        def gram(batch: pa.RecordBatch) -> np.ndarray:
            q = solved(centred(batch), factors)
            return (q.T @ q).ravel()
        product = v.total(rows, gram).reshape(size, size)
        if not product.any():
            return spark.createDataFrame([], SCHEMA)
        factors.append(cholesky((product + product.T) / 2))
    _, singular, axes = np.linalg.svd(np.linalg.multi_dot(factors[::-1]))
    kept = min(components, int((singular > FLAT * singular[0]).sum()))
    project = axes[:kept].T * (np.sqrt(n) / singular[:kept])
    explained = np.square(singular[:kept]) / np.square(singular).sum()

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = np.column_stack([np.ones(batch.num_rows), centred(batch) @ project])
        return (w.T @ w).ravel()

    moment = v.total(rows, moments).reshape(kept + 1, kept + 1) / n
    error = float(np.abs(moment[1:, 1:] - np.outer(moment[0, 1:], moment[0, 1:]) - np.eye(kept)).max())

    def result(batch: pa.RecordBatch) -> dict:
        count = batch.num_rows
        differences = n * (v.matrix(batch["vector"]) - mean) - rest
        return {
            "vec_id": np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), kept), "component": np.tile(np.arange(1, kept + 1), count),
            "n": np.full(count * kept, n), "deviation": [x for x in squares(differences) for _ in range(kept)],
            "whitened": (centred(batch) @ project).ravel(), "explained": np.tile(explained, count),
            "identity_error": np.full(count * kept, error)}

    return map_batches(rows, result, SCHEMA)
