"""Centroid clustering with distance bounds from rotated coordinates.

Vectors are rotated to their principal axes once.  Each is stored with its leading rotated coordinates and the
norm of the rest.  The distance between two vectors in the leading coordinates, plus the squared difference of
the two norms, can't exceed their squared distance, so most centroids are ruled out by a few coordinates.  Those
that remain are compared in integers, and only integers decide: the rotation never changes a result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm import vectors as v
from chainledger.llm.batches import bounded_sample, map_batches, stored

#: Rotated coordinates that are stored for each vector, and vectors that the rotation is fitted on.
LEADING, SAMPLE = 16, 5000
#: Squared distances of smaller components fit 64 bits.
LIMIT = 1 << 27
SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Rotation:
    """Principal axes of a sample; any rotation gives right bounds, a fitted one gives tight ones."""

    def __init__(self, sample: np.ndarray):
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :LEADING]

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the norm of what they leave out."""
        centred = data - self.mean
        leading = centred @ self.axes
        return leading, np.linalg.norm(centred - leading @ self.axes.T, axis=1)


def nearest(data: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row and its squared distance; ties go to the smaller number."""
    near, left = rotation(centroids)
    bounds = np.stack([np.square(leading - n).sum(1) + np.square(rest - r) for n, r in zip(near, left)], axis=1)
    # Rounding can raise a bound by no more than this.
    sizes = np.square(leading).sum(1) + np.square(rest), np.square(near).sum(1) + np.square(left)
    bounds -= 1e-10 * (sizes[0][:, None] + sizes[1][None])
    cluster = bounds.argmin(axis=1)
    distance = np.square(data - centroids[cluster]).sum(1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        exact = np.square(data[rows] - centroid).sum(1)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (number < cluster[rows])
        cluster[rows[better]], distance[rows[better]] = number, exact[better]
    return cluster, distance


def cluster(vectors: DataFrame, size: int = 64, scale: int = 64, count: int = 16, rounds: int = 3) -> DataFrame:
    """The centroid that each vector ends at, after ``rounds`` of moving the centroids to their vectors' means.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as floor(scale * x).  Vectors take part
    if they have ``size`` components, none of them null or non-finite.  The first centroids are the ``count``
    vectors with the smallest SHA-256 of ``1:<vec_id>``, all of them if there are fewer.  A mean is rounded down;
    a centroid without vectors stays.  Repeated rows each count and are returned.  Other columns are left out; an
    empty table gives no rows.  Components of 2^27 or more after scaling are an error.
    """
    whole = v.whole(vectors.filter(F.size("embedding") == size), scale, limit=LIMIT)
    first = whole.withColumn("_order", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)).orderBy(
        F.asc_nulls_last("_order"), "vector").limit(count).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    centroids = np.array([row["vector"] for row in first], np.int64)
    rotation = Rotation(v.matrix(bounded_sample(whole, "vec_id", SAMPLE).toArrow()["vector"].combine_chunks()).astype(np.float64))

    def rotate(batch: pa.RecordBatch) -> dict:
        leading, rest = rotation(v.matrix(batch["vector"]))
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "leading": list(leading), "rest": rest}

    rotated = stored(map_batches(whole, rotate, "vec_id long, vector array<long>, leading array<double>, rest double"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = v.matrix(batch["vector"])
        return data, *nearest(data, v.matrix(batch["leading"]), batch["rest"].to_numpy(), centroids, rotation)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        data, number, _ = assigned(batch)
        out = np.zeros((len(centroids), 1 + size), np.int64)
        np.add.at(out, number, np.column_stack([np.ones(len(data), np.int64), data]))
        return out.ravel()

    for _ in range(rounds):
        found = v.total(rotated, sums, "long").reshape(len(centroids), -1)
        some = found[:, 0] > 0
        centroids = np.where(some[:, None], found[:, 1:] // np.maximum(found[:, :1], 1), centroids)

    def result(batch: pa.RecordBatch) -> dict:
        _, number, distance = assigned(batch)
        return {"vec_id": batch["vec_id"], "cluster": number, "distance": distance}

    ended = stored(map_batches(rotated, result, "vec_id long, cluster int, distance long"), "clustered-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in ended.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return ended.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
