"""Approximate nearest neighbours with a permutation index.

Each vector is represented by the order of its nearest pivots and posted in the
inverted files of the first of them.  A query visits the files of its own
nearest pivots, ranks what is posted there by the footrule distance between
the two orders, and compares the best share of each file exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.llm import vectors as v
from chainledger.llm.batches import map_batches

PIVOTS = 128
#: Pivots in a representation, inverted files a vector is posted in and files a query visits.
ORDER, POSTS, VISITS = 64, 3, 56
#: Share of each visited file that is compared exactly.
RERANKED = 0.25
#: Vectors in one block of an inverted file, and queries that one task compares with it.
BLOCK = 20_000
FOUND = "query_id long, rank int, vec_id long, score double"


def _orders(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    far = (pivots * pivots).sum(1)[None] - 2 * matrix @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :ORDER].astype(np.int16)


def _nearest(ids: np.ndarray, data: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """The ``k`` nearest rows other than the query's own, ties to smaller ids, by distance in double precision."""
    squares = np.square(data - query).sum(1)
    squares[ids == query_id] = np.inf
    if len(squares) > k:
        near = np.flatnonzero(squares <= np.partition(squares, k - 1)[k - 1])
        ids, squares = ids[near], squares[near]
    best = np.lexsort((ids, squares))[:k]
    best = best[np.isfinite(squares[best])]
    return ids[best], np.sqrt(squares[best])


def search(vectors: DataFrame, every: int, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each id divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, zero
    or hold null or non-finite components take no part.  Vectors of different
    lengths are never neighbours.  Equal distances go to the smaller id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return v.by_length(vectors, lambda size: _search(vectors, size, every, k), FOUND)


def _search(vectors: DataFrame, size: int, every: int, k: int) -> DataFrame:
    """``search`` among the vectors with ``size`` components."""
    # Copies of one vector would be one pivot, so more rows are drawn than are used.
    pivots = np.unique(v.sample(vectors, size, 8 * PIVOTS)[1], axis=0)
    pivots = pivots[np.random.default_rng(1).permutation(len(pivots))[:PIVOTS]]
    schema = "list int, vec_id long, vector binary, pivots binary"

    def posts(number: int):
        def run(batch: pa.RecordBatch) -> dict:
            ids, matrix = v.usable(batch, size)
            some = matrix.any(axis=1)
            ids, matrix = ids[some], matrix[some]
            orders = _orders(matrix, pivots)
            lists = orders[:, :number]
            each = lists.shape[1]
            rows, order = v.packed(matrix), v.packed(orders)
            return {"list": lists.ravel(), "vec_id": np.repeat(ids, each),
                    "vector": [r for r in rows for _ in range(each)], "pivots": [o for o in order for _ in range(each)]}
        return run

    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], FOUND)
    posted = map_batches(vectors, posts(POSTS), schema)
    files = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # a row for each pivot
    posted = posted.join(F.broadcast(files), "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = map_batches(vectors.filter(F.col("vec_id") % every == 0), posts(VISITS), schema)
    asked = asked.join(F.broadcast(files), "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def visit(posted: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict = {"query_id": [], "vec_id": [], "score": []}
        if posted.num_rows and asked.num_rows:
            ids, data, orders = posted["vec_id"].to_numpy(), v.unpacked(posted["vector"]), v.unpacked(posted["pivots"], np.int16)
            depth = orders.shape[1]
            # How far before the end of its order each vector has each pivot; 0 if it isn't there.
            early = np.zeros((len(ids), len(pivots)), np.uint8)
            np.put_along_axis(early, orders.astype(np.int64), np.arange(depth, 0, -1, dtype=np.uint8)[None], 1)
            share = max(2 * k, int(RERANKED * len(ids)))
            for query_id, query, order in zip(asked["vec_id"].to_pylist(), v.unpacked(asked["vector"]), v.unpacked(asked["pivots"], np.int16)):
                kept = slice(None)
                if len(ids) > share:
                    # The footrule distance is a constant less twice this sum.
                    shared = np.minimum(early[:, order], np.arange(depth, 0, -1, dtype=np.uint8)).sum(1, dtype=np.int32)
                    least = -np.partition(-shared, share)[share]
                    kept = np.flatnonzero(shared > least)
                    ties = np.flatnonzero(shared == least)
                    kept = np.concatenate([kept, ties[np.argsort(ids[ties])][:share - len(kept)]])
                found, far = _nearest(ids[kept], data[kept], query_id, query, k)
                out["query_id"] += [query_id] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += far.tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    parts = v.query_parts(vectors, every, BLOCK)
    group, columns = ("list", "block", "part"), ("list", "block", "part", "vec_id", "vector", "pivots")
    found = v.in_every_part(posted, parts).select(*columns).groupBy(*group).cogroup(
        v.in_part(asked, parts).select(*columns).groupBy(*group)).applyInArrow(
        visit, "query_id long, vec_id long, score double")
    return ranked(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), F.col("score"), k)


def ranked(found: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows of each query, numbered from 1; equal scores go to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
