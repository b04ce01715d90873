"""Exact top-k search by inner product with cover trees over queries and data.

Data is dealt to balls around a few sampled centres.  A lower bound of each
query's k-th score, from a sample of the data, rules out balls that cannot hold
a better one.  In each remaining block of a ball a cover tree of the data and
one of the queries are walked together: a pair of nodes is left out when their
centres and radii bound every product below the worst k-th score in the query
node.  Nothing else is left out, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm import vectors as v
from chainledger.llm.batches import map_batches
from chainledger.llm.neighbours import ranked

#: Balls that the data is dealt to, and vectors in one block of a ball.
CENTRES, BLOCK = 12, 20_000
#: Rows that give the first lower bounds.
FIRST_ROWS = 6000
#: Rows in a leaf of a cover tree.
LEAF = 512
#: Components are multiplied by this and rounded down before the search.
SCALE = 64
FOUND = "query_id long, rank int, vec_id long, score long"


@dataclass
class Node:
    """Points within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node:
    """Cover ``rows`` by separated centres at half the radius, and so on down to leaves.

    Where half the radius would take more centres than there are leaves to
    fill, the cover stays coarser; every node still holds its true radius.
    """
    centre = points[rows[0]]
    gaps = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(centre, float(gaps.max()), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest = np.zeros(len(rows), np.int64)
    count = 1
    while count < max(2, min(32, 2 * len(rows) // leaf)) and gaps.max() > node.radius / 2 or count < 2:
        far = np.linalg.norm(points[rows] - points[rows[int(gaps.argmax())]], axis=1)
        nearest[far < gaps] = count
        gaps = np.minimum(gaps, far)
        count += 1
    node.children = [cover_tree(points, rows[nearest == c], leaf) for c in range(count)]
    return node


class Search:
    """Best ``k`` rows of ``data`` for each query, no worse than the query's ``floor``."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.data, self.query_ids, self.queries, self.k = ids, data, query_ids, queries, k
        self.worst = floors.astype(np.float64)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64))] * len(queries)

    def run(self) -> None:
        self.pair(cover_tree(self.queries, np.arange(len(self.queries)), 128), cover_tree(self.data, np.arange(len(self.data))))

    def pair(self, q: Node, d: Node) -> None:
        bound = (q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius
                 + q.radius * d.radius)
        if bound * (1 + 1e-9) + 1e-6 < self.worst[q.rows].min():
            return
        if d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -float(q.centre @ c.centre)):
                self.pair(q, child)
        elif q.children:
            for child in q.children:
                self.pair(child, d)
        else:
            self.compare(q.rows, d.rows)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        for first in range(0, len(rows), 4096):
            part = rows[first:first + 4096]
            scores = self.queries[queries] @ self.data[part].T
            good = scores >= self.worst[queries][:, None]
            for n in np.flatnonzero(good.any(axis=1)):
                query, new = queries[n], np.flatnonzero(good[n])
                new = new[self.ids[part[new]] != self.query_ids[query]]
                score = np.concatenate([self.best[query][0], scores[n][new]])
                ids = np.concatenate([self.best[query][1], self.ids[part[new]]])
                order = np.lexsort((ids, -score))[:self.k]
                self.best[query] = score[order], ids[order]
                if len(order) == self.k:
                    self.worst[query] = max(self.worst[query], score[order[-1]])


def search(vectors: DataFrame, every: int, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each id divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(64 x), so scores are whole numbers.  They are exact while they stay
    below 2^53.  Vectors that are null or hold null or non-finite components
    take no part.  Only vectors of one length are compared.  Equal scores go to
    the smaller id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return v.by_length(vectors, lambda size: _search(vectors, size, every, k), FOUND)


def _search(vectors: DataFrame, size: int, every: int, k: int) -> DataFrame:
    """``search`` among the vectors with ``size`` components."""
    first_ids, first = v.sample(vectors, size, FIRST_ROWS)
    if not len(first):
        return vectors.sparkSession.createDataFrame([], FOUND)
    first = np.floor(first * SCALE)
    centres = np.unique(first, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CENTRES, len(centres))).astype(int)]

    def deal(batch: pa.RecordBatch) -> dict:
        ids, matrix = v.usable(batch, size)
        matrix = np.floor(matrix * SCALE)
        far = np.square(matrix[:, None] - centres[None]).sum(2) if len(matrix) else np.empty((0, len(centres)))
        ball = far.argmin(1)
        return {"ball": ball, "radius": np.sqrt(far[np.arange(len(ball)), ball]), "vec_id": ids, "vector": v.packed(matrix), "floor": [None] * len(ids)}

    dealt = map_batches(vectors, deal, "ball int, radius double, vec_id long, vector binary, floor double")
    balls = dealt.groupBy("ball").agg(F.max("radius").alias("radius"), F.count("*").alias("n")).collect()  # a row for each centre
    numbers = np.array([b["ball"] for b in balls])
    radii = np.array([b["radius"] for b in balls])
    blocks = {b["ball"]: -(-b["n"] // BLOCK) for b in balls}

    def ask(batch: pa.RecordBatch) -> dict:
        ids, matrix = v.usable(batch, size)
        matrix = np.floor(matrix * SCALE)
        out: dict = {c: [] for c in ("ball", "vec_id", "vector", "floor")}
        scores = matrix @ first.T
        scores[ids[:, None] == first_ids[None]] = -np.inf
        floors = np.partition(scores, -k, axis=1)[:, -k] if len(first) > k else np.full(len(ids), -np.inf)
        reach = matrix @ centres[numbers].T + np.linalg.norm(matrix, axis=1)[:, None] * radii[None]
        for n, m in zip(*np.nonzero(reach * (1 + 1e-9) + 1e-6 >= floors[:, None])):
            for c, x in zip(out, (numbers[m], ids[n], matrix[n].tobytes(), floors[n])):
                out[c].append(x)
        return out

    asked = map_batches(vectors.filter(F.col("vec_id") % every == 0), ask, "ball int, vec_id long, vector binary, floor double")
    of = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), of[F.col("ball")] - 1)))
    data = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), of[F.col("ball")]).cast("int"))

    def compare(data: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict = {"query_id": [], "vec_id": [], "score": []}
        if data.num_rows and asked.num_rows:
            found = Search(data["vec_id"].to_numpy(), v.unpacked(data["vector"]), asked["vec_id"].to_numpy(),
                           v.unpacked(asked["vector"]), asked["floor"].to_numpy(), k)
            found.run()
            for query, (scores, ids) in zip(found.query_ids.tolist(), found.best):
                out["query_id"] += [query] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    parts = v.query_parts(vectors, every, BLOCK)
    group, columns = ("ball", "block", "part"), ("ball", "block", "part", "vec_id", "vector", "floor")
    found = v.in_every_part(data, parts).select(*columns).groupBy(*group).cogroup(
        v.in_part(asked, parts).select(*columns).groupBy(*group)).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    return ranked(found, F.desc("score"), k)
