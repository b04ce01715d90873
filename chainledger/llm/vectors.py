"""Reading vectors from Arrow batches and adding up over them, shared by the operators on vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.batches import bounded_sample


def by_length(vectors: DataFrame, search: Callable[[int], DataFrame], schema: str) -> DataFrame:
    """``search(size)`` for each length of the vectors, as only vectors of one length can be compared."""
    sizes = vectors.filter(F.size("embedding") > 0).select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()
    return reduce(DataFrame.unionByName, [search(row["n"]) for row in sizes] or [vectors.sparkSession.createDataFrame([], schema)])


def query_parts(vectors: DataFrame, every: int, block: int) -> int:
    """Parts of at most about ``block`` of the queries, the vectors whose id is divisible by ``every``."""
    return max(1, -(-vectors.filter(F.col("vec_id") % every == 0).count() // block))


def in_part(rows: DataFrame, parts: int) -> DataFrame:
    """Each query in one ``part``."""
    return rows.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(parts)).cast("int"))


def in_every_part(rows: DataFrame, parts: int) -> DataFrame:
    """Each vector once for every ``part`` of the queries."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def usable(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (as double) of a batch ``(vec_id, embedding)`` that are whole and finite."""
    right = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False)
    ids, rows = batch.column(0).filter(right), batch.column(1).filter(right)
    matrix = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    finite = np.isfinite(matrix).all(axis=1) & np.asarray(ids.is_valid())
    return ids.filter(pa.array(finite)).to_numpy(zero_copy_only=False).astype(np.int64), matrix[finite]


def sample(vectors: DataFrame, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a bounded sample, as arrays on the driver."""
    table = bounded_sample(vectors.filter(F.size("embedding") == size), "vec_id", rows).toArrow()
    parts = [usable(b, size) for b in table.to_batches()]
    return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else (
        np.empty(0, np.int64), np.empty((0, size)))


def packed(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(matrix)]


def unpacked(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """The rows that ``packed`` made."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def whole(vectors: DataFrame, scale: int, shift: int = 0, limit: int = 1 << 31) -> DataFrame:
    """``(vec_id, vector)``: every component x as the integer floor(scale * x) + shift.

    Vectors that are null, empty or hold null or non-finite components are left out.  A result of ``limit`` or
    more in size is an error, as sums and products of such numbers would not fit 64 bits.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.filter((F.size("x") > 0) & F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    number = lambda x: F.floor(x * F.lit(float(scale))) + F.lit(shift)
    fits = F.forall("x", lambda x: F.abs(x) * F.lit(float(scale)) < F.lit(float(limit - abs(shift))))
    return rows.select("vec_id", F.when(fits, F.transform("x", number)).otherwise(
        F.raise_error(F.concat(F.lit("components too large in vector "), F.col("vec_id").cast("string")))).alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the flat arrays ``part(batch)`` over all batches: added up within tasks first, then by position.

    Only the sum itself reaches the driver, so its size must not depend on the number of rows.
    """
    dtype = np.int64 if kind == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = sum((part(batch) for batch in batches if batch.num_rows), start=np.zeros(1, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([mine.astype(dtype)])], ["part"])

    sums = rows.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(
        F.sum("value").alias("value")).orderBy("at").toArrow()
    return sums["value"].to_numpy()
