"""Small helpers shared by the text operators: Arrow batches, bounded samples, salted joins."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainledger.session import fresh_dir


#: A part's Python objects and arrays take several times this.
PART_BYTES = 4_000_000


def short_batches(spark: SparkSession) -> None:
    """Send rows to Python a thousand at a time, as texts are long; a setting of the user's own stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn(batch) -> {name: values}`` to each Arrow batch of ``df``; it may return any number of rows.

    Large batches are handed on in parts of about ``PART_BYTES``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    short_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, rows):
                out = fn(batch.slice(first, rows))
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, fn: Callable[..., dict], schema: str) -> DataFrame:
    """``map_batches`` for functions that take each column as a Python list."""
    return map_batches(df, lambda batch: fn(*(column.to_pylist() for column in batch.columns)), schema)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (never over twice as many), picked by a hash of ``key``."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * rows)


def sample_of_each(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Up to ``rows`` rows for each value of ``group``, however rare, picked by a hash of ``key``; for few values."""
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    # Twice the share is drawn first, so that only a bounded number of rows is ranked.
    drawn = df.join(F.broadcast(sizes), group).withColumn("_at", F.xxhash64(key)).filter(
        F.pmod("_at", F.lit(1 << 30)) * F.col("_size") < F.lit(2.0 * rows * (1 << 30)))
    return drawn.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy("_at"))).filter(
        F.col("_rank") <= rows).select(*df.columns)


def salted_join(rows: DataFrame, small: DataFrame, on: str, spread_by: str, salts: int = 32) -> DataFrame:
    """Left-join ``rows`` to one row per key of ``small``, dealing each key's rows to ``salts`` tasks."""
    left = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [on, "_salt"], "left").drop("_salt")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that the planner knows its true size.

    A join with it broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each step as soon as it ends.

    For loops that write every step's result to shared storage; otherwise the
    files of all turns stay on disk until the driver collects garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Memo(dict):
    """Remembers ``fn(key)`` for up to ``limit`` keys, then starts anew; see ``running``."""

    def __init__(self, fn: Callable, limit: int = 200_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.fn(key)
        return value


_running: list[Memo] = []


def running(*memos: Memo) -> None:
    """Called for each batch with the memos of an operator: empties those of other operators.

    One Python process serves several operators in turn, so only the one at work may hold much memory.
    """
    if [id(m) for m in _running] != [id(m) for m in memos]:
        for memo in _running:
            memo.clear()
        _running[:] = memos
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)  # else freed memory stays with the process
