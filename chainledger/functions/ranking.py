"""Global row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted in parallel; each row's
position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits), and a
tiny per-partition count table supplies each partition's offset.

Range partitioning samples its input, and two evaluations of the same plan
may sample differently, so the sorted partitions are materialised once
(a reliable checkpoint in the shared checkpoint folder) before the sizes and
the positions are read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic when a stage is recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__grn_pid", F.spark_partition_id())
        .withColumn("__grn_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS))
    ).checkpoint(eager=True)
    # One row per partition: the offsets are a running total over at most n rows.
    sizes = ordered.groupBy("__grn_pid").agg(F.count(F.lit(1)).alias("__grn_size"))
    offsets = sizes.select(
        "__grn_pid",
        (F.sum("__grn_size").over(Window.orderBy("__grn_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__grn_off"),
    )
    return (
        ordered.join(F.broadcast(offsets), "__grn_pid")
        .withColumn(name, (F.coalesce(F.col("__grn_off"), F.lit(0)) + F.col("__grn_pos") + 1).cast("long"))
        .drop("__grn_pid", "__grn_pos", "__grn_off")
    )
