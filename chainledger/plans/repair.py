"""Correcting stored transactions that an earlier load got wrong.

The stored table is kept in hash buckets, so a correction rewrites only the buckets that hold
wrong rows; all other files stay as they are.  Every changed value goes to a log first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger import schemas
from chainledger.plans.ingest import normalise_hash
from chainledger.session import cut_lineage
from chainledger.sources.blocks import SQL_DECODED, decoded_transactions
from chainledger.streaming.snapshots import BUCKETS, AppendTable, SnapshotTable

#: Columns that are corrected, and whether they hold addresses, whose case doesn't matter.
CHECKED = {"block_number": False, "from_address": True, "to_address": True, "value": False, "gas_price": False}
CHANGES = T.StructType([T.StructField(c, T.StringType()) for c in ("hash", "column", "old", "new")])


def stored_table(spark: SparkSession, root: str) -> SnapshotTable:
    """The stored transactions under ``root``, in buckets by hash."""
    return SnapshotTable(spark, f"{root}/transactions", schemas.STORED_TRANSACTIONS, BUCKETS)


def change_log(spark: SparkSession, root: str) -> AppendTable:
    """Hash, column, old and new value of everything that was ever corrected under ``root``."""
    return AppendTable(spark, f"{root}/changes", CHANGES)


def corrections(stored: DataFrame, blocks: DataFrame) -> DataFrame:
    """Stored rows that differ from the landed blocks: the corrected row and what changed in it (``changes``)."""
    landed = decoded_transactions(blocks).select(
        normalise_hash(F.col("tx_hash")).alias("_hash"), *(F.col(c).alias(f"_{c}") for c in CHECKED))
    both = stored.withColumn("_hash", normalise_hash(F.col("hash"))).join(landed, "_hash")
    differs = {c: ~(F.lower(c) if address else F.col(c)).eqNullSafe(F.col(f"_{c}")) for c, address in CHECKED.items()}
    changes = F.array_compact(F.array(*(
        F.when(wrong, F.struct("hash", F.lit(c).alias("column"), F.col(c).cast("string").alias("old"), F.col(f"_{c}").cast("string").alias("new")))
        for c, wrong in differs.items())))
    right = {c: F.when(wrong, F.col(f"_{c}")).otherwise(F.col(c)) for c, wrong in differs.items()}
    return both.withColumn("changes", changes).filter(F.size("changes") > 0).select(
        *(right.get(f.name, F.col(f.name)).alias(f.name) for f in schemas.STORED_TRANSACTIONS), "changes")


def repair_stored_transactions(spark: SparkSession, blocks: DataFrame, root: str) -> DataFrame:
    """Give wrong stored rows under ``root`` the landed blocks' values; returns the table, with what was ``corrected``.

    A second run finds nothing to correct and logs nothing.  A run that failed after writing its log
    can be repeated: the log of a version is written once.  One writer at a time.
    """
    table = stored_table(spark, root)
    wrong = cut_lineage(corrections(table.read(), blocks))
    if not wrong.isEmpty():
        version = table.newest() + 1
        change_log(spark, root).append(version, wrong.select(F.inline("changes")))
        table.upsert(version, wrong, ["hash"])
    marks = wrong.select("hash", F.lit(True).alias("corrected"))
    return table.read().join(marks, "hash", "left").fillna(False, ["corrected"])


# Reference SQL (DuckDB): the stored table after the repair.
REPAIR_STORED_TRANSACTIONS_SQL = f"""
WITH d AS ({SQL_DECODED}),
j AS (SELECT s.*, d.* RENAME (block_number AS n, from_address AS f, to_address AS t, value AS v, gas_price AS g)
      FROM stored_transactions s
      LEFT JOIN d ON d.tx_hash = CASE WHEN starts_with(lower(hash), '0x') THEN lower(hash) ELSE '0x' || lower(hash) END)
SELECT hash, CASE WHEN tx_hash IS NULL THEN block_number ELSE n END AS block_number,
       CASE WHEN tx_hash IS NULL OR lower(from_address) = f THEN from_address ELSE f END AS from_address,
       CASE WHEN tx_hash IS NULL OR lower(to_address) IS NOT DISTINCT FROM t THEN to_address ELSE t END AS to_address,
       CASE WHEN tx_hash IS NULL THEN value ELSE v END AS value, CASE WHEN tx_hash IS NULL THEN gas_price ELSE g END AS gas_price,
       tx_hash IS NOT NULL AND (block_number <> n OR value <> v OR gas_price <> g OR lower(from_address) <> f
                                OR lower(to_address) IS DISTINCT FROM t) AS corrected
FROM j
"""
