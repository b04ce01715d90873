"""From a node to the stored transactions in one job that can be stopped at any point.

A load has a folder of its own.  What it fetched and what it decided about each transaction are
published there before the target changes, each by one rename.  Run again, a load goes on with what
it finds: it doesn't fetch twice, and its counts stay those of the first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger import schemas
from chainledger.functions.hexnum import hex_to_long
from chainledger.plans import ingest
from chainledger.sources.blocks import first_landings, storable
from chainledger.sources.rpc import fetch_blocks
from chainledger.streaming.snapshots import SnapshotTable

OUTCOME = T.StructType([
    T.StructField("landed_block", T.LongType()), T.StructField("outcome", T.StringType()), *schemas.STORED_TRANSACTIONS])
REPORT = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("status", T.StringType()),
    *(T.StructField(c, T.LongType()) for c in ("transactions", "quarantined", "already_stored", "stored"))])


def decided(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Every distinct transaction as ``quarantined``, ``already_stored`` or ``stored``, with its row for the target."""
    landings = first_landings(raw)
    rows = ingest.rows_to_store(storable(landings)).join(landings.select(
        ingest.normalise_hash(F.col("tx_hash")).alias("hash"), "landed_block"), "hash", "right")
    seen = target.select(ingest.normalise_hash(F.col("hash")).alias("hash")).distinct().withColumn("_seen", F.lit(True))
    outcome = F.when(F.col("value").isNull(), "quarantined").when(F.col("_seen"), "already_stored").otherwise("stored")
    return rows.join(seen, "hash", "left").withColumn("outcome", outcome)


def fetch_and_store_blocks(spark: SparkSession, start: int, end: int, transport: Callable, target: str, load: str) -> DataFrame:
    """Fetch blocks ``start`` to ``end``, land them, quarantine bad transactions and store the unseen rest in ``target``.

    Returns a row for each block number: ``landed`` or ``missing``, its distinct transactions and what
    became of them.  ``load`` is the folder of this load; a new folder starts a new load, which stores
    nothing that the target has.  One load per target at a time.
    """
    report = SnapshotTable(spark, f"{load}/report", REPORT)
    if report.has(0):
        return report.read()
    landed = SnapshotTable(spark, f"{load}/raw", schemas.BLOCKS)
    landed.publish(0, fetch_blocks(spark, start, end, transport))
    ingest.ensure_target(spark, target)
    outcomes = SnapshotTable(spark, f"{load}/outcomes", OUTCOME)
    outcomes.publish(0, decided(landed.read(), ingest.read_target(spark, target)))

    ingest.append_quarantine(spark, landed.read(), target)
    ingest.append_new_transactions(spark, outcomes.read().filter("outcome = 'stored'"), target)

    kinds = ("quarantined", "already_stored", "stored")
    counts = outcomes.read().groupBy(F.col("landed_block").alias("block_number")).agg(
        F.count("*").alias("transactions"), *(F.count_if(F.col("outcome") == k).alias(k) for k in kinds))
    numbers = landed.read().select(hex_to_long(F.col("number")).alias("block_number"), F.lit("landed").alias("status"))
    report.publish(0, spark.range(start, end + 1).select(F.col("id").alias("block_number")).join(
        numbers, "block_number", "left").join(counts, "block_number", "left").fillna("missing", ["status"]).fillna(0))
    return report.read()


# Reference SQL (DuckDB): the node serves the earliest landing of each block.
def _load_sql() -> str:
    from chainledger.sources.blocks import SQL_BLOCK_TXS, _sql_problem
    return f"""
WITH n AS (SELECT CAST(number::UHUGEINT AS BIGINT) AS n, arg_min(b, (fetched_at, hash, transactions)) AS b FROM blocks b GROUP BY 1),
served AS (SELECT unnest(b) FROM n),
x AS (SELECT tx_hash, landed_block, {_sql_problem("value_text")} IS NOT NULL OR {_sql_problem("gas_text")} IS NOT NULL AS bad,
             row_number() OVER (PARTITION BY tx_hash ORDER BY landed_block, tx_index) AS k
      FROM ({SQL_BLOCK_TXS.replace("FROM blocks b", "FROM served b")})),
s AS (SELECT CASE WHEN starts_with(lower(hash), '0x') THEN lower(hash) ELSE '0x' || lower(hash) END AS h FROM stored_transactions),
c AS (SELECT landed_block, count(*) AS t, count(*) FILTER (bad) AS q, count(*) FILTER (NOT bad AND tx_hash IN (FROM s)) AS o
      FROM x WHERE k = 1 GROUP BY 1)
SELECT r.n AS block_number, CASE WHEN n.n IS NULL THEN 'missing' ELSE 'landed' END AS status, coalesce(t, 0) AS transactions,
       coalesce(q, 0) AS quarantined, coalesce(o, 0) AS already_stored, coalesce(t - q - o, 0) AS stored
FROM (SELECT unnest(range(min(n), max(n) + 1)) AS n FROM n) r LEFT JOIN n ON n.n = r.n LEFT JOIN c ON c.landed_block = r.n
"""


FETCH_AND_STORE_BLOCKS_SQL = _load_sql()
