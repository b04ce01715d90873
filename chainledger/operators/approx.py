"""Approximate aggregates: distinct counts (HyperLogLog++), quantiles, heavy hitters.

Sketch aggregates merge partial states map-side, so a hot group costs one
small sketch per task, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, scaled, utc_day, utc_month
from chainledger.operators.common import SQL_CONTRACTS, TRACE_KEY, TX_KEY, interactions, once, sent_to_contracts

# Distinct-count sketches have 2^14 registers: small groups are counted almost
# exactly and large ones to about 0.8%, so every group stays inside 5%.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_wallets(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per day: estimated distinct wallets (HLL++) and the exact number of distinct hashes."""
    return interactions(tx, cfg).groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_address", SKETCH_BITS)).cast("double").alias("approx_wallets"),
        F.count(F.lit(1)).alias("tx_count"))


def approx_distinct_senders_per_contract(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per contract and month: estimated distinct senders, failures included."""
    return sent_to_contracts(tx, cfg).groupBy(
        F.col("to_address").alias("contract_address"), utc_month(F.col("block_time")).alias("month")
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg("from_address", SKETCH_BITS)).cast("double").alias("approx_senders"))


def approx_value_quantiles(tx: DataFrame) -> DataFrame:
    """Per day: exact transaction count and approximate p50, p90, p99 of native value."""
    t = once(tx.select("tx_hash", "block_time", "value_raw"), TX_KEY).withColumn(
        "v", native(F.col("value_raw")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return t.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), q.alias("q")).select(
        "day", "tx_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_recipients(traces: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients of at least ``share`` of all trace rows.

    Counts per recipient are exact (a partial-aggregated group-by: one row
    per recipient and task crosses the shuffle), which is inside any error
    bound a sketch would allow; the threshold needs the total N, a single
    number summed from the per-recipient counts.
    """
    t = once(traces.filter(F.col("to_address").isNotNull()).select("tx_hash", "trace_address", "to_address"),
             TRACE_KEY)
    counts = t.groupBy(F.col("to_address").alias("recipient")).agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c")).first()[0] or 0
    return counts.filter(F.col("c") >= F.lit(share * n)).select(
        "recipient", F.col("c").cast("double").alias("est_count"),
        (F.col("c") / F.lit(n)).alias("share"))


def gas_price_daily_stats(tx: DataFrame) -> DataFrame:
    """Per day: gas price count, min, max, mean and lower median in gwei.

    The mean is the exact raw sum scaled once; the median is the
    ceil(n/2)-th smallest value (``percentile_disc``).
    """
    t = once(tx.select("tx_hash", "block_time", "gas_price_raw"), TX_KEY)
    daily = t.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("gas_price_raw").alias("lo"), F.max("gas_price_raw").alias("hi"),
        F.sum("gas_price_raw").alias("total"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gas_price_raw)").alias("med"),
    )
    return daily.select(
        "day", "tx_count", scaled(F.col("lo"), 9).alias("min_gwei"), scaled(F.col("hi"), 9).alias("max_gwei"),
        (scaled(F.col("total"), 9) / F.col("tx_count")).alias("avg_gwei"),
        scaled(F.col("med").cast("decimal(38,0)"), 9).alias("median_gwei"))


GAS_PRICE_DAILY_STATS_SQL = """
WITH t AS (SELECT DISTINCT lower(tx_hash) AS h, block_time, gas_price_raw FROM transactions),
r AS (SELECT *, row_number() OVER (PARTITION BY date_trunc('day', block_time) ORDER BY gas_price_raw) AS k,
             count(*) OVER (PARTITION BY date_trunc('day', block_time)) AS n FROM t)
SELECT date_trunc('day', block_time) AS day, count(*) AS tx_count,
       CAST(CAST(min(gas_price_raw) AS VARCHAR) || 'E-9' AS DOUBLE) AS min_gwei,
       CAST(CAST(max(gas_price_raw) AS VARCHAR) || 'E-9' AS DOUBLE) AS max_gwei,
       CAST(CAST(sum(gas_price_raw) AS VARCHAR) || 'E-9' AS DOUBLE) / count(*) AS avg_gwei,
       CAST(CAST(min(gas_price_raw) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS VARCHAR) || 'E-9' AS DOUBLE)
           AS median_gwei
FROM r GROUP BY 1
"""

# Exact counterparts used to check the sketches' error bounds.
EXACT_DAILY_ACTIVE_WALLETS_SQL = f"""
SELECT date_trunc('day', block_time) AS day, count(DISTINCT lower(from_address)) AS wallets,
       count(DISTINCT lower(tx_hash)) AS tx_count
FROM transactions WHERE success AND lower(to_address) IN ({SQL_CONTRACTS}) GROUP BY 1
"""
