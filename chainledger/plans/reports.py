"""The six platform reports.

Each report keeps the behaviour of the platform's original dashboards (see
the README for where that behaviour is surprising) and exposes a corrected
variant as an explicit option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, round_half_away
from chainledger.operators.activity import daily_activity, daily_inflows
from chainledger.operators.common import SQL_CONTRACTS, sql_native
from chainledger.operators.prices import midnight_ticks


def daily_platform_report(tx: DataFrame, traces: DataFrame, prices: DataFrame, cfg: PlatformConfig,
                          successful_only: bool = False, day_limit: int | None = None) -> DataFrame:
    """Per active day: contract transactions, native volume and treasury inflow, in coin and USD.

    USD values use the native tick stamped exactly at the day's midnight:
    volume in USD is NULL without such a tick, inflow in USD is 0.  Days with
    only treasury inflow have no row.  Only the newest ``day_limit`` days are
    kept; two differing midnight ticks give that day two rows.

    Every input here is reduced to one row per day before the joins, so the
    joins are broadcasts of day-grain tables (bounded by the calendar).
    """
    limit = cfg.day_limit if day_limit is None else day_limit
    activity = daily_activity(tx, cfg, successful_only=successful_only)
    if limit is not None:
        activity = activity.orderBy(F.col("day").desc()).limit(limit)
    inflows = daily_inflows(traces, cfg.treasury_wallets, successful_only=successful_only)
    ticks = midnight_ticks(prices, cfg)
    joined = (
        activity.join(F.broadcast(inflows), "day", "left")
        .join(F.broadcast(ticks), "day", "left")
    )
    inflow = F.coalesce(F.col("inflow_native"), F.lit(0.0))
    return joined.select(
        F.col("day").alias("date"),
        F.col("tx_count").alias("daily_transactions"),
        F.col("volume_native").alias("daily_volume_native"),
        (F.col("volume_native") * F.col("price")).alias("daily_volume_usd"),
        inflow.alias("treasury_inflow_native"),
        F.when(F.col("price").isNull(), F.lit(0.0)).otherwise(inflow * F.col("price")).alias("treasury_inflow_usd"),
    ).orderBy(F.col("date").desc(), F.col("daily_volume_usd").desc_nulls_last())


def _daily_platform_report_sql(success_filter: str) -> str:
    return f"""
WITH a AS (SELECT date_trunc('day', block_time) AS day, count(*) AS n, {sql_native('sum(value_raw)')} AS v
           FROM (SELECT DISTINCT lower(tx_hash) AS h, block_time, value_raw FROM transactions
                 WHERE lower(to_address) IN ({SQL_CONTRACTS}) {success_filter})
           GROUP BY 1 ORDER BY 1 DESC LIMIT 1000),
i AS (SELECT date_trunc('day', block_time) AS day, {sql_native('sum(value_raw)')} AS v
      FROM (SELECT DISTINCT lower(tx_hash) AS h, trace_address, block_time, value_raw FROM traces
            WHERE value_raw > 0 {success_filter}
              AND lower(to_address) IN (SELECT lower(address) FROM watchlist WHERE role = 'treasury'))
      GROUP BY 1),
p AS (SELECT DISTINCT price_time AS day, price FROM prices
      WHERE symbol = 'RDG' AND blockchain = 'ridge' AND price_time = date_trunc('day', price_time))
SELECT a.day AS date, a.n AS daily_transactions, a.v AS daily_volume_native, a.v * p.price AS daily_volume_usd,
       coalesce(i.v, 0.0) AS treasury_inflow_native,
       CASE WHEN p.price IS NULL THEN 0.0 ELSE coalesce(i.v, 0.0) * p.price END AS treasury_inflow_usd
FROM a LEFT JOIN i ON a.day = i.day LEFT JOIN p ON a.day = p.day
ORDER BY 1 DESC
"""


DAILY_PLATFORM_REPORT_SQL = _daily_platform_report_sql("")
DAILY_PLATFORM_REPORT_SUCCESSFUL_SQL = _daily_platform_report_sql("AND success")
