"""Price lookups: newest price, hourly means, midnight ticks, candles, spreads.

The price feed has one tick per asset and minute at most, so every group
below (an asset's hour or day) is bounded by 60 or 1440 ticks per chain no
matter how large the feed grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import ordered_sum, utc_day, utc_hour
from chainledger.sources.tables import conform_prices


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest tick per lower-case contract; the highest price among ticks at that time.

    A grouped ``max(struct(time, price, ...))`` is a partial aggregation: no
    sort, no window, one small shuffle by asset.
    """
    best = F.max(F.struct(
        F.col("price_time"), F.col("price"), F.col("symbol"), F.col("blockchain"))).alias("best")
    return (
        prices.withColumn("contract_address", F.lower("contract_address"))
        .groupBy("contract_address").agg(best)
        .select("contract_address", "best.price_time", "best.price", "best.symbol", "best.blockchain")
    )


def newest_symbol_price(prices: DataFrame, symbol: str) -> DataFrame:
    """At most one row ``(price)``: the newest tick of ``symbol`` on any chain.

    Grouped by symbol so an empty feed gives no row rather than a NULL row.
    """
    return (
        prices.filter(F.col("symbol") == symbol)
        .groupBy("symbol")
        .agg(F.max(F.struct("price_time", "price")).alias("best"))
        .select(F.col("best.price").alias("price"))
    )


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Unweighted mean price per symbol and UTC hour, all chains mixed; gaps stay gaps."""
    ticks = (
        prices.select("blockchain", F.lower("contract_address").alias("contract_address"),
                      "symbol", "price_time", "price")
        .distinct()
        .withColumn("hour", utc_hour(F.col("price_time")))
    )
    return (
        ticks.groupBy("symbol", "hour")
        .agg(F.collect_list("price").alias("p"), F.count(F.lit(1)).alias("ticks"))
        .select("symbol", "hour", (ordered_sum(F.col("p")) / F.col("ticks")).alias("avg_price"), "ticks")
    )


def hourly_symbol_price(prices: DataFrame, symbol: str) -> DataFrame:
    """``(hour, hour_price)``: mean of the symbol's distinct ticks in each hour, any chain."""
    ticks = conform_prices(prices.filter(F.col("symbol") == symbol)).withColumn(
        "hour", utc_hour(F.col("price_time")))
    return (
        ticks.groupBy("hour")
        .agg(F.collect_list("price").alias("p"), F.count(F.lit(1)).alias("n"))
        .select("hour", (ordered_sum(F.col("p")) / F.col("n")).alias("hour_price"))
    )


def midnight_ticks(prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """``(day, price)``: native ticks on the platform chain stamped exactly 00:00.

    Ticks equal in chain, symbol, time and price count once; differing ticks
    at one midnight both stay (the daily report then has two rows that day).
    """
    return (
        prices.filter((F.col("symbol") == cfg.native_symbol) & (F.col("blockchain") == cfg.chain))
        .filter(F.col("price_time") == utc_day(F.col("price_time")))
        .select(F.col("price_time").alias("day"), "price")
        .distinct()
    )


def midnight_price(prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """``(day, price)`` with one price per midnight: the highest when ticks differ."""
    return midnight_ticks(prices, cfg).groupBy("day").agg(F.max("price").alias("price"))


def price_candles_daily(prices: DataFrame) -> DataFrame:
    """Daily open, high, low, close and tick count per symbol and chain."""
    ticks = conform_prices(prices).withColumn("day", utc_day(F.col("price_time")))
    return (
        ticks.groupBy("symbol", "blockchain", "day")
        .agg(
            F.min(F.struct(F.col("price_time"), (-F.col("price")).alias("neg"))).alias("first"),
            F.max(F.struct("price_time", "price")).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select("symbol", "blockchain", "day", (-F.col("first.neg")).alias("open"), "high", "low",
                F.col("last.price").alias("close"), "ticks")
    )


def cross_chain_price_spread(prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Hourly mean native price on the platform chain and the second chain, and their spread."""
    ticks = conform_prices(
        prices.filter((F.col("symbol") == cfg.native_symbol)
                      & F.col("blockchain").isin(cfg.chain, cfg.second_chain))
    ).withColumn("hour", utc_hour(F.col("price_time")))
    per_chain = ticks.groupBy("hour", "blockchain").agg(
        F.collect_list("price").alias("p"), F.count(F.lit(1)).alias("n")
    ).select("hour", "blockchain", (ordered_sum(F.col("p")) / F.col("n")).alias("avg"))
    main = per_chain.filter(F.col("blockchain") == cfg.chain).select("hour", F.col("avg").alias("ridge_avg"))
    other = per_chain.filter(F.col("blockchain") == cfg.second_chain).select(
        "hour", F.col("avg").alias("harbor_avg"))
    return main.join(other, "hour").select(
        "hour", "ridge_avg", "harbor_avg",
        (F.lit(100.0) * (F.col("harbor_avg") - F.col("ridge_avg")) / F.col("ridge_avg")).alias("spread_pct"),
    )


def midnight_price_gaps(prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Days in the native feed's span lacking an exact 00:00 tick on the platform chain."""
    ticks = conform_prices(
        prices.filter((F.col("symbol") == cfg.native_symbol) & (F.col("blockchain") == cfg.chain))
    ).withColumn("day", utc_day(F.col("price_time")))
    per_day = ticks.groupBy("day").agg(
        F.count(F.lit(1)).alias("ticks_that_day"),
        F.max((F.col("price_time") == F.col("day")).cast("int")).alias("has_midnight"),
        F.min(F.when(F.col("price_time") > F.col("day"), F.col("price_time"))).alias("first_tick_after"),
    )
    # One row per calendar day of the span: a few thousand rows at most.
    span = ticks.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (
        days.join(per_day, "day", "left")
        .filter(F.coalesce(F.col("has_midnight"), F.lit(0)) == 0)
        .select("day", "first_tick_after",
                F.coalesce(F.col("ticks_that_day"), F.lit(0)).cast("long").alias("ticks_that_day"))
    )


LATEST_PRICES_SQL = """
SELECT contract_address, price_time, price, symbol, blockchain FROM (
  SELECT lower(contract_address) AS contract_address, price_time, price, symbol, blockchain,
         row_number() OVER (PARTITION BY lower(contract_address)
                            ORDER BY price_time DESC, price DESC, symbol DESC, blockchain DESC NULLS LAST) AS rn
  FROM prices) WHERE rn = 1
"""

HOURLY_PRICES_SQL = """
WITH t AS (SELECT DISTINCT blockchain, lower(contract_address) AS c, symbol, price_time, price FROM prices)
SELECT symbol, date_trunc('hour', price_time) AS hour,
       list_reduce(list_sort(list(price)), lambda a, b: a + b) / count(*) AS avg_price,
       count(*) AS ticks
FROM t GROUP BY 1, 2
"""

PRICE_CANDLES_DAILY_SQL = """
WITH t AS (SELECT DISTINCT price_time, blockchain, lower(contract_address) AS c, symbol, decimals, price FROM prices)
SELECT symbol, blockchain, date_trunc('day', price_time) AS day,
       arg_min(price, (price_time, -price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (price_time, price)) AS close, count(*) AS ticks
FROM t GROUP BY 1, 2, 3
"""

CROSS_CHAIN_PRICE_SPREAD_SQL = """
WITH t AS (SELECT DISTINCT price_time, blockchain, lower(contract_address) AS c, symbol, decimals, price
           FROM prices WHERE symbol = 'RDG' AND blockchain IN ('ridge', 'harbor')),
h AS (SELECT date_trunc('hour', price_time) AS hour, blockchain,
             list_reduce(list_sort(list(price)), lambda a, b: a + b) / count(*) AS avg
      FROM t GROUP BY 1, 2)
SELECT r.hour, r.avg AS ridge_avg, o.avg AS harbor_avg, 100.0 * (o.avg - r.avg) / r.avg AS spread_pct
FROM h r JOIN h o ON r.hour = o.hour AND r.blockchain = 'ridge' AND o.blockchain = 'harbor'
"""

MIDNIGHT_PRICE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT price_time, blockchain, lower(contract_address) AS c, symbol, decimals, price
           FROM prices WHERE symbol = 'RDG' AND blockchain = 'ridge'),
d AS (SELECT date_trunc('day', price_time) AS day, count(*) AS n,
             max(CASE WHEN price_time = date_trunc('day', price_time) THEN 1 ELSE 0 END) AS mid,
             min(CASE WHEN price_time > date_trunc('day', price_time) THEN price_time END) AS after
      FROM t GROUP BY 1),
s AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d)
SELECT s.day, d.after AS first_tick_after, coalesce(d.n, 0) AS ticks_that_day
FROM s LEFT JOIN d ON s.day = d.day WHERE coalesce(d.mid, 0) = 0
"""
