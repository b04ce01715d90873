"""Values at the time of the event: as-of prices, monthly income and daily net worth.

An as-of join finds, for each event, the newest price at or before it.  Both
sides are dealt by asset and hour.  An hour's ticks are one short array (a feed
has at most one tick a minute), which starts with the last tick before the
hour; hours without ticks carry that tick alone.  So the join is an equi-join
that AQE can split where an hour is busy, and no task sees the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, ordered_sum, scaled, utc_day, utc_hour, utc_month
from chainledger.operators.common import SQL_CONTRACTS, TRACE_KEY, once, sql_native
from chainledger.operators.treasury import holding_movements, plain_calls
from chainledger.session import cut_lineage
from chainledger.sources.tables import in_list

#: Stands for the native coin where other assets have a contract address.
NATIVE = "native"


def as_of(events: DataFrame, time: str, ticks: DataFrame) -> DataFrame:
    """``events`` with ``price_time`` and ``price`` of the newest tick of their ``asset`` at or before ``time``.

    ``ticks`` has ``asset``, ``price_time`` and ``price``; the highest of several prices at one time counts.
    Events before the first tick, or of an asset without ticks, get NULL.
    """
    one = ticks.groupBy("asset", "price_time").agg(F.max("price").alias("price"))
    hours = one.groupBy("asset", utc_hour(F.col("price_time")).alias("_hour")).agg(
        F.array_sort(F.collect_list(F.struct("price_time", "price"))).alias("_ticks"))
    order = Window.partitionBy("asset").orderBy("_hour")  # one row for each hour of an asset's feed
    hours = hours.select(
        "asset", "_hour", F.array_compact(F.concat(F.array(F.lag(F.element_at("_ticks", -1)).over(order)), "_ticks")).alias("_ticks"),
        F.lead("_hour").over(order).alias("_next"))
    newest = F.element_at("_ticks", -1)
    hour = F.expr("INTERVAL 1 HOUR")
    covered = hours.select(
        "asset", F.explode(F.sequence("_hour", F.coalesce(F.col("_next") - hour, "_hour"), hour)).alias("_at"), "_hour", "_ticks",
    ).select("asset", F.col("_at"), F.when(F.col("_at") == F.col("_hour"), F.col("_ticks")).otherwise(F.array(newest)).alias("_ticks"))
    last = hours.filter(F.col("_next").isNull()).select("asset", newest.alias("_last"))
    found = F.try_element_at(F.filter("_ticks", lambda t: t["price_time"] <= F.col(time)), F.lit(-1))
    later = F.when(F.col("_last.price_time") <= F.col(time), F.col("_last"))
    return (
        events.withColumn("_at", utc_hour(F.col(time)))
        .join(covered, ["asset", "_at"], "left").join(last, "asset", "left")
        .withColumn("_tick", F.coalesce(found, later))
        .select(*events.columns, "_tick.price_time", "_tick.price")
    )


def asset_ticks(prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Ticks by asset: a lower-case contract, and the native coin by its symbol on the platform's chain."""
    is_native = (F.col("symbol") == cfg.native_symbol) & (F.col("blockchain") == cfg.chain)
    assets = F.array_compact(F.array(F.lower("contract_address"), F.when(is_native, F.lit(NATIVE))))
    return prices.select(F.explode(assets).alias("asset"), "price_time", "price")


def platform_income_monthly(traces: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """What the watched contracts took in and where it went, by month: in coin, and in USD at the time of each call.

    Flows: ``revenue`` into a contract; out of one, ``treasury``, ``operating``
    or ``payout`` by recipient.  A call between contracts is revenue and payout.
    Calls are summed exactly for each second before they are priced, so a busy
    contract sends few rows to the join.
    """
    to, sender = F.col("to_address"), F.col("from_address")
    out = (F.when(in_list(to, cfg.treasury_wallets), "treasury").when(in_list(to, cfg.operating_wallets), "operating")
           .otherwise("payout"))
    flows = F.array_compact(F.array(
        F.when(in_list(to, cfg.contracts), "revenue"),
        F.when(in_list(sender, cfg.contracts) & to.isNotNull(), out)))
    calls = once(plain_calls(traces).filter(in_list(to, cfg.contracts) | in_list(sender, cfg.contracts)).select(
        *TRACE_KEY, "block_time", "from_address", "to_address", "value_raw"), TRACE_KEY)
    seconds = calls.select(F.explode(flows).alias("flow"), "block_time", "value_raw").groupBy("flow", "block_time").agg(
        F.count("*").alias("calls"), F.sum("value_raw").alias("raw"))
    ticks = asset_ticks(prices, cfg).filter(F.col("asset") == NATIVE)
    priced = as_of(seconds.withColumn("asset", F.lit(NATIVE)), "block_time", ticks)
    by_price = priced.groupBy(utc_month(F.col("block_time")).alias("month"), "flow", "price_time").agg(
        F.sum("calls").alias("calls"), F.sum("raw").alias("raw"), F.max("price").alias("price"))
    usd = F.coalesce(native(F.col("raw")) * F.col("price"), F.lit(0.0))
    return by_price.groupBy("month", "flow").agg(  # at most one row for each minute of the month
        F.sum("calls").alias("calls"), native(F.sum("raw")).alias("amount_native"), ordered_sum(F.collect_list(usd)).alias("amount_usd"))


def treasury_value_daily(traces: DataFrame, transfers: DataFrame, prices: DataFrame, holdings: DataFrame,
                         cfg: PlatformConfig) -> DataFrame:
    """Balance of every holding at the end of every day, at its peg or the last price known by then.

    Balances are those of the inflow wallets.  The days run from the first to
    the last flow of any holding, and each has a row for every holding; days
    without flows repeat the balance.  Without a price, ``price``,
    ``price_time`` and ``usd_value`` are NULL.
    """
    moved = holding_movements(traces, transfers, holdings.withColumn("outflow_wallet", F.col("inflow_wallet")), "block_time")
    signed = F.when(F.col("dir") == 1, F.col("amount")).otherwise(-F.col("amount"))
    daily = cut_lineage(moved.groupBy("token", utc_day(F.col("block_time")).alias("day")).agg(F.sum(signed).alias("raw")))
    first, last = daily.agg(F.min("day").cast("date"), F.max("day").cast("date")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")).cast("array<timestamp>")
    running = Window.partitionBy("token").orderBy("day")  # one row a day
    grid = (
        holdings.select("token", "decimals", "peg_usd", F.coalesce("contract_address", F.lit(NATIVE)).alias("asset"),
                        F.explode(days).alias("day"))
        .join(daily, ["token", "day"], "left")
        .withColumn("raw", F.coalesce(F.sum("raw").over(running), F.lit(0)).cast("decimal(38,0)"))
        .withColumn("_end", F.col("day") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))
    )
    held = F.broadcast(holdings.select(F.coalesce("contract_address", F.lit(NATIVE)).alias("asset")).distinct())
    priced = as_of(grid, "_end", asset_ticks(prices, cfg).join(held, "asset", "left_semi"))
    balance, price = scaled(F.col("raw"), F.col("decimals")), F.coalesce("peg_usd", "price")
    return priced.select(
        "day", "token", balance.alias("balance"), price.alias("price"),
        F.when(F.col("peg_usd").isNull(), F.col("price_time")).alias("price_time"), (balance * price).alias("usd_value"))


# Reference SQL (DuckDB), which has an as-of join of its own.

_NATIVE_TICKS = "SELECT price_time, max(price) AS price FROM prices WHERE symbol = 'RDG' AND blockchain = 'ridge' GROUP BY 1"

PLATFORM_INCOME_MONTHLY_SQL = f"""
WITH c AS (SELECT DISTINCT lower(tx_hash) AS h, trace_address, block_time, lower(from_address) AS s, lower(to_address) AS r, value_raw
           FROM traces WHERE success AND call_type = 'call'),
f AS (SELECT 'revenue' AS flow, block_time, value_raw FROM c WHERE r IN ({SQL_CONTRACTS})
      UNION ALL
      SELECT CASE WHEN r IN (SELECT lower(address) FROM watchlist WHERE role = 'treasury') THEN 'treasury'
                  WHEN r IN (SELECT lower(address) FROM watchlist WHERE role = 'operating') THEN 'operating' ELSE 'payout' END,
             block_time, value_raw
      FROM c WHERE s IN ({SQL_CONTRACTS}) AND r IS NOT NULL),
p AS ({_NATIVE_TICKS}),
v AS (SELECT date_trunc('month', f.block_time) AS month, flow, p.price_time, count(*) AS calls, sum(value_raw) AS raw, max(price) AS price
      FROM f ASOF LEFT JOIN p ON f.block_time >= p.price_time GROUP BY 1, 2, 3)
SELECT month, flow, CAST(sum(calls) AS BIGINT) AS calls, {sql_native("sum(raw)")} AS amount_native,
       list_reduce(list_sort(list(coalesce({sql_native("raw")} * price, 0.0))), lambda a, b: a + b) AS amount_usd
FROM v GROUP BY 1, 2
"""

TREASURY_VALUE_DAILY_SQL = f"""
WITH h AS (SELECT token, lower(contract_address) AS c, decimals, lower(inflow_wallet) AS w, peg_usd FROM holdings),
t AS (SELECT DISTINCT lower(tx_hash) AS h, trace_address, block_time, lower(from_address) AS s, lower(to_address) AS r, value_raw AS v
      FROM traces WHERE success),
x AS (SELECT DISTINCT lower(tx_hash) AS h, evt_index, block_time, lower(contract_address) AS c, lower(from_address) AS s,
             lower(to_address) AS r, amount_raw AS v FROM token_transfers),
m AS (SELECT token, block_time, v FROM t JOIN h ON h.c IS NULL AND r = w
      UNION ALL SELECT token, block_time, -v FROM t JOIN h ON h.c IS NULL AND s = w
      UNION ALL SELECT token, block_time, v FROM x JOIN h ON x.c = h.c AND r = w
      UNION ALL SELECT token, block_time, -v FROM x JOIN h ON x.c = h.c AND s = w),
d AS (SELECT token, date_trunc('day', block_time) AS day, sum(v) AS v FROM m GROUP BY 1, 2),
g AS (SELECT h.*, u.day FROM h, (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d) u),
b AS (SELECT g.*, g.day + INTERVAL 1 DAY AS next,
             CAST(coalesce(sum(d.v) OVER (PARTITION BY g.token ORDER BY g.day), 0) AS VARCHAR) || 'E-' || g.decimals AS balance
      FROM g LEFT JOIN d ON d.token = g.token AND d.day = g.day),
p AS (SELECT lower(contract_address) AS c, price_time, max(price) AS price FROM prices GROUP BY 1, 2
      UNION ALL SELECT 'native', * FROM ({_NATIVE_TICKS}))
SELECT b.day, b.token, CAST(balance AS DOUBLE) AS balance, coalesce(peg_usd, price) AS price,
       CASE WHEN peg_usd IS NULL THEN price_time END AS price_time, CAST(balance AS DOUBLE) * coalesce(peg_usd, price) AS usd_value
FROM b ASOF LEFT JOIN p ON coalesce(b.c, 'native') = p.c AND b.next > p.price_time
"""
