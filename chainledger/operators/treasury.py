"""Revenue, creator payouts, treasury balances and token holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, round_half_away, scaled, utc_day, utc_month
from chainledger.operators.common import TRACE_KEY, TRANSFER_KEY, ZERO_ADDRESS, once
from chainledger.operators.prices import latest_prices, midnight_price, newest_symbol_price
from chainledger.sources.tables import in_list



def _zero():
    return F.lit(0).cast("decimal(38,0)")


HOLDINGS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("inflow_wallet", T.StringType()),
    T.StructField("outflow_wallet", T.StringType()),
    T.StructField("peg_usd", T.DoubleType()),
])


def holdings_frame(spark: SparkSession, cfg: PlatformConfig) -> DataFrame:
    """The configured holdings (checked small when loaded) as a DataFrame."""
    rows = [(h.token, h.contract_address, h.decimals, h.inflow_wallet, h.outflow_wallet, h.peg_usd)
            for h in cfg.holdings]
    return spark.createDataFrame(rows, HOLDINGS_SCHEMA)


def _diff(a, b):
    return (a - b).cast("decimal(38,0)")


# ------------------------------------------------------------- revenue

def plain_calls(traces: DataFrame) -> DataFrame:
    return traces.filter(F.col("success") & (F.col("call_type") == "call"))


def revenue_calls(traces: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Successful plain calls into the watched contracts, repeats collapsed."""
    df = plain_calls(traces).filter(in_list(F.col("to_address"), cfg.contracts))
    return once(df.select("tx_hash", "trace_address", "block_time", "to_address", "value_raw"), TRACE_KEY)


def payout_calls(traces: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Successful plain calls out of the contracts, except NULL recipients and the operating wallet."""
    df = plain_calls(traces).filter(in_list(F.col("from_address"), cfg.contracts)).filter(
        F.col("to_address").isNotNull() & ~in_list(F.col("to_address"), cfg.operating_wallets))
    return once(df.select("tx_hash", "trace_address", "block_time", "to_address", "value_raw"), TRACE_KEY)


def _with_native_price(total: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Attach the newest native price (one row at most) to a one-row total."""
    price = newest_symbol_price(prices, cfg.native_symbol)
    return total.join(price, F.lit(True), "left")


def contract_revenue(traces: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """All-time native total and USD value of revenue calls; both NULL without a native price."""
    total = revenue_calls(traces, cfg).agg(F.sum("value_raw").alias("raw"))
    s = native(F.col("raw"))
    return _with_native_price(total, prices, cfg).select(
        F.when(F.col("price").isNotNull(), s).alias("total_native"),
        round_half_away(s * F.col("price"), 2).alias("total_usd"),
    )


def total_revenue(traces: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """All-time revenue valued at the newest native price, rounded to cents."""
    return contract_revenue(traces, prices, cfg).select(F.col("total_usd").alias("total_revenue"))


def creator_payout_total(traces: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """All-time payouts except to the operating wallet, in coin and USD; NULL without a native price."""
    total = payout_calls(traces, cfg).agg(F.sum("value_raw").alias("raw"))
    s = native(F.col("raw"))
    return _with_native_price(total, prices, cfg).select(
        F.when(F.col("price").isNotNull(), round_half_away(s, 2)).alias("total_native"),
        round_half_away(s * F.col("price"), 2).alias("total_usd"),
    )


def recipient_payouts(traces: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per recipient: payout calls received and their exact native total."""
    return (
        payout_calls(traces, cfg).groupBy(F.col("to_address").alias("recipient"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("value_raw").alias("raw"))
        .select("recipient", "payments", native(F.col("raw")).alias("total_native"))
    )


def creator_payouts_monthly(traces: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per recipient and month: payouts, native total and running native total."""
    monthly = payout_calls(traces, cfg).groupBy(
        F.col("to_address").alias("recipient"), utc_month(F.col("block_time")).alias("month")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("value_raw").alias("raw"))
    running = Window.partitionBy("recipient").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "recipient", "month", "payments", native(F.col("raw")).alias("total_native"),
        native(F.sum("raw").over(running)).alias("cumulative_native"),
    )


def revenue_by_day_contract(traces: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per day and contract: revenue calls, native revenue and its value at the midnight price."""
    daily = revenue_calls(traces, cfg).groupBy(
        utc_day(F.col("block_time")).alias("day"), F.col("to_address").alias("contract_address")
    ).agg(F.count(F.lit(1)).alias("calls"), F.sum("value_raw").alias("raw"))
    return daily.join(F.broadcast(midnight_price(prices, cfg)), "day", "left").select(
        "day", "contract_address", "calls", native(F.col("raw")).alias("revenue_native"),
        (native(F.col("raw")) * F.col("price")).alias("revenue_usd"),
    )


# ------------------------------------------------------------- holdings

def holding_movements(traces: DataFrame, transfers: DataFrame, holdings: DataFrame, *carried: str) -> DataFrame:
    """``(token, dir, amount)`` and the ``carried`` columns: what inflow wallets received (1) and outflow wallets sent (-1).

    Native flows are successful traces; token flows are transfers of the
    holding's contract, any status.  Each side is an equi-join of the scan
    with the (small, checked) holdings table on wallet and contract.
    """
    native_h = holdings.filter(F.col("contract_address").isNull())
    token_h = holdings.filter(F.col("contract_address").isNotNull())
    in_wallets = [r[0] for r in holdings.select("inflow_wallet").distinct().collect()]
    out_wallets = [r[0] for r in holdings.select("outflow_wallet").distinct().collect()]
    touch = in_list(F.col("to_address"), in_wallets) | in_list(F.col("from_address"), out_wallets)
    t = once(traces.filter(F.col("success") & touch)
             .select("tx_hash", "trace_address", "from_address", "to_address", "value_raw", *carried), TRACE_KEY)
    x = once(transfers.filter(touch).select("tx_hash", "evt_index", "contract_address", "from_address",
                                            "to_address", "amount_raw", *carried), TRANSFER_KEY)
    # Each row can play two roles: received by its to_address, sent by its
    # from_address.  Both roles come from one explode, and one join with the
    # holdings' (wallet, direction) roles keeps the ones that matter, so each
    # table is scanned once.
    roles = F.array(
        F.struct(F.col("to_address").alias("wallet"), F.lit(1).alias("dir")),
        F.struct(F.col("from_address").alias("wallet"), F.lit(-1).alias("dir")),
    )

    def role_table(h: DataFrame, *extra: str) -> DataFrame:
        return h.select("token", *extra, F.col("inflow_wallet").alias("wallet"), F.lit(1).alias("dir")).unionByName(
            h.select("token", *extra, F.col("outflow_wallet").alias("wallet"), F.lit(-1).alias("dir")))

    native_ev = t.select(F.explode(roles).alias("r"), F.col("value_raw").alias("amount"), *carried).select("r.*", "amount", *carried)
    token_ev = x.select("contract_address", F.explode(roles).alias("r"), F.col("amount_raw").alias("amount"), *carried).select(
        "contract_address", "r.*", "amount", *carried)
    columns = ("token", "dir", "amount", *carried)
    return native_ev.join(F.broadcast(role_table(native_h)), ["wallet", "dir"]).select(*columns) \
        .unionByName(token_ev.join(F.broadcast(role_table(token_h, "contract_address")),
                                   ["contract_address", "wallet", "dir"]).select(*columns))


def holding_flows(traces: DataFrame, transfers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per holding: raw amounts and rows received by its inflow wallet and sent by its outflow wallet."""
    h = F.broadcast(holdings)
    ev = holding_movements(traces, transfers, holdings)
    sums = ev.groupBy("token").agg(
        F.sum(F.when(F.col("dir") == 1, F.col("amount"))).alias("received_raw"),
        F.sum(F.when(F.col("dir") == -1, F.col("amount"))).alias("sent_raw"),
        F.count(F.when(F.col("dir") == 1, 1)).alias("inflow_rows"),
        F.count(F.when(F.col("dir") == -1, 1)).alias("outflow_rows"),
    )
    return h.join(sums, "token", "left").select(
        "token", "contract_address", "decimals", "inflow_wallet", "outflow_wallet", "peg_usd",
        F.coalesce(F.col("received_raw"), _zero()).alias("received_raw"),
        F.coalesce(F.col("sent_raw"), _zero()).alias("sent_raw"),
        F.coalesce(F.col("inflow_rows"), F.lit(0)).alias("inflow_rows"),
        F.coalesce(F.col("outflow_rows"), F.lit(0)).alias("outflow_rows"),
    )


def wallet_flows(traces: DataFrame, transfers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per holding: received, sent and true net (received minus sent), with row counts."""
    f = holding_flows(traces, transfers, holdings)
    return f.select(
        "token",
        scaled(F.col("received_raw"), F.col("decimals")).alias("received"),
        scaled(F.col("sent_raw"), F.col("decimals")).alias("sent"),
        scaled(_diff(F.col("received_raw"), F.col("sent_raw")), F.col("decimals")).alias("net"),
        F.col("inflow_rows").cast("long").alias("inflow_rows"),
        F.col("outflow_rows").cast("long").alias("outflow_rows"),
    )


def _holding_prices(prices: DataFrame, holdings: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """``(contract_address, market_price)`` of the newest tick per held contract, plus the native coin.

    The native coin has no contract; its row carries a NULL contract and the
    newest native-symbol tick on any chain.
    """
    held = F.broadcast(holdings.select("contract_address"))
    by_contract = latest_prices(prices).join(held, "contract_address", "left_semi").select("contract_address", F.col("price").alias("market_price"))
    native_price = newest_symbol_price(prices, cfg.native_symbol).select(
        F.lit(None).cast("string").alias("contract_address"), F.col("price").alias("market_price"))
    return by_contract.unionByName(native_price)


def treasury_portfolio(traces: DataFrame, transfers: DataFrame, prices: DataFrame, holdings: DataFrame,
                       cfg: PlatformConfig, include_outflow_only: bool = False) -> DataFrame:
    """Balance, price and USD value of every holding, as the platform's treasury dashboard shows them.

    Behaviour kept from that dashboard: when a holding's inflow and outflow
    wallets differ the outflows never pair with the inflows, so the balance
    is the gross inflow; a holding without inflow shows balance 0 and (unless
    pegged) price 0.  ``include_outflow_only`` values such holdings by their
    true net instead.
    """
    f = holding_flows(traces, transfers, holdings)
    p = _holding_prices(prices, holdings, cfg)
    f = f.join(F.broadcast(p), f["contract_address"].eqNullSafe(p["contract_address"]), "left").drop(
        p["contract_address"])
    has_in = F.col("inflow_rows") > 0
    if include_outflow_only:
        has_in = has_in | (F.col("outflow_rows") > 0)
    paired = F.col("inflow_wallet") == F.col("outflow_wallet")
    balance_raw = (F.when(~has_in, _zero())
                   .when(paired, _diff(F.col("received_raw"), F.col("sent_raw")))
                   .otherwise(F.col("received_raw")))
    balance = scaled(balance_raw, F.col("decimals"))
    price = (F.when(F.col("peg_usd").isNotNull(), F.col("peg_usd"))
             .when(has_in, F.coalesce(F.col("market_price"), F.lit(0.0)))
             .otherwise(F.lit(0.0)))
    return f.select("token", balance.alias("balance"), price.alias("price")).select(
        "token", "balance", "price", round_half_away(F.col("balance") * F.col("price"), 2).alias("usd_value"),
    ).orderBy(F.col("usd_value").desc(), F.col("token").asc())


def treasury_portfolio_net(traces: DataFrame, transfers: DataFrame, prices: DataFrame, holdings: DataFrame,
                           cfg: PlatformConfig) -> DataFrame:
    """True net balance at each holding's inflow wallet, including outflow-only holdings."""
    at_inflow = holdings.withColumn("outflow_wallet", F.col("inflow_wallet"))
    f = holding_flows(traces, transfers, at_inflow)
    p = _holding_prices(prices, holdings, cfg)
    f = f.join(F.broadcast(p), f["contract_address"].eqNullSafe(p["contract_address"]), "left").drop(
        p["contract_address"])
    price = F.coalesce(F.col("peg_usd"), F.col("market_price"))
    balance = scaled(_diff(F.col("received_raw"), F.col("sent_raw")), F.col("decimals"))
    return f.select("token", balance.alias("balance"), price.alias("price")).select(
        "token", "balance", "price", round_half_away(F.col("balance") * F.col("price"), 2).alias("usd_value"))


def treasury_daily_balance(traces: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Daily native inflow, outflow and running balance of the treasury from successful calls."""
    w = cfg.treasury_wallets
    t = once(
        traces.filter(F.col("success") & (F.col("value_raw") > 0)
                      & (in_list(F.col("to_address"), w) | in_list(F.col("from_address"), w)))
        .select("tx_hash", "trace_address", "block_time", "from_address", "to_address", "value_raw"),
        TRACE_KEY,
    )
    daily = t.groupBy(utc_day(F.col("block_time")).alias("day")).agg(
        F.coalesce(F.sum(F.when(in_list(F.col("to_address"), w), F.col("value_raw"))), _zero()).alias("in_raw"),
        F.coalesce(F.sum(F.when(in_list(F.col("from_address"), w), F.col("value_raw"))), _zero()).alias("out_raw"),
    ).withColumn("net_raw", _diff(F.col("in_raw"), F.col("out_raw")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", native(F.col("in_raw")).alias("inflow_native"), native(F.col("out_raw")).alias("outflow_native"),
        native(F.col("net_raw")).alias("net_native"),
        native(F.sum("net_raw").over(running)).alias("closing_balance"),
    )


def wallet_native_balances(traces: DataFrame) -> DataFrame:
    """Per address: native received and sent by successful calls, and the net."""
    t = once(traces.filter(F.col("success") & (F.col("value_raw") > 0))
             .select("tx_hash", "trace_address", "from_address", "to_address", "value_raw"), TRACE_KEY)
    received = t.filter(F.col("to_address").isNotNull()).select(
        F.col("to_address").alias("address"), F.col("value_raw").alias("r"), _zero().alias("s"))
    sent = t.select(F.col("from_address").alias("address"), _zero().alias("r"), F.col("value_raw").alias("s"))
    sums = received.unionByName(sent).groupBy("address").agg(F.sum("r").alias("r"), F.sum("s").alias("s"))
    return sums.select("address", native(F.col("r")).alias("received_native"),
                       native(F.col("s")).alias("sent_native"),
                       native(_diff(F.col("r"), F.col("s"))).alias("net_native"))


def token_holder_balances(transfers: DataFrame) -> DataFrame:
    """Per token and holder: raw received, sent, balance and transfers touching it."""
    x = once(transfers.select("tx_hash", "evt_index", "contract_address", "from_address", "to_address",
                              "amount_raw"), TRANSFER_KEY)
    holders = F.filter(F.array_distinct(F.array("to_address", "from_address")),
                       lambda a: a.isNotNull() & (a != F.lit(ZERO_ADDRESS)))
    ev = x.select("contract_address", "from_address", "to_address", "amount_raw",
                  F.explode(holders).alias("holder"))
    sums = ev.groupBy(F.col("contract_address").alias("token"), "holder").agg(
        F.coalesce(F.sum(F.when(F.col("to_address") == F.col("holder"), F.col("amount_raw"))), _zero())
        .alias("received_raw"),
        F.coalesce(F.sum(F.when(F.col("from_address") == F.col("holder"), F.col("amount_raw"))), _zero())
        .alias("sent_raw"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return sums.select("token", "holder", "received_raw", "sent_raw",
                       _diff(F.col("received_raw"), F.col("sent_raw")).alias("balance_raw"), "transfers")


def top_token_holders(transfers: DataFrame, holdings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holders of each configured token (ties by address).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a token with millions of holders ships only k candidates
    from each map task.
    """
    held = holdings.filter(F.col("contract_address").isNotNull()).select(
        F.col("token").alias("name"), F.col("contract_address").alias("token"), "decimals")
    tokens = [r[0] for r in held.select("token").collect()]
    bal = token_holder_balances(transfers.filter(in_list(F.col("contract_address"), tokens)))
    order = Window.partitionBy("token").orderBy(F.col("balance_raw").desc(), F.col("holder").asc())
    top = bal.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= k)
    return top.join(F.broadcast(held), "token").select(
        F.col("name").alias("token"), "rank", "holder",
        scaled(F.col("balance_raw"), F.col("decimals")).alias("balance"))


def holder_concentration(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Per token: holders with a positive balance, their total, and the share of the ``k`` largest."""
    pos = token_holder_balances(transfers).filter(F.col("balance_raw") > 0)
    order = Window.partitionBy("token").orderBy(F.col("balance_raw").desc(), F.col("holder").asc())
    top = pos.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k).groupBy("token").agg(
        F.sum("balance_raw").alias("top_raw"))
    totals = pos.groupBy("token").agg(F.count(F.lit(1)).alias("holders"),
                                      F.sum("balance_raw").alias("total_positive_raw"))
    return totals.join(top, "token").select(
        "token", "holders", F.col("total_positive_raw").cast("decimal(38,0)").alias("total_positive_raw"),
        (scaled(F.col("top_raw"), 0) / scaled(F.col("total_positive_raw"), 0)).alias("top10_share"))


def token_flows_daily(transfers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per configured token and day: inflow at its inflow wallet, outflow from its outflow wallet."""
    held = holdings.filter(F.col("contract_address").isNotNull())
    rows = held.select("contract_address", "inflow_wallet", "outflow_wallet").collect()
    touch = F.lit(False)
    for r in rows:
        touch = touch | ((F.col("contract_address") == r[0])
                         & ((F.col("to_address") == r[1]) | (F.col("from_address") == r[2])))
    x = once(transfers.filter(touch).select("tx_hash", "evt_index", "block_time", "contract_address",
                                            "from_address", "to_address", "amount_raw"), TRANSFER_KEY)
    # Two holdings may share a contract, so a transfer counts only for those whose own wallets it touches.
    x = x.join(F.broadcast(held), "contract_address").filter(
        (F.col("to_address") == F.col("inflow_wallet")) | (F.col("from_address") == F.col("outflow_wallet")))
    daily = x.groupBy("token", "decimals", utc_day(F.col("block_time")).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("to_address") == F.col("inflow_wallet"), F.col("amount_raw"))), _zero())
        .alias("in_raw"),
        F.coalesce(F.sum(F.when(F.col("from_address") == F.col("outflow_wallet"), F.col("amount_raw"))), _zero())
        .alias("out_raw"),
        F.count(F.lit(1)).alias("transfers"),
    )
    return daily.select(
        "token", "day", scaled(F.col("in_raw"), F.col("decimals")).alias("inflow"),
        scaled(F.col("out_raw"), F.col("decimals")).alias("outflow"),
        scaled(_diff(F.col("in_raw"), F.col("out_raw")), F.col("decimals")).alias("net"), "transfers")


# ------------------------------------------------------------- reference SQL (DuckDB)

_N = "CAST(CAST({} AS VARCHAR) || 'E-18' AS DOUBLE)"


def _sql_scaled(expr: str, decimals: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) || 'E-' || CAST({decimals} AS VARCHAR) AS DOUBLE)"


def _sql_round(expr: str, digits: int) -> str:
    f = float(10 ** digits)
    return (f"(CASE WHEN ({expr}) IS NULL THEN NULL WHEN abs({expr}) * {f} >= 9007199254740992.0 "
            f"THEN ({expr}) ELSE sign({expr}) * floor(abs({expr}) * {f} + 0.5) / {f} END)")


_SQL_CONTRACTS = "SELECT lower(address) FROM watchlist WHERE role = 'contract'"
_SQL_NATIVE_PRICE = """(SELECT arg_max(price, (price_time, price)) FROM prices WHERE symbol = 'RDG')"""
_SQL_REVENUE_CALLS = f"""
SELECT DISTINCT lower(tx_hash) AS h, trace_address, block_time, lower(to_address) AS to_address, value_raw
FROM traces WHERE success AND call_type = 'call' AND lower(to_address) IN ({_SQL_CONTRACTS})
"""
_SQL_PAYOUT_CALLS = f"""
SELECT DISTINCT lower(tx_hash) AS h, trace_address, block_time, lower(to_address) AS to_address, value_raw
FROM traces WHERE success AND call_type = 'call' AND lower(from_address) IN ({_SQL_CONTRACTS})
  AND to_address IS NOT NULL
  AND lower(to_address) NOT IN (SELECT lower(address) FROM watchlist WHERE role = 'operating')
"""

CONTRACT_REVENUE_SQL = f"""
WITH s AS (SELECT sum(value_raw) AS raw FROM ({_SQL_REVENUE_CALLS})), p AS (SELECT {_SQL_NATIVE_PRICE} AS price)
SELECT CASE WHEN p.price IS NOT NULL THEN {_N.format('s.raw')} END AS total_native,
       {_sql_round(_N.format('s.raw') + ' * p.price', 2)} AS total_usd
FROM s, p
"""

TOTAL_REVENUE_SQL = f"""
WITH s AS (SELECT sum(value_raw) AS raw FROM ({_SQL_REVENUE_CALLS})), p AS (SELECT {_SQL_NATIVE_PRICE} AS price)
SELECT {_sql_round(_N.format('s.raw') + ' * p.price', 2)} AS total_revenue FROM s, p
"""

CREATOR_PAYOUT_TOTAL_SQL = f"""
WITH s AS (SELECT sum(value_raw) AS raw FROM ({_SQL_PAYOUT_CALLS})), p AS (SELECT {_SQL_NATIVE_PRICE} AS price)
SELECT CASE WHEN p.price IS NOT NULL THEN {_sql_round(_N.format('s.raw'), 2)} END AS total_native,
       {_sql_round(_N.format('s.raw') + ' * p.price', 2)} AS total_usd
FROM s, p
"""

RECIPIENT_PAYOUTS_SQL = f"""
SELECT to_address AS recipient, count(*) AS payments, {_N.format('sum(value_raw)')} AS total_native
FROM ({_SQL_PAYOUT_CALLS}) GROUP BY 1
"""

CREATOR_PAYOUTS_MONTHLY_SQL = f"""
SELECT recipient, month, payments, {_N.format('raw')} AS total_native,
       {_N.format('sum(raw) OVER (PARTITION BY recipient ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
           AS cumulative_native
FROM (SELECT to_address AS recipient, date_trunc('month', block_time) AS month, count(*) AS payments,
             sum(value_raw) AS raw
      FROM ({_SQL_PAYOUT_CALLS}) GROUP BY 1, 2)
"""

REVENUE_BY_DAY_CONTRACT_SQL = f"""
WITH d AS (SELECT date_trunc('day', block_time) AS day, to_address AS contract_address, count(*) AS calls,
                  sum(value_raw) AS raw
           FROM ({_SQL_REVENUE_CALLS}) GROUP BY 1, 2),
p AS (SELECT price_time AS day, max(price) AS price FROM prices
      WHERE symbol = 'RDG' AND blockchain = 'ridge' AND price_time = date_trunc('day', price_time) GROUP BY 1)
SELECT d.day, d.contract_address, d.calls, {_N.format('d.raw')} AS revenue_native,
       {_N.format('d.raw')} * p.price AS revenue_usd
FROM d LEFT JOIN p ON d.day = p.day
"""

_SQL_HOLDINGS = """
SELECT token, lower(contract_address) AS contract_address, decimals, lower(inflow_wallet) AS inflow_wallet,
       lower(outflow_wallet) AS outflow_wallet, peg_usd FROM holdings
"""


def _sql_flows(holdings: str) -> str:
    return f"""
WITH h AS ({holdings}),
t AS (SELECT DISTINCT lower(tx_hash) AS k1, trace_address AS k2, lower(from_address) AS f, lower(to_address) AS t,
             value_raw AS v FROM traces WHERE success),
x AS (SELECT DISTINCT lower(tx_hash) AS k1, evt_index AS k2, lower(contract_address) AS c, lower(from_address) AS f,
             lower(to_address) AS t, amount_raw AS v FROM token_transfers),
e AS (SELECT h.token, 1 AS dir, t.v FROM t JOIN h ON h.contract_address IS NULL AND t.t = h.inflow_wallet
      UNION ALL SELECT h.token, -1, t.v FROM t JOIN h ON h.contract_address IS NULL AND t.f = h.outflow_wallet
      UNION ALL SELECT h.token, 1, x.v FROM x JOIN h ON x.c = h.contract_address AND x.t = h.inflow_wallet
      UNION ALL SELECT h.token, -1, x.v FROM x JOIN h ON x.c = h.contract_address AND x.f = h.outflow_wallet),
s AS (SELECT token, sum(v) FILTER (WHERE dir = 1) AS r, sum(v) FILTER (WHERE dir = -1) AS s,
             count(*) FILTER (WHERE dir = 1) AS ni, count(*) FILTER (WHERE dir = -1) AS no FROM e GROUP BY 1)
SELECT h.*, coalesce(s.r, 0::DECIMAL(38,0)) AS r, coalesce(s.s, 0::DECIMAL(38,0)) AS s,
       coalesce(s.ni, 0) AS ni, coalesce(s.no, 0) AS no
FROM h LEFT JOIN s USING (token)
"""


_SQL_HOLDING_PRICE = """
(CASE WHEN f.contract_address IS NULL THEN (SELECT arg_max(price, (price_time, price)) FROM prices WHERE symbol = 'RDG')
      ELSE (SELECT arg_max(price, (price_time, price)) FROM prices
            WHERE lower(prices.contract_address) = f.contract_address) END)
"""

WALLET_FLOWS_SQL = f"""
SELECT token, {_sql_scaled('r', 'decimals')} AS received, {_sql_scaled('s', 'decimals')} AS sent,
       {_sql_scaled('CAST(r - s AS DECIMAL(38,0))', 'decimals')} AS net, ni AS inflow_rows, no AS outflow_rows
FROM ({_sql_flows(_SQL_HOLDINGS)})
"""

TREASURY_PORTFOLIO_SQL = f"""
WITH f AS ({_sql_flows(_SQL_HOLDINGS)}),
b AS (SELECT token,
             {_sql_scaled("CASE WHEN ni = 0 THEN 0::DECIMAL(38,0) WHEN inflow_wallet = outflow_wallet "
                          "THEN CAST(r - s AS DECIMAL(38,0)) ELSE r END", 'decimals')} AS balance,
             CASE WHEN peg_usd IS NOT NULL THEN peg_usd WHEN ni > 0 THEN coalesce({_SQL_HOLDING_PRICE}, 0.0)
                  ELSE 0.0 END AS price
      FROM f)
SELECT token, balance, price, {_sql_round('balance * price', 2)} AS usd_value FROM b
ORDER BY usd_value DESC, token
"""

TREASURY_PORTFOLIO_NET_SQL = f"""
WITH f AS ({_sql_flows(_SQL_HOLDINGS.replace("lower(outflow_wallet) AS outflow_wallet", "lower(inflow_wallet) AS outflow_wallet"))}),
b AS (SELECT token, {_sql_scaled('CAST(r - s AS DECIMAL(38,0))', 'decimals')} AS balance,
             coalesce(peg_usd, {_SQL_HOLDING_PRICE}) AS price FROM f)
SELECT token, balance, price, {_sql_round('balance * price', 2)} AS usd_value FROM b
"""

TREASURY_DAILY_BALANCE_SQL = f"""
WITH w AS (SELECT lower(address) AS a FROM watchlist WHERE role = 'treasury'),
t AS (SELECT DISTINCT lower(tx_hash) AS k1, trace_address AS k2, block_time, lower(from_address) AS f,
             lower(to_address) AS t, value_raw AS v FROM traces
      WHERE success AND value_raw > 0 AND (lower(to_address) IN (SELECT a FROM w) OR lower(from_address) IN (SELECT a FROM w))),
d AS (SELECT date_trunc('day', block_time) AS day,
             coalesce(sum(v) FILTER (WHERE t IN (SELECT a FROM w)), 0::DECIMAL(38,0)) AS i,
             coalesce(sum(v) FILTER (WHERE f IN (SELECT a FROM w)), 0::DECIMAL(38,0)) AS o FROM t GROUP BY 1)
SELECT day, {_N.format('i')} AS inflow_native, {_N.format('o')} AS outflow_native,
       {_N.format('CAST(i - o AS DECIMAL(38,0))')} AS net_native,
       {_N.format('CAST(sum(i - o) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0))')}
           AS closing_balance
FROM d
"""

WALLET_NATIVE_BALANCES_SQL = f"""
WITH t AS (SELECT DISTINCT lower(tx_hash) AS k1, trace_address AS k2, lower(from_address) AS f,
                  lower(to_address) AS t, value_raw AS v FROM traces WHERE success AND value_raw > 0),
e AS (SELECT t AS address, v AS r, 0::DECIMAL(38,0) AS s FROM t WHERE t IS NOT NULL
      UNION ALL SELECT f, 0::DECIMAL(38,0), v FROM t),
g AS (SELECT address, sum(r) AS r, sum(s) AS s FROM e GROUP BY 1)
SELECT address, {_N.format('r')} AS received_native, {_N.format('s')} AS sent_native,
       {_N.format('CAST(r - s AS DECIMAL(38,0))')} AS net_native FROM g
"""

_SQL_HOLDER_BALANCES = """
WITH x AS (SELECT DISTINCT lower(tx_hash) AS k1, evt_index AS k2, lower(contract_address) AS c,
                  lower(from_address) AS f, lower(to_address) AS t, amount_raw AS v FROM token_transfers),
e AS (SELECT c, t AS holder, v AS r, 0::DECIMAL(38,0) AS s FROM x
      WHERE t IS NOT NULL AND t <> '0x0000000000000000000000000000000000000000' AND t IS DISTINCT FROM f
      UNION ALL SELECT c, f, 0::DECIMAL(38,0), v FROM x
      WHERE f IS NOT NULL AND f <> '0x0000000000000000000000000000000000000000' AND t IS DISTINCT FROM f
      UNION ALL SELECT c, f, v, v FROM x WHERE t = f AND f <> '0x0000000000000000000000000000000000000000')
SELECT c AS token, holder, sum(r) AS received_raw, sum(s) AS sent_raw,
       CAST(sum(r) - sum(s) AS DECIMAL(38,0)) AS balance_raw, count(*) AS transfers
FROM e GROUP BY 1, 2
"""

TOKEN_HOLDER_BALANCES_SQL = _SQL_HOLDER_BALANCES

TOP_TOKEN_HOLDERS_SQL = f"""
WITH h AS ({_SQL_HOLDINGS}), b AS ({_SQL_HOLDER_BALANCES}),
r AS (SELECT h.token AS name, h.decimals, b.holder, b.balance_raw,
             row_number() OVER (PARTITION BY b.token ORDER BY b.balance_raw DESC, b.holder) AS rank
      FROM b JOIN h ON b.token = h.contract_address)
SELECT name AS token, rank, holder, {_sql_scaled('balance_raw', 'decimals')} AS balance FROM r WHERE rank <= 10
"""

HOLDER_CONCENTRATION_SQL = f"""
WITH b AS (SELECT * FROM ({_SQL_HOLDER_BALANCES}) WHERE balance_raw > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY balance_raw DESC, holder) AS rk FROM b)
SELECT token, count(*) AS holders, CAST(sum(balance_raw) AS DECIMAL(38,0)) AS total_positive_raw,
       CAST(CAST(sum(balance_raw) FILTER (WHERE rk <= 10) AS VARCHAR) AS DOUBLE)
           / CAST(CAST(sum(balance_raw) AS VARCHAR) AS DOUBLE) AS top10_share
FROM r GROUP BY 1
"""

TOKEN_FLOWS_DAILY_SQL = f"""
WITH h AS (SELECT * FROM ({_SQL_HOLDINGS}) WHERE contract_address IS NOT NULL),
x AS (SELECT DISTINCT lower(tx_hash) AS k1, evt_index AS k2, block_time, lower(contract_address) AS c,
             lower(from_address) AS f, lower(to_address) AS t, amount_raw AS v FROM token_transfers),
j AS (SELECT h.token, h.decimals, x.* , x.t = h.inflow_wallet AS is_in, x.f = h.outflow_wallet AS is_out
      FROM x JOIN h ON x.c = h.contract_address WHERE x.t = h.inflow_wallet OR x.f = h.outflow_wallet),
d AS (SELECT token, decimals, date_trunc('day', block_time) AS day,
             coalesce(sum(v) FILTER (WHERE is_in), 0::DECIMAL(38,0)) AS i,
             coalesce(sum(v) FILTER (WHERE is_out), 0::DECIMAL(38,0)) AS o, count(*) AS transfers
      FROM j GROUP BY 1, 2, 3)
SELECT token, day, {_sql_scaled('i', 'decimals')} AS inflow, {_sql_scaled('o', 'decimals')} AS outflow,
       {_sql_scaled('CAST(i - o AS DECIMAL(38,0))', 'decimals')} AS net, transfers
FROM d
"""
