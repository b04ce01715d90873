"""Per-wallet activity: totals, ranks, per-contract counts, leaderboard, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, round_half_away, utc_day, utc_hour
from chainledger.functions.ranking import global_row_number
from chainledger.operators.common import SQL_INTERACTIONS, TX_KEY, interactions, once, sql_native, sql_round
from chainledger.operators.prices import hourly_symbol_price
from chainledger.session import cut_lineage

ACTIVITY_COLUMNS = ["user_address", "total_transactions", "active_days", "contracts_interacted",
                    "total_native_sent", "first_interaction", "latest_interaction"]


def wallet_summary(inter: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per wallet: counts, exact raw volume, first/last time and pivot-contract counts.

    Two-level aggregation: first per (wallet, day, contract) - a partial
    aggregation that shrinks a hot bot wallet to one row per day and contract
    - then per wallet, where the distinct day and contract counts only see
    those few rows.
    """
    slot1, slot2 = cfg.pivot_contracts
    level1 = (
        inter.groupBy("user_address", utc_day(F.col("block_time")).alias("day"), "contract_address")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value_raw").alias("raw"),
             F.min("block_time").alias("first"), F.max("block_time").alias("last"))
    )

    def slot_count(address):
        if address is None:
            return F.lit(0).cast("long")
        return F.coalesce(F.sum(F.when(F.col("contract_address") == address, F.col("n"))), F.lit(0)).cast("long")

    return level1.groupBy("user_address").agg(
        F.sum("n").cast("long").alias("total_transactions"),
        F.countDistinct("day").alias("active_days"),
        F.countDistinct("contract_address").alias("contracts_interacted"),
        F.sum("raw").alias("sent_raw"),
        F.min("first").alias("first_interaction"),
        F.max("last").alias("latest_interaction"),
        slot_count(slot1).alias("contract_1_transactions"),
        slot_count(slot2).alias("contract_2_transactions"),
    )


def wallet_activity(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per wallet: successful contract transactions, active days, contracts, native sent, first/last time."""
    summary = wallet_summary(interactions(tx, cfg), cfg)
    return summary.withColumn("total_native_sent", native(F.col("sent_raw"))).select(*ACTIVITY_COLUMNS)


def activity_score(cfg: PlatformConfig):
    """Weighted sum of the three counts, exact in decimals, then a double."""
    w_tx, w_days, w_contracts = (F.lit(w).cast("decimal(3,2)") for w in cfg.score_weights)
    return (w_tx * F.col("total_transactions") + w_days * F.col("active_days")
            + w_contracts * F.col("contracts_interacted")).cast("double")


def wallet_rankings(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Score, transaction rank and volume rank for every wallet (ranks 1..N, ties by address)."""
    summary = wallet_summary(interactions(tx, cfg), cfg).select(
        "user_address", "total_transactions", "active_days", "contracts_interacted", "sent_raw")
    by_tx = global_row_number(summary, [F.col("total_transactions").desc(), F.col("user_address").asc()], "tx_rank")
    ranked = global_row_number(by_tx, [F.col("sent_raw").desc(), F.col("user_address").asc()], "volume_rank")
    return ranked.select(
        "user_address", "total_transactions", native(F.col("sent_raw")).alias("total_native_sent"),
        activity_score(cfg).alias("activity_score"), "tx_rank", "volume_rank",
    )


def contract_breakdown(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per wallet and contract: distinct successful hashes and exact native sent."""
    return (
        interactions(tx, cfg).groupBy("user_address", "contract_address")
        .agg(F.count(F.lit(1)).alias("contract_transactions"), F.sum("value_raw").alias("raw"))
        .select("user_address", "contract_address", "contract_transactions",
                native(F.col("raw")).alias("contract_native_sent"))
    )


def contract_pivot(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """One count column per pivoted contract for every wallet; 0 when unused."""
    return wallet_summary(interactions(tx, cfg), cfg).select(
        "user_address", "contract_1_transactions", "contract_2_transactions")


def volume_ranks_of(summary: DataFrame, chosen: list) -> DataFrame:
    """Volume rank among all wallets (sent desc, address asc) of a few chosen wallets.

    Instead of sorting every wallet, each wallet is placed by how many of the
    chosen wallets (sorted in volume order) are at or ahead of it; those
    positions are counted with one aggregation of at most ``len(chosen) + 1``
    groups, and a chosen wallet's rank is one plus the wallets placed before
    it.  ``chosen`` is bounded by the report size, never by the data.
    """
    spark = summary.sparkSession
    keyed = sorted(((-1 if r["sent_raw"] is None else int(r["sent_raw"]), r["user_address"]) for r in chosen),
                   key=lambda k: (-k[0], k[1]))
    if not keyed:
        return spark.createDataFrame([], "user_address string, volume_rank long")
    thresholds = F.array(*[F.struct(F.lit(str(v)).cast("decimal(38,0)").alias("s"), F.lit(a).alias("a"))
                           for v, a in keyed])
    ws = F.coalesce(F.col("sent_raw").cast("decimal(38,0)"), F.lit(-1).cast("decimal(38,0)"))
    wa = F.col("user_address")
    at_or_ahead = F.size(F.filter(thresholds, lambda t: (t["s"] > ws) | ((t["s"] == ws) & (t["a"] <= wa))))
    counts = dict(summary.groupBy(at_or_ahead.alias("k")).count().collect())
    rows, before = [], 0
    for i, (_, address) in enumerate(keyed, start=1):
        before += counts.get(i - 1, 0)
        rows.append((address, before + 1))
    return spark.createDataFrame(rows, "user_address string, volume_rank long")


def user_leaderboard(tx: DataFrame, prices: DataFrame, cfg: PlatformConfig, top_n: int | None = None) -> DataFrame:
    """The ``top_n`` wallets by successful contract transactions.

    Rows are chosen by transaction count but ordered by activity score.  The
    volume rank covers all wallets, so it can exceed ``top_n``.  USD value is
    the lifetime volume at the mean native price of the wallet's last active
    hour (NULL when that hour has no tick).
    """
    n = cfg.top_n if top_n is None else top_n
    # Per-wallet rows are read three times (top-k, volume ranks, output), so
    # they are materialised once instead of re-scanning the transactions.
    summary = cut_lineage(wallet_summary(interactions(tx, cfg), cfg))
    # Distributed top-k (TakeOrderedAndProject), then positions among n rows.
    top = summary.orderBy(F.col("total_transactions").desc(), F.col("user_address").asc()).limit(n)
    top = top.withColumn("tx_rank", F.row_number().over(
        Window.orderBy(F.col("total_transactions").desc(), F.col("user_address").asc())).cast("long"))
    volume = volume_ranks_of(summary, top.select("user_address", "sent_raw").collect())
    hour_price = hourly_symbol_price(prices, cfg.native_symbol)
    top = (
        top.join(F.broadcast(volume), "user_address")
        .withColumn("hour", utc_hour(F.col("latest_interaction")))
        .join(hour_price, "hour", "left")
    )
    sent = native(F.col("sent_raw"))
    return top.select(
        "user_address", "total_transactions", "active_days",
        round_half_away(sent, 4).alias("total_native_sent"),
        round_half_away(sent * F.col("hour_price"), 2).alias("total_usd_value"),
        "first_interaction", "latest_interaction", "contracts_interacted",
        round_half_away(activity_score(cfg), 2).alias("activity_score"),
        "tx_rank", "volume_rank", "contract_1_transactions", "contract_2_transactions",
    ).orderBy(F.col("activity_score").desc(), F.col("user_address").asc())


def wallet_sessions(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Split each wallet's interactions into sessions broken by gaps over the threshold.

    Sessions are first found inside (wallet, hour) buckets, so a hot wallet is
    spread over many tasks; a second, small window over each wallet's bucket
    summaries decides whether a bucket's first session continues the previous
    bucket's last one, and numbers the sessions.
    """
    gap = cfg.session_gap_seconds
    inter = interactions(tx, cfg).select("user_address", "tx_hash", "block_time").withColumn(
        "bucket", utc_hour(F.col("block_time")))
    in_bucket = Window.partitionBy("user_address", "bucket").orderBy("block_time", "tx_hash")
    prev = F.lag("block_time").over(in_bucket)
    breaks = (F.unix_micros(F.col("block_time")) - F.unix_micros(prev)) > gap * 1_000_000
    rows = inter.withColumn("brk", F.coalesce(breaks, F.lit(False)).cast("int")).withColumn(
        "local", F.sum("brk").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = rows.groupBy("user_address", "bucket").agg(
        F.min("block_time").alias("b_first"), F.max("block_time").alias("b_last"),
        (F.max("local") + 1).alias("n_local"))
    per_wallet = Window.partitionBy("user_address").orderBy("bucket")
    prev_last = F.lag("b_last").over(per_wallet)
    starts_new = prev_last.isNull() | (
        (F.unix_micros(F.col("b_first")) - F.unix_micros(prev_last)) > gap * 1_000_000)
    buckets = buckets.withColumn("new", starts_new.cast("int")).withColumn(
        "contrib", F.col("n_local") - 1 + F.col("new"))
    buckets = buckets.withColumn(
        "before", F.coalesce(F.sum("contrib").over(per_wallet.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    buckets = buckets.select("user_address", "bucket", (F.col("before") + F.col("new")).alias("idx0"))
    numbered = rows.join(buckets, ["user_address", "bucket"]).withColumn(
        "session_index", (F.col("idx0") + F.col("local")).cast("long"))
    return (
        numbered.groupBy("user_address", "session_index")
        .agg(F.min("block_time").alias("session_start"), F.max("block_time").alias("session_end"),
             F.count(F.lit(1)).alias("interactions"))
        .select("user_address", "session_index", "session_start", "session_end", "interactions",
                F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
                .cast("long").alias("duration_seconds"))
    )


def whale_transactions(tx: DataFrame, prices: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Successful transactions worth at least the whale threshold at their hour's mean native price.

    The hour-price table has one row per calendar hour of the feed, so its
    size is bounded by the time span, not by data volume, and it is broadcast.
    """
    hour_price = hourly_symbol_price(prices, cfg.native_symbol)
    candidates = (
        tx.filter(F.col("success") & (F.col("value_raw") > 0))
        .select("tx_hash", "block_time", "from_address", "to_address", "value_raw")
        .withColumn("hour", utc_hour(F.col("block_time")))
        .join(F.broadcast(hour_price), "hour")
        .withColumn("native_value", native(F.col("value_raw")))
        .withColumn("usd_value", F.col("native_value") * F.col("hour_price"))
        .filter(F.col("usd_value") >= F.lit(cfg.whale_usd))
    )
    return once(candidates, TX_KEY).select(
        "tx_hash", "block_time", "from_address", "to_address", "native_value", "usd_value")


SQL_WALLET_SUMMARY = f"""
SELECT user_address, count(*) AS total_transactions,
       count(DISTINCT date_trunc('day', block_time)) AS active_days,
       count(DISTINCT contract_address) AS contracts_interacted, sum(value_raw) AS sent_raw,
       min(block_time) AS first_interaction, max(block_time) AS latest_interaction,
       count(*) FILTER (WHERE contract_address =
           (SELECT lower(address) FROM watchlist WHERE role = 'contract' AND pivot_slot = 1)) AS c1,
       count(*) FILTER (WHERE contract_address =
           (SELECT lower(address) FROM watchlist WHERE role = 'contract' AND pivot_slot = 2)) AS c2
FROM ({SQL_INTERACTIONS}) GROUP BY user_address
"""

WALLET_ACTIVITY_SQL = f"""
SELECT user_address, total_transactions, active_days, contracts_interacted,
       {sql_native('sent_raw')} AS total_native_sent, first_interaction, latest_interaction
FROM ({SQL_WALLET_SUMMARY})
"""

WALLET_RANKINGS_SQL = f"""
SELECT user_address, total_transactions, {sql_native('sent_raw')} AS total_native_sent,
       CAST(0.4 * total_transactions + 0.3 * active_days + 0.3 * contracts_interacted AS DOUBLE) AS activity_score,
       row_number() OVER (ORDER BY total_transactions DESC, user_address) AS tx_rank,
       row_number() OVER (ORDER BY sent_raw DESC, user_address) AS volume_rank
FROM ({SQL_WALLET_SUMMARY})
"""

CONTRACT_BREAKDOWN_SQL = f"""
SELECT user_address, contract_address, count(*) AS contract_transactions,
       {sql_native('sum(value_raw)')} AS contract_native_sent
FROM ({SQL_INTERACTIONS}) GROUP BY 1, 2
"""

CONTRACT_PIVOT_SQL = f"""
SELECT user_address, c1 AS contract_1_transactions, c2 AS contract_2_transactions FROM ({SQL_WALLET_SUMMARY})
"""

SQL_HOURLY_NATIVE_PRICE = """
SELECT date_trunc('hour', price_time) AS hour,
       list_reduce(list_sort(list(price)), lambda a, b: a + b) / count(*) AS hour_price
FROM (SELECT DISTINCT price_time, blockchain, lower(contract_address) AS c, symbol, decimals, price
      FROM prices WHERE symbol = 'RDG')
GROUP BY 1
"""

USER_LEADERBOARD_SQL = f"""
WITH s AS ({SQL_WALLET_SUMMARY}),
r AS (SELECT *, row_number() OVER (ORDER BY total_transactions DESC, user_address) AS tx_rank,
             row_number() OVER (ORDER BY sent_raw DESC, user_address) AS volume_rank FROM s),
h AS ({SQL_HOURLY_NATIVE_PRICE})
SELECT user_address, total_transactions, active_days,
       {sql_round(sql_native('sent_raw'), 4)} AS total_native_sent,
       {sql_round(sql_native('sent_raw') + ' * h.hour_price', 2)} AS total_usd_value,
       first_interaction, latest_interaction, contracts_interacted,
       {sql_round('CAST(0.4 * total_transactions + 0.3 * active_days + 0.3 * contracts_interacted AS DOUBLE)', 2)}
           AS activity_score,
       tx_rank, volume_rank, c1 AS contract_1_transactions, c2 AS contract_2_transactions
FROM r LEFT JOIN h ON date_trunc('hour', r.latest_interaction) = h.hour
WHERE tx_rank <= 100
ORDER BY activity_score DESC, user_address
"""

WALLET_SESSIONS_SQL = f"""
WITH i AS (SELECT user_address, tx_hash, block_time FROM ({SQL_INTERACTIONS})),
g AS (SELECT *, CASE WHEN epoch_us(block_time) - epoch_us(lag(block_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
      FROM i WINDOW w AS (PARTITION BY user_address ORDER BY block_time, tx_hash)),
s AS (SELECT *, 1 + sum(brk) OVER (PARTITION BY user_address ORDER BY block_time, tx_hash
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM g)
SELECT user_address, CAST(session_index AS BIGINT) AS session_index, min(block_time) AS session_start,
       max(block_time) AS session_end, count(*) AS interactions,
       CAST(floor((epoch_us(max(block_time)) - epoch_us(min(block_time))) / 1000000) AS BIGINT) AS duration_seconds
FROM s GROUP BY 1, 2
"""

WHALE_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT lower(tx_hash) AS tx_hash, block_time, lower(from_address) AS from_address,
                  lower(to_address) AS to_address, value_raw
           FROM transactions WHERE success),
h AS ({SQL_HOURLY_NATIVE_PRICE})
SELECT tx_hash, block_time, from_address, to_address, {sql_native('value_raw')} AS native_value,
       {sql_native('value_raw')} * h.hour_price AS usd_value
FROM t JOIN h ON date_trunc('hour', t.block_time) = h.hour
WHERE {sql_native('value_raw')} * h.hour_price >= 5000
"""
