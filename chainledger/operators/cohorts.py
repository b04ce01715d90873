"""First interactions, wallet numbers, monthly cohorts and daily new/returning mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import month_offset, native, round_half_away, utc_day, utc_month
from chainledger.functions.ranking import global_row_number
from chainledger.functions.rosters import ordered_roster, roster_entry
from chainledger.operators.common import SQL_INTERACTIONS, interactions, sql_native, sql_round
from chainledger.session import cut_lineage


def first_seen(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """First active day and time of each wallet."""
    return (
        interactions(tx, cfg).groupBy("user_address").agg(F.min("block_time").alias("first_time"))
        .select("user_address", utc_day(F.col("first_time")).alias("first_day"), "first_time")
    )


def wallet_days(inter: DataFrame) -> DataFrame:
    """One row per wallet and active day: transactions that day and the day's first time.

    Every cohort job is built from this table.  It is materialised once in the
    shared checkpoint folder, so the labels, the daily mix and the monthly
    cohorts all read it instead of each scanning and de-duplicating the
    transactions again.
    """
    return cut_lineage(inter.groupBy("user_address", utc_day(F.col("block_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("block_time").alias("first_time")))


def labels_from(wd: DataFrame) -> DataFrame:
    """``Wallet_n`` numbers by first interaction time (ties by address) and lifetime counts."""
    per_wallet = wd.groupBy("user_address").agg(
        F.min("first_time").alias("first_time"), F.sum("n").cast("long").alias("total_interactions"))
    numbered = global_row_number(per_wallet, [F.col("first_time").asc(), F.col("user_address").asc()],
                                 "wallet_number")
    return numbered.withColumn("wallet_id", F.concat(F.lit("Wallet_"), F.col("wallet_number").cast("string")))


def wallet_labels(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    return labels_from(wallet_days(interactions(tx, cfg))).select(
        "user_address", "wallet_number", "wallet_id", "total_interactions")


def activity_by_month(wd: DataFrame) -> DataFrame:
    """Per wallet and month: cohort month, calendar-month offset, distinct days and hashes.

    Built from wallet-day rows; the cohort is the wallet's earliest month,
    found with a window over its few month rows (no join).
    """
    months = wd.groupBy("user_address", utc_month(F.col("day")).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("days_active"), F.sum("n").cast("long").alias("transactions"))
    cohort = F.min("activity_month").over(Window.partitionBy("user_address"))
    return months.withColumn("cohort_month", cohort).withColumn(
        "months_since_join", month_offset(F.col("activity_month"), F.col("cohort_month")))


def cohort_activity(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    return activity_by_month(wallet_days(interactions(tx, cfg))).select(
        "user_address", "activity_month", "cohort_month", "months_since_join", "days_active", "transactions")


def retention_from(wd: DataFrame, labels: DataFrame, max_offset: int) -> DataFrame:
    monthly = activity_by_month(wd).filter(F.col("months_since_join").between(0, max_offset))
    stats = monthly.groupBy("cohort_month", "months_since_join").agg(
        F.count(F.lit(1)).alias("active_wallets"),
        F.avg("days_active").alias("avg_days_active"),
        F.avg("transactions").alias("avg_transactions"),
    )
    named = monthly.join(labels.select("user_address", "wallet_number", "wallet_id"), "user_address")
    roster = ordered_roster(named, ["cohort_month", "months_since_join"], F.col("wallet_number"),
                            roster_entry(F.col("wallet_id"), F.col("transactions")), "roster")
    return stats.join(roster, ["cohort_month", "months_since_join"])


def cohort_retention(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per cohort and month offset 0..max: active wallets, mean days and transactions, roster."""
    wd = wallet_days(interactions(tx, cfg))
    return retention_from(wd, labels_from(wd), cfg.max_month_offset).select(
        "cohort_month", "months_since_join", "active_wallets", "avg_days_active", "avg_transactions", "roster")


def daily_users_from(wd: DataFrame, labels: DataFrame) -> DataFrame:
    days = wd.select("user_address", "day")
    return days.join(labels, "user_address").select(
        "day", "user_address",
        F.when(F.col("day") == utc_day(F.col("first_time")), F.lit("New")).otherwise(F.lit("Returning"))
        .alias("user_type"),
        "wallet_id", "wallet_number", F.col("total_interactions").cast("long").alias("total_interactions"),
    )


def classify_daily_users(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """One row per wallet and active day: New on its first day, else Returning."""
    wd = wallet_days(interactions(tx, cfg))
    return daily_users_from(wd, labels_from(wd)).drop("wallet_number")


def user_mix_from(daily_users: DataFrame) -> DataFrame:
    mix = daily_users.groupBy("day").agg(
        F.count(F.when(F.col("user_type") == "New", 1)).alias("new_users"),
        F.count(F.when(F.col("user_type") == "Returning", 1)).alias("returning_users"),
    ).withColumn("total_users", F.col("new_users") + F.col("returning_users"))
    # One row per active day: an unpartitioned running total is bounded by the calendar.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return mix.withColumn("cumulative_users", F.sum("new_users").over(running).cast("long"))


def daily_user_mix(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per day: new, returning and total wallets, returning share and running wallet total."""
    wd = wallet_days(interactions(tx, cfg))
    mix = user_mix_from(daily_users_from(wd, labels_from(wd)))
    return mix.select(
        "day", "new_users", "returning_users", "total_users",
        (F.lit(100.0) * F.col("returning_users") / F.col("total_users")).alias("returning_user_percentage"),
        "cumulative_users",
    )


def daily_wallet_rosters(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per day: ordered text lists of new and returning wallets with lifetime counts."""
    wd = wallet_days(interactions(tx, cfg))
    users = daily_users_from(wd, labels_from(wd))
    entry = roster_entry(F.col("wallet_id"), F.col("total_interactions"))
    new = ordered_roster(users.filter(F.col("user_type") == "New"), ["day"], F.col("wallet_number"), entry,
                         "new_wallets")
    ret = ordered_roster(users.filter(F.col("user_type") == "Returning"), ["day"], F.col("wallet_number"), entry,
                         "returning_wallets")
    days = users.select("day").distinct()
    return days.join(new, "day", "left").join(ret, "day", "left").select(
        "day", F.coalesce(F.col("new_wallets"), F.lit("")).alias("new_wallets"),
        F.coalesce(F.col("returning_wallets"), F.lit("")).alias("returning_wallets"))


def retention_report(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Daily user mix beside the retention of the cohort that joined in the day's month.

    Each day repeats once per active offset of its month's cohort, so daily
    counts must not be summed over rows.  Both sides are small in rows (day
    grain and cohort-offset grain) by the time they meet, but rosters grow
    with the wallet count, so the join is left to the planner, not broadcast.
    """
    wd = wallet_days(interactions(tx, cfg))
    labels = labels_from(wd)
    mix = user_mix_from(daily_users_from(wd, labels))
    cohorts = retention_from(wd, labels, cfg.max_month_offset)
    joined = mix.join(cohorts, utc_month(mix["day"]) == cohorts["cohort_month"], "left")
    return joined.select(
        "day", "new_users", "returning_users", "total_users",
        round_half_away(F.lit(100.0) * F.col("returning_users") / F.col("total_users"), 2)
        .alias("returning_user_percentage"),
        "cumulative_users", "cohort_month", "months_since_join",
        F.col("active_wallets").alias("cohort_active_users"),
        round_half_away(F.col("avg_days_active"), 1).alias("avg_days_active"),
        round_half_away(F.col("avg_transactions"), 1).alias("avg_transactions"),
        F.col("roster").alias("active_wallets"),
    ).orderBy(F.col("day").desc(), F.col("months_since_join").asc_nulls_last())


def cohort_value_ltv(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Native value per cohort and month offset, with cumulative value per cohort wallet."""
    inter = interactions(tx, cfg)
    monthly = inter.groupBy("user_address", utc_month(F.col("block_time")).alias("activity_month")).agg(
        F.sum("value_raw").alias("raw"))
    monthly = monthly.withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("user_address")))
    monthly = monthly.withColumn("months_since_join", month_offset(F.col("activity_month"), F.col("cohort_month")))
    per_offset = monthly.groupBy("cohort_month", "months_since_join").agg(
        F.count(F.lit(1)).alias("active_wallets"), F.sum("raw").alias("raw"))
    size = per_offset.filter(F.col("months_since_join") == 0).select(
        "cohort_month", F.col("active_wallets").alias("cohort_size"))
    running = Window.partitionBy("cohort_month").orderBy("months_since_join").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_offset.join(size, "cohort_month").select(
        "cohort_month", "months_since_join", "cohort_size", "active_wallets",
        native(F.col("raw")).alias("native_sent"),
        (native(F.sum("raw").over(running)) / F.col("cohort_size")).alias("cumulative_native_per_wallet"),
    )


def entry_contract_retention(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Retention over offsets 0..max by the contract of each wallet's earliest interaction."""
    inter = interactions(tx, cfg)
    wallets = inter.groupBy("user_address").agg(
        F.min(F.struct("block_time", "contract_address")).alias("first"))
    wallets = wallets.select("user_address", F.col("first.contract_address").alias("entry_contract"),
                             utc_month(F.col("first.block_time")).alias("cohort_month"))
    months = inter.select("user_address", utc_month(F.col("block_time")).alias("activity_month")).distinct()
    active = (
        months.join(wallets, "user_address")
        .withColumn("months_since_join", month_offset(F.col("activity_month"), F.col("cohort_month")))
        .filter(F.col("months_since_join").between(0, cfg.max_month_offset))
        .groupBy("entry_contract", "months_since_join").agg(F.count(F.lit(1)).alias("active_wallets"))
    )
    sizes = wallets.groupBy("entry_contract").agg(F.count(F.lit(1)).alias("cohort_wallets"))
    grid = sizes.withColumn("months_since_join",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cfg.max_month_offset).cast("long"))))
    return grid.join(active, ["entry_contract", "months_since_join"], "left").select(
        "entry_contract", "months_since_join", "cohort_wallets",
        F.coalesce(F.col("active_wallets"), F.lit(0)).cast("long").alias("active_wallets"),
        (F.coalesce(F.col("active_wallets"), F.lit(0)) / F.col("cohort_wallets")).alias("retention"),
    )


def active_wallets_rolling(tx: DataFrame, cfg: PlatformConfig, windows=(7, 30)) -> DataFrame:
    """Daily, 7-day and 30-day distinct active wallets for every calendar day of the span.

    A wallet counts for day D of a w-day window when it was active on one of
    the w days ending at D.  Each wallet-day d covers [d, min(d+w-1, next-1)],
    intervals that never overlap for one wallet, so each becomes a +1/-1 pair
    of events and the window count is a running sum over the calendar: no
    distinct count and no per-day fan-out.  All events of a wallet-day come
    from one ``explode``, so the transactions are scanned once; the per-day
    event totals are a small, calendar-sized table.
    """
    wd = interactions(tx, cfg).select("user_address", utc_day(F.col("block_time")).alias("day")).distinct()
    wd = wd.withColumn("d", F.to_date("day"))
    nxt = F.lead("d").over(Window.partitionBy("user_address").orderBy("d"))
    wd = wd.withColumn("next", nxt)

    def event(w, at, delta):
        return F.struct(F.lit(w).alias("w"), at.alias("at"), F.lit(delta).alias("delta"))

    # Window 0 marks the active day itself: its total is the day's distinct wallets.
    events = [event(0, F.col("d"), 1)]
    for w in windows:
        end = F.date_add(F.col("d"), w)  # first day no longer covered by this activity
        stop = F.when(F.col("next").isNull(), end).otherwise(F.least(end, F.col("next")))
        events += [event(w, F.col("d"), 1), event(w, stop, -1)]
    ev = wd.select(F.explode(F.array(*events)).alias("e")).select("e.*")
    keys = [0, *windows]
    deltas = cut_lineage(ev.groupBy("at").pivot("w", keys).agg(F.sum("delta")).fillna(0, [str(k) for k in keys]))
    lo, hi = deltas.filter(F.col("0") > 0).agg(F.min("at"), F.max("at")).first()
    spark = tx.sparkSession
    if lo is None:
        return spark.createDataFrame([], "day timestamp, dau bigint, wau bigint, mau bigint")
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("d"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = cal.join(deltas.withColumnRenamed("at", "d"), "d", "left")
    cols = [F.coalesce(F.col("0"), F.lit(0)).cast("long").alias("dau")]
    names = {7: "wau", 30: "mau"}
    for w in windows:
        cols.append(F.sum(F.coalesce(F.col(str(w)), F.lit(0))).over(running).cast("long").alias(names.get(w, f"w{w}")))
    return out.select(F.col("d").cast("timestamp").alias("day"), *cols)


SQL_LABELS = f"""
SELECT user_address, first_time, total_interactions,
       row_number() OVER (ORDER BY first_time, user_address) AS wallet_number,
       'Wallet_' || CAST(row_number() OVER (ORDER BY first_time, user_address) AS VARCHAR) AS wallet_id
FROM (SELECT user_address, min(block_time) AS first_time, count(*) AS total_interactions
      FROM ({SQL_INTERACTIONS}) GROUP BY 1)
"""

SQL_COHORT_ACTIVITY = f"""
SELECT user_address, activity_month, cohort_month,
       CAST((year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month) AS BIGINT)
           AS months_since_join,
       days_active, transactions
FROM (SELECT user_address, date_trunc('month', block_time) AS activity_month,
             min(date_trunc('month', block_time)) OVER (PARTITION BY user_address) AS cohort_month,
             count(DISTINCT date_trunc('day', block_time)) AS days_active, count(*) AS transactions
      FROM ({SQL_INTERACTIONS}) GROUP BY user_address, date_trunc('month', block_time))
"""

FIRST_SEEN_SQL = f"""
SELECT user_address, date_trunc('day', min(block_time)) AS first_day, min(block_time) AS first_time
FROM ({SQL_INTERACTIONS}) GROUP BY 1
"""

WALLET_LABELS_SQL = f"""
SELECT user_address, wallet_number, wallet_id, total_interactions FROM ({SQL_LABELS})
"""

COHORT_ACTIVITY_SQL = SQL_COHORT_ACTIVITY

SQL_RETENTION = f"""
SELECT c.cohort_month, c.months_since_join, count(*) AS active_wallets,
       avg(c.days_active) AS avg_days_active, avg(c.transactions) AS avg_transactions,
       string_agg(l.wallet_id || ' (' || CAST(c.transactions AS VARCHAR) || ' txns)', ', '
                  ORDER BY l.wallet_number) AS roster
FROM ({SQL_COHORT_ACTIVITY}) c JOIN ({SQL_LABELS}) l USING (user_address)
WHERE c.months_since_join BETWEEN 0 AND 3
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = SQL_RETENTION

SQL_DAILY_USERS = f"""
SELECT d.day, d.user_address,
       CASE WHEN d.day = date_trunc('day', l.first_time) THEN 'New' ELSE 'Returning' END AS user_type,
       l.wallet_id, l.wallet_number, l.total_interactions
FROM (SELECT DISTINCT user_address, date_trunc('day', block_time) AS day FROM ({SQL_INTERACTIONS})) d
JOIN ({SQL_LABELS}) l USING (user_address)
"""

CLASSIFY_DAILY_USERS_SQL = f"""
SELECT day, user_address, user_type, wallet_id, total_interactions FROM ({SQL_DAILY_USERS})
"""

SQL_USER_MIX = f"""
SELECT day, new_users, returning_users, new_users + returning_users AS total_users,
       CAST(sum(new_users) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_users
FROM (SELECT day, count(*) FILTER (WHERE user_type = 'New') AS new_users,
             count(*) FILTER (WHERE user_type = 'Returning') AS returning_users
      FROM ({SQL_DAILY_USERS}) GROUP BY day)
"""

DAILY_USER_MIX_SQL = f"""
SELECT day, new_users, returning_users, total_users,
       100.0::DOUBLE * returning_users / total_users AS returning_user_percentage, cumulative_users
FROM ({SQL_USER_MIX})
"""

DAILY_WALLET_ROSTERS_SQL = f"""
SELECT day,
       coalesce(string_agg(CASE WHEN user_type = 'New' THEN wallet_id || ' (' || CAST(total_interactions AS VARCHAR)
                                || ' txns)' END, ', ' ORDER BY wallet_number), '') AS new_wallets,
       coalesce(string_agg(CASE WHEN user_type = 'Returning' THEN wallet_id || ' ('
                                || CAST(total_interactions AS VARCHAR) || ' txns)' END, ', ' ORDER BY wallet_number), '')
           AS returning_wallets
FROM ({SQL_DAILY_USERS}) GROUP BY day
"""

RETENTION_REPORT_SQL = f"""
SELECT m.day, m.new_users, m.returning_users, m.total_users,
       {sql_round('100.0::DOUBLE * m.returning_users / m.total_users', 2)} AS returning_user_percentage,
       m.cumulative_users, r.cohort_month, r.months_since_join, r.active_wallets AS cohort_active_users,
       {sql_round('r.avg_days_active', 1)} AS avg_days_active,
       {sql_round('r.avg_transactions', 1)} AS avg_transactions,
       r.roster AS active_wallets
FROM ({SQL_USER_MIX}) m LEFT JOIN ({SQL_RETENTION}) r ON date_trunc('month', m.day) = r.cohort_month
ORDER BY m.day DESC, r.months_since_join ASC NULLS LAST
"""

COHORT_VALUE_LTV_SQL = f"""
WITH m AS (SELECT user_address, date_trunc('month', block_time) AS activity_month, sum(value_raw) AS raw
           FROM ({SQL_INTERACTIONS}) GROUP BY 1, 2),
c AS (SELECT *, min(activity_month) OVER (PARTITION BY user_address) AS cohort_month FROM m),
o AS (SELECT cohort_month,
             CAST((year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month)
                  AS BIGINT) AS months_since_join,
             count(*) AS active_wallets, sum(raw) AS raw
      FROM c GROUP BY 1, 2)
SELECT o.cohort_month, o.months_since_join, s.active_wallets AS cohort_size, o.active_wallets,
       {sql_native('o.raw')} AS native_sent,
       {sql_native('sum(o.raw) OVER (PARTITION BY o.cohort_month ORDER BY o.months_since_join ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
           / s.active_wallets AS cumulative_native_per_wallet
FROM o JOIN o s ON s.cohort_month = o.cohort_month AND s.months_since_join = 0
"""

ENTRY_CONTRACT_RETENTION_SQL = f"""
WITH i AS ({SQL_INTERACTIONS}),
w AS (SELECT user_address, arg_min(contract_address, (block_time, contract_address)) AS entry_contract,
             date_trunc('month', min(block_time)) AS cohort_month FROM i GROUP BY 1),
a AS (SELECT w.entry_contract,
             CAST((year(m.mo) - year(w.cohort_month)) * 12 + month(m.mo) - month(w.cohort_month) AS BIGINT) AS k,
             count(*) AS n
      FROM (SELECT DISTINCT user_address, date_trunc('month', block_time) AS mo FROM i) m JOIN w USING (user_address)
      GROUP BY 1, 2),
s AS (SELECT entry_contract, count(*) AS cohort_wallets FROM w GROUP BY 1),
g AS (SELECT entry_contract, cohort_wallets, CAST(unnest(range(0, 4)) AS BIGINT) AS months_since_join FROM s)
SELECT g.entry_contract, g.months_since_join, g.cohort_wallets, coalesce(a.n, 0) AS active_wallets,
       coalesce(a.n, 0) / g.cohort_wallets AS retention
FROM g LEFT JOIN a ON a.entry_contract = g.entry_contract AND a.k = g.months_since_join
"""

ACTIVE_WALLETS_ROLLING_SQL = f"""
WITH wd AS (SELECT DISTINCT user_address, CAST(block_time AS DATE) AS d FROM ({SQL_INTERACTIONS})),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM wd)
SELECT CAST(cal.d AS TIMESTAMPTZ) AS day,
       (SELECT count(*) FROM wd WHERE wd.d = cal.d) AS dau,
       (SELECT count(DISTINCT user_address) FROM wd WHERE wd.d BETWEEN cal.d - 6 AND cal.d) AS wau,
       (SELECT count(DISTINCT user_address) FROM wd WHERE wd.d BETWEEN cal.d - 29 AND cal.d) AS mau
FROM cal
"""
