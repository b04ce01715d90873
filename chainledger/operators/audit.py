"""Checks and profiles that read several ledger tables at once.

Both jobs put the tables' rows under one another, each with its own part of the
columns filled, and aggregate once by key.  That takes one shuffle in place of a
chain of outer joins, and its map side already merges the rows of hot addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native
from chainledger.operators.common import SQL_CONTRACTS, TRACE_KEY, TRANSFER_KEY, TX_KEY, ZERO_ADDRESS, once, sql_native
from chainledger.operators.tags import ADDRESS_TAG_RESOLUTION_SQL, address_tag_resolution
from chainledger.sources.tables import in_list

#: What a transaction and its top-level call must agree on.
SHARED = ("block_number", "block_time", "from_address", "value_raw", "success")


def under_one_another(*tables: DataFrame) -> DataFrame:
    """The rows of all tables; columns that a table lacks are NULL."""
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def ledger_consistency_audit(tx: DataFrame, traces: DataFrame, transfers: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per transaction hash and problem; hashes on which all tables agree have none.

    ``no_transaction``: known to another table only.  ``no_top_call``: its
    traces lack the top-level call.  ``call_differs``: that call disagrees in
    block, time, sender, value or success.  ``no_receipt``: the outcome is
    known but there is no receipt.  ``status_differs``: the receipt says otherwise.
    """
    top = F.when(F.col("trace_address") == "", F.struct(*SHARED))
    status = F.struct(F.col("status"))
    rows = under_one_another(
        tx.select("tx_hash", F.struct(*SHARED).alias("sent")),
        traces.select("tx_hash", top.alias("call")),
        transfers.select("tx_hash"),
        receipts.select(F.lower("transactionHash").alias("tx_hash"), status.alias("receipt")))
    # Repeated rows are copies, so the largest of them is each of them; two receipts may differ.
    known = rows.groupBy("tx_hash").agg(
        F.max("sent").alias("sent"), F.max("call").alias("call"), F.min("receipt").alias("low"), F.max("receipt").alias("high"))
    sent, call, success = F.col("sent"), F.col("call"), F.col("sent.success")
    expected = F.when(success, "0x1").otherwise("0x0")
    problems = F.when(sent.isNull(), F.array(F.lit("no_transaction"))).otherwise(F.array_compact(F.array(
        F.when(call.isNull(), "no_top_call").when(~call.eqNullSafe(sent), "call_differs"),
        F.when(success.isNotNull() & F.col("low").isNull(), "no_receipt"),
        F.when(success.isNotNull() & ((F.col("low.status") != expected) | (F.col("high.status") != expected)), "status_differs"))))
    return known.select("tx_hash", F.explode(problems).alias("problem"))


def address_profiles(tx: DataFrame, traces: DataFrame, transfers: DataFrame, watchlist: DataFrame, tags: DataFrame,
                     cfg: PlatformConfig) -> DataFrame:
    """Role, tag, lifetime, balance, tokens, platform use and payouts of every address on the ledger.

    Amounts and lifetimes are merged by address and token first, which leaves
    few rows even of an address that is in half of the ledger, then by address.
    """
    sender, to = F.col("from_address"), F.col("to_address")
    zero = F.lit(0).cast("decimal(38,0)")

    def sides(**columns: tuple) -> F.Column:
        """A row for each side of a transfer, with what the sender and what the recipient gets of each column."""
        side = lambda address, k: F.struct(address.alias("address"), *(both[k].alias(name) for name, both in columns.items()))
        return F.explode(F.filter(F.array(side(sender, 0), side(to, 1)), lambda s: s["address"].isNotNull())).alias("side")

    t = once(tx.select(*TX_KEY, "block_time", "from_address", "to_address", "success"), TX_KEY)
    used = F.when(F.col("success") & in_list(to, cfg.contracts), 1).otherwise(0)
    c = once(traces.select(*TRACE_KEY, "block_time", "from_address", "to_address", "value_raw", "success", "call_type"), TRACE_KEY)
    moved = F.when(F.col("success"), F.col("value_raw")).otherwise(zero)
    paid = F.when(F.col("success") & (F.col("call_type") == "call") & in_list(sender, cfg.contracts)
                  & ~in_list(to, cfg.operating_wallets), F.col("value_raw"))
    x = once(transfers.select(*TRANSFER_KEY, "block_time", "contract_address", "from_address", "to_address", "amount_raw"), TRANSFER_KEY)
    events = under_one_another(
        t.select("block_time", sides(uses=(used, F.lit(0)))).select("side.*", "block_time"),
        c.select("block_time", sides(net=(-moved, moved), payout=(zero, F.coalesce(paid, zero)))).select("side.*", "block_time"),
        x.select("block_time", F.col("contract_address").alias("token"), sides(held=(-F.col("amount_raw"), F.col("amount_raw")))).select(
            "side.*", "token", "block_time"))
    by_token = events.groupBy("address", "token").agg(
        F.min("block_time").alias("first"), F.max("block_time").alias("last"), F.sum("uses").alias("uses"), F.sum("net").alias("net"),
        F.sum("payout").alias("payout"), F.sum("held").alias("held"))
    rows = under_one_another(
        by_token, watchlist.select(F.lower("address").alias("address"), "role"),
        address_tag_resolution(tags).select("address", "tag"))
    return rows.groupBy("address").agg(
        F.max("role").alias("role"), F.max("tag").alias("tag"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        native(F.coalesce(F.sum("net"), zero)).alias("net_native"),
        F.count_if((F.col("held") > 0) & (F.col("address") != ZERO_ADDRESS)).alias("tokens_held"),
        F.coalesce(F.sum("uses"), F.lit(0)).alias("platform_transactions"),
        native(F.coalesce(F.sum("payout"), zero)).alias("payouts_native"))


# Reference SQL (DuckDB): plain joins of the tables.

LEDGER_CONSISTENCY_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT lower(tx_hash) AS h, block_number, block_time, lower(from_address) AS s, value_raw, success FROM transactions),
c AS (SELECT DISTINCT lower(tx_hash) AS h, block_number, block_time, lower(from_address) AS s, value_raw, success FROM traces
      WHERE trace_address = ''),
r AS (SELECT DISTINCT lower(transactionHash) AS h, status FROM (FROM receipts UNION ALL FROM archived_receipts))
SELECT DISTINCT h AS tx_hash, 'no_transaction' AS problem
FROM (SELECT lower(tx_hash) AS h FROM traces UNION ALL SELECT lower(tx_hash) FROM token_transfers UNION ALL SELECT h FROM r)
WHERE h NOT IN (SELECT h FROM t)
UNION ALL SELECT h, 'no_top_call' FROM t WHERE h NOT IN (SELECT h FROM c)
UNION ALL SELECT t.h, 'call_differs' FROM t JOIN c USING (h)
WHERE (t.block_number, t.block_time, t.s, t.value_raw) <> (c.block_number, c.block_time, c.s, c.value_raw)
   OR t.success IS DISTINCT FROM c.success
UNION ALL SELECT h, 'no_receipt' FROM t WHERE success IS NOT NULL AND h NOT IN (SELECT h FROM r)
UNION ALL SELECT DISTINCT t.h, 'status_differs' FROM t JOIN r USING (h) WHERE (success AND status <> '0x1') OR (NOT success AND status <> '0x0')
"""


def _profiles_sql() -> str:
    from chainledger.operators.treasury import RECIPIENT_PAYOUTS_SQL, TOKEN_HOLDER_BALANCES_SQL, WALLET_NATIVE_BALANCES_SQL
    from chainledger.operators.wallets import WALLET_ACTIVITY_SQL
    seen = " UNION ALL ".join(
        f"SELECT lower({side}) AS address, block_time AS t FROM {table}"
        for table in ("transactions", "traces", "token_transfers") for side in ("from_address", "to_address"))
    return f"""
WITH s AS (SELECT address, min(t) AS first_seen, max(t) AS last_seen FROM ({seen}) WHERE address IS NOT NULL GROUP BY 1),
w AS (SELECT lower(address) AS address, role FROM watchlist),
g AS ({ADDRESS_TAG_RESOLUTION_SQL}),
a AS (SELECT address FROM s UNION SELECT address FROM w UNION SELECT address FROM g),
h AS (SELECT holder, count(*) AS n FROM ({TOKEN_HOLDER_BALANCES_SQL}) WHERE balance_raw > 0 GROUP BY 1)
SELECT a.address, w.role, g.tag, s.first_seen, s.last_seen, coalesce(b.net_native, 0.0) AS net_native,
       coalesce(h.n, 0) AS tokens_held, coalesce(u.total_transactions, 0) AS platform_transactions,
       coalesce(p.total_native, 0.0) AS payouts_native
FROM a LEFT JOIN s USING (address) LEFT JOIN w USING (address) LEFT JOIN g USING (address)
LEFT JOIN ({WALLET_NATIVE_BALANCES_SQL}) b ON b.address = a.address LEFT JOIN h ON h.holder = a.address
LEFT JOIN ({WALLET_ACTIVITY_SQL}) u ON u.user_address = a.address LEFT JOIN ({RECIPIENT_PAYOUTS_SQL}) p ON p.recipient = a.address
"""


ADDRESS_PROFILES_SQL = _profiles_sql()
