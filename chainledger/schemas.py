"""Explicit schemas of the ledger tables.

Inputs are always read with these schemas, never inferred, so a file with a
drifting type fails at read time instead of producing wrong sums later.
"""

from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
AMOUNT = T.DecimalType(38, 0)

WATCHLIST = T.StructType([
    T.StructField("address", STR),
    T.StructField("role", STR),
    T.StructField("label", STR),
    T.StructField("pivot_slot", T.IntegerType()),
])

HOLDINGS = T.StructType([
    T.StructField("token", STR),
    T.StructField("contract_address", STR),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("inflow_wallet", STR),
    T.StructField("outflow_wallet", STR),
    T.StructField("peg_usd", T.DoubleType()),
])

PRICES = T.StructType([
    T.StructField("price_time", TS),
    T.StructField("blockchain", STR),
    T.StructField("contract_address", STR),
    T.StructField("symbol", STR),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("tx_hash", STR),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", TS),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("from_address", STR),
    T.StructField("to_address", STR),
    T.StructField("value_raw", AMOUNT),
    T.StructField("gas_price_raw", AMOUNT),
    T.StructField("success", T.BooleanType()),
    T.StructField("input", STR),
])

TRACES = T.StructType([
    T.StructField("block_time", TS),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", STR),
    T.StructField("trace_address", STR),
    T.StructField("from_address", STR),
    T.StructField("to_address", STR),
    T.StructField("value_raw", AMOUNT),
    T.StructField("success", T.BooleanType()),
    T.StructField("call_type", STR),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("block_time", TS),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", STR),
    T.StructField("evt_index", T.IntegerType()),
    T.StructField("contract_address", STR),
    T.StructField("from_address", STR),
    T.StructField("to_address", STR),
    T.StructField("amount_raw", AMOUNT),
])

BLOCKS = T.StructType([
    T.StructField("number", STR),
    T.StructField("hash", STR),
    T.StructField("timestamp", STR),
    T.StructField("transactions", STR),
    T.StructField("fetched_at", TS),
])

# One transaction object inside a landed block's JSON array; every field is
# node text (hex quantities, checksummed addresses).
BLOCK_TRANSACTION = T.StructType([
    T.StructField("hash", STR),
    T.StructField("blockNumber", STR),
    T.StructField("transactionIndex", STR),
    T.StructField("from", STR),
    T.StructField("to", STR),
    T.StructField("value", STR),
    T.StructField("gasPrice", STR),
])

RECEIPTS = T.StructType([
    T.StructField("transactionHash", STR),
    T.StructField("blockNumber", STR),
    T.StructField("status", STR),
    T.StructField("gasUsed", STR),
])

STORED_TRANSACTIONS = T.StructType([
    T.StructField("hash", STR),
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", STR),
    T.StructField("to_address", STR),
    T.StructField("value", T.DecimalType(38, 18)),
    T.StructField("gas_price", T.DecimalType(38, 9)),
])

ADDRESS_TAGS = T.StructType([
    T.StructField("address", STR),
    T.StructField("tag", STR),
    T.StructField("source", STR),
    T.StructField("tagged_at", TS),
])

TABLES = {
    "watchlist": WATCHLIST,
    "holdings": HOLDINGS,
    "prices": PRICES,
    "transactions": TRANSACTIONS,
    "traces": TRACES,
    "token_transfers": TOKEN_TRANSFERS,
    "blocks": BLOCKS,
    "receipts": RECEIPTS,
    "archived_receipts": RECEIPTS,
    "stored_transactions": STORED_TRANSACTIONS,
    "address_tags": ADDRESS_TAGS,
}
