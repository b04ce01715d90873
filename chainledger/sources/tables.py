"""Reading and conforming the ledger tables.

``read_table`` scans one Parquet table with its explicit schema.  The
``conform_*`` functions produce the cleaned tables every report works on:
lower-case addresses and hashes, and exact repeated rows collapsed.  The
repeats are collapsed by the table's key (a hash, plus a position inside the
transaction), which is one hash-partitioned shuffle of the projected columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger import schemas


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def lower_cols(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: F.lower(F.col(n)) for n in names})


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows sharing the key are copies.

    A plain ``dropDuplicates`` on the key: one shuffle by key, with map-side
    partial aggregation that already removes copies inside a partition.
    """
    return df.dropDuplicates(keys)


def conform_transactions(transactions: DataFrame) -> DataFrame:
    """One row per lower-case ``tx_hash``; addresses lower-cased; nothing filtered."""
    df = lower_cols(transactions, "tx_hash", "from_address", "to_address")
    return first_per_key(df, ["tx_hash"]).select(*[f.name for f in schemas.TRANSACTIONS])


def conform_traces(traces: DataFrame) -> DataFrame:
    """One row per (lower-case ``tx_hash``, ``trace_address``); addresses lower-cased."""
    df = lower_cols(traces, "tx_hash", "from_address", "to_address")
    return first_per_key(df, ["tx_hash", "trace_address"]).select(*[f.name for f in schemas.TRACES])


def conform_token_transfers(token_transfers: DataFrame) -> DataFrame:
    """One row per (lower-case ``tx_hash``, ``evt_index``); token and wallets lower-cased."""
    df = lower_cols(token_transfers, "tx_hash", "contract_address", "from_address", "to_address")
    return first_per_key(df, ["tx_hash", "evt_index"]).select(*[f.name for f in schemas.TOKEN_TRANSFERS])


def conform_prices(prices: DataFrame) -> DataFrame:
    """Lower-case contracts, then collapse rows equal in every column.

    Ticks sharing time and asset but differing in price both stay.
    """
    return lower_cols(prices, "contract_address").distinct()


def in_list(col: Column, values) -> Column:
    """Membership in a configured address list; an empty list matches nothing."""
    values = [v for v in values if v is not None]
    if not values:
        return F.lit(False)
    return col.isin(values)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


# Reference SQL (DuckDB) of the conformed tables.
CONFORM_TRANSACTIONS_SQL = """
SELECT DISTINCT lower(tx_hash) AS tx_hash, block_number, block_time, tx_index, lower(from_address) AS from_address,
       lower(to_address) AS to_address, value_raw, gas_price_raw, success, input
FROM transactions
"""

CONFORM_TRACES_SQL = """
SELECT DISTINCT block_time, block_number, lower(tx_hash) AS tx_hash, trace_address, lower(from_address) AS from_address,
       lower(to_address) AS to_address, value_raw, success, call_type
FROM traces
"""

CONFORM_TOKEN_TRANSFERS_SQL = """
SELECT DISTINCT block_time, block_number, lower(tx_hash) AS tx_hash, evt_index,
       lower(contract_address) AS contract_address, lower(from_address) AS from_address,
       lower(to_address) AS to_address, amount_raw
FROM token_transfers
"""

CONFORM_PRICES_SQL = """
SELECT DISTINCT price_time, blockchain, lower(contract_address) AS contract_address, symbol, decimals, price
FROM prices
"""
