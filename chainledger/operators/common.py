"""Shared steps: lower-casing, filtering to the platform, collapsing repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.sources.tables import in_list

TX_KEY = ["tx_hash"]
TRACE_KEY = ["tx_hash", "trace_address"]
TRANSFER_KEY = ["tx_hash", "evt_index"]

ZERO_ADDRESS = "0x" + "0" * 40


def lowered(df: DataFrame) -> DataFrame:
    """Lower-case every address and hash column present (a projection, no shuffle)."""
    cols = [c for c in ("tx_hash", "from_address", "to_address", "contract_address") if c in df.columns]
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def once(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse rows that repeat their key; by the tables' promise such rows are copies.

    Because repeats are whole copies, a distinct over the projected columns
    (which include the key) keeps exactly one row per key.  It runs as a
    hash aggregate with a map-side combine, whereas keeping the first row per
    key needs a sort-based aggregate over string buffers.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not among {df.columns}")
    return df.distinct()


def sent_to_contracts(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    return tx.filter(in_list(F.col("to_address"), cfg.contracts))


def interactions(tx: DataFrame, cfg: PlatformConfig, successful_only: bool = True) -> DataFrame:
    """Transactions sent to watched contracts, one row per hash.

    Columns: tx_hash, user_address, contract_address, block_time, value_raw
    (plus success).  ``successful_only`` keeps success true (NULL and false
    dropped), as the leaderboard and retention reports do.
    """
    df = sent_to_contracts(tx, cfg)
    if successful_only:
        df = df.filter(F.col("success"))
    df = df.select(
        "tx_hash",
        F.col("from_address").alias("user_address"),
        F.col("to_address").alias("contract_address"),
        "block_time",
        "value_raw",
        "success",
    )
    return once(df, TX_KEY)


# DuckDB text shared by the reference SQL of several operators: the watched
# contracts, and successful interactions with them, one row per hash.
SQL_CONTRACTS = "SELECT lower(address) AS a FROM watchlist WHERE role = 'contract'"
SQL_INTERACTIONS = f"""
SELECT DISTINCT lower(tx_hash) AS tx_hash, lower(from_address) AS user_address,
       lower(to_address) AS contract_address, block_time, value_raw
FROM transactions
WHERE success AND lower(to_address) IN ({SQL_CONTRACTS})
"""


def sql_native(expr: str) -> str:
    """DuckDB form of :func:`chainledger.functions.amounts.native`."""
    return f"CAST(CAST({expr} AS VARCHAR) || 'E-18' AS DOUBLE)"


def sql_round(expr: str, digits: int) -> str:
    """DuckDB form of :func:`chainledger.functions.amounts.round_half_away`."""
    f = float(10 ** digits)
    return (f"(CASE WHEN ({expr}) IS NULL THEN NULL WHEN abs({expr}) * {f} >= 9007199254740992.0 "
            f"THEN ({expr}) ELSE sign({expr}) * floor(abs({expr}) * {f} + 0.5) / {f} END)")
