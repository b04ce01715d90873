"""Ledger analytics on Spark.

Reports, operators and ingestion jobs over blockchain ledger tables
(transactions, call traces, token transfers, prices) for a platform of
watched contracts, a treasury wallet and an operating wallet.  Every
operator is a pure DataFrame function; jobs in :mod:`chainledger.jobs`
bind them to a folder of Parquet tables.
"""

__all__ = ["config", "schemas", "jobs"]
