"""A stored clean layer of the ledger, and the six platform reports on it.

Cleaning shuffles every row once.  Done once and stored, the reports read lower-case
addresses, so their filters reach the Parquet scan.  Rows are dealt by recipient (a busy
one over several files), so a filter on the watched contracts skips most files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainledger.config import PlatformConfig
from chainledger.plans.publish import build_reports
from chainledger.sources.tables import (
    conform_prices, conform_token_transfers, conform_traces, conform_transactions, read_table, table_path)

#: How each table is cleaned, and what its rows are sorted by.
CLEAN = {
    "transactions": (conform_transactions, ("to_address", "tx_hash")),
    "traces": (conform_traces, ("to_address", "tx_hash")),
    "token_transfers": (conform_token_transfers, ("contract_address", "tx_hash")),
    "prices": (conform_prices, ("symbol", "price_time")),
}


def refresh_platform(spark: SparkSession, base: str, out: str, cfg: PlatformConfig) -> DataFrame:
    """Write four cleaned tables and six reports on them under ``out``; one row for each, with the rows read and written.

    Earlier results under ``out`` are replaced; the tables under ``base`` stay as they are.  Rows are counted from
    the files' footers, so a task that ran twice counts once.
    """
    def write(name: str, table: DataFrame) -> int:
        path = table_path(out, name)
        table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    written = []
    for name, (conform, order) in CLEAN.items():
        raw = read_table(spark, base, name)
        clean = conform(raw).repartitionByRange(*order).sortWithinPartitions(*order)
        written.append((name, "clean", raw.count(), write(name, clean)))
    tables = (read_table(spark, out, name) for name in CLEAN)
    for name, report in build_reports(spark, *tables, cfg).items():
        written.append((name, "report", None, write(name, report)))
    return spark.createDataFrame(written, "table_name string, layer string, rows_read bigint, rows_written bigint")


def _refresh_sql() -> str:
    from chainledger.plans.publish import PUBLISH_REPORTS_SQL
    from chainledger.sources import tables
    clean = [("transactions", tables.CONFORM_TRANSACTIONS_SQL), ("traces", tables.CONFORM_TRACES_SQL),
             ("token_transfers", tables.CONFORM_TOKEN_TRANSFERS_SQL), ("prices", tables.CONFORM_PRICES_SQL)]
    counts = [f"SELECT '{name}' AS table_name, 'clean' AS layer, (SELECT count(*) FROM {name}) AS rows_read, count(*) AS rows_written "
              f"FROM ({sql})" for name, sql in clean]
    return "\nUNION ALL\n".join([*counts, f"SELECT report, 'report', NULL, row_count FROM ({PUBLISH_REPORTS_SQL})"])


# Reference SQL (DuckDB): rows read and written of each table.
REFRESH_PLATFORM_SQL = _refresh_sql()
