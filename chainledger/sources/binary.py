"""Warehouse exports that hold hashes and addresses as raw bytes.

The reader binds the export to the ledger's schemas with these columns as
binary, so a file of another type fails at once.  ``text_form`` writes them as
the text that all reports read: ``0x`` and two lower-case hex digits per byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger import schemas
from chainledger.sources.tables import conform_token_transfers, conform_traces, conform_transactions, read_table, table_path

BYTE_COLUMNS = ("tx_hash", "from_address", "to_address", "contract_address")
CONFORM = {"transactions": conform_transactions, "traces": conform_traces, "token_transfers": conform_token_transfers}


def hex_text(data: Column) -> Column:
    """Bytes as ``0x`` and hex digits, leading zeros included; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.lower(F.hex(data)))


def binary_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.BinaryType() if f.name in BYTE_COLUMNS else f.dataType) for f in schema])


def text_form(table: DataFrame) -> DataFrame:
    return table.withColumns({c: hex_text(F.col(c)) for c in BYTE_COLUMNS if c in table.columns})


def import_binary_ledger(spark: SparkSession, export: str, out: str) -> DataFrame:
    """Write the export's transactions, traces and token transfers under ``out`` as text; returns the transactions.

    Repeated rows count once.  Earlier results under ``out`` are replaced.
    """
    for name, conform in CONFORM.items():
        raw = spark.read.schema(binary_schema(schemas.TABLES[name])).parquet(table_path(export, name))
        conform(text_form(raw)).write.mode("overwrite").parquet(table_path(out, name))
    return read_table(spark, out, "transactions")
