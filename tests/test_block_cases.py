"""Hand-computed cases for block decoding, ingestion and configuration, on made-up rows."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from chainledger.operators import approx, treasury
from chainledger.plans import ingest
from tests.ledger_builder import addr, at

BLOCKS = "number string, hash string, timestamp string, transactions string, fetched_at timestamp"


def landing(number: int, *transactions: tuple[str, str]) -> tuple:
    """A landed block with ``(hash, value)`` transactions."""
    found = [{"hash": h, "blockNumber": hex(number), "transactionIndex": hex(k), "from": addr(1), "to": addr(2),
              "value": value, "gasPrice": "0x1"} for k, (h, value) in enumerate(transactions)]
    return hex(number), "0xb", hex(1_717_000_000), json.dumps(found), datetime(2024, 6, 1, tzinfo=timezone.utc)


def test_ingestion_quarantines_once_and_a_rerun_adds_nothing(spark):
    landed = spark.createDataFrame([landing(1, ("0xaa", "0x5"), ("0xbb", hex(10 ** 39)))], BLOCKS)
    path = tempfile.mkdtemp(prefix="ingest-case-") + "/stored"
    assert ingest.ingest_blocks(spark, landed, path) == 1
    assert ingest.ingest_blocks(spark, landed, path) == 0
    assert [(r.tx_hash, r.field) for r in spark.read.parquet(ingest.quarantine_path(path)).collect()] == [("0xbb", "value")]


def test_holdings_of_one_token_count_their_own_wallets_only(spark):
    held = spark.createDataFrame([("A", "0xt", 0, "0xin1", "0xout1", None), ("B", "0xt", 0, "0xin2", "0xout2", None)],
                                 "token string, contract_address string, decimals int, inflow_wallet string, outflow_wallet string, peg_usd double")
    moved = spark.createDataFrame([("0x1", 0, at(2024, 5, 1), "0xt", "0xsomeone", "0xin1", 7)],
                                  "tx_hash string, evt_index int, block_time timestamp, contract_address string, from_address string, to_address string, amount_raw int"
                                  ).withColumn("amount_raw", F.col("amount_raw").cast("decimal(38,0)"))
    assert [(r.token, r.inflow, r.transfers) for r in treasury.token_flows_daily(moved, held).collect()] == [("A", 7.0, 1)]


def test_every_small_group_is_counted_within_five_percent(spark):
    groups = spark.range(30_000).select((F.col("id") % 3000).alias("g"), F.concat(F.lit("w"), "id").alias("w"))
    found = groups.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("w", approx.SKETCH_BITS)).alias("n"))
    assert found.filter(F.abs(F.col("n") - 10) > 0.5).count() == 0
