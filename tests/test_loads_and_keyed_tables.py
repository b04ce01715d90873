"""Loads that fail half-way, a followed node, repairs and bucketed tables, on made-up blocks and no port."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from chainledger import schemas
from chainledger.plans import  repair
from chainledger.session import fresh_dir
from chainledger.streaming.snapshots import SnapshotTable
from tests.conftest import rows
from tests.ledger_builder import addr, at, tx_hash


def transaction(n, block, value="0xde0b6b3a7640000", position=0):
    return {"hash": tx_hash(n), "blockNumber": hex(block), "transactionIndex": hex(position), "from": addr(50), "to": addr(51),
            "value": value, "gasPrice": "0x3b9aca00"}


BLOCKS = {
    10: [transaction(1, 10), transaction(2, 10, position=1)], 11: [], 13: [transaction(2, 13), transaction(3, 13, "0x" + "f" * 40, 1)],
    14: [transaction(4, 14)]}


def stored(n):
    return tx_hash(n)[2:], 1, addr(50), addr(51), Decimal(1), Decimal(1)


@pytest.fixture
def target(spark):
    path = fresh_dir(spark, "test-target")
    spark.createDataFrame([stored(1)], schemas.STORED_TRANSACTIONS).write.parquet(path)
    return path


def test_a_batch_rewrites_only_its_buckets(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = SnapshotTable(spark, fresh_dir(spark, "test-keyed"), schema, buckets=8)
    table.upsert(0, spark.range(100).selectExpr("id as k", "'old' as v"), ["k"])
    before = table.files()
    update = spark.createDataFrame([(7, "new"), (100, "new")], schema)
    table.upsert(1, update, ["k"])
    table.upsert(1, spark.createDataFrame([(8, "replayed")], schema), ["k"])
    after = table.files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) in (1, 2)
    assert rows(table.read().collect()) == rows([(k, "new" if k in (7, 100) else "old") for k in range(101)])
    assert table.read(before=1).count() == 100


def test_repairs_change_and_log_only_what_differs(spark):
    blocks = spark.createDataFrame([(hex(n), tx_hash(n), "0x65e1a000", json.dumps(b), at(2024, 3, 1)) for n, b in BLOCKS.items()], schemas.BLOCKS)
    root = fresh_dir(spark, "test-repair")
    good = lambda n, block: (tx_hash(n), block, addr(50).upper().replace("0X", "0x"), addr(51), Decimal(1), Decimal(1))
    lines = [good(1, 10), good(4, 14)[:4] + (Decimal(9), Decimal(1)), (tx_hash(2)[2:], 13, addr(50), None, Decimal(1), Decimal(1)), good(99, 5)]
    table = repair.stored_table(spark, root)
    table.upsert(0, spark.createDataFrame(lines, schemas.STORED_TRANSACTIONS), ["hash"])
    first = {int(r.hash, 16): r for r in repair.repair_stored_transactions(spark, blocks, root).collect()}
    assert {n for n, r in first.items() if r.corrected} == {2, 4}
    assert (first[4].value, first[2].block_number, first[2].to_address, first[1].from_address) == (1, 10, addr(51), lines[0][2])
    log = {(int(r["hash"], 16), r["column"]): (r["old"], r["new"]) for r in repair.change_log(spark, root).read().collect()}
    assert set(log) == {(4, "value"), (2, "block_number"), (2, "to_address")} and log[2, "block_number"] == ("13", "10")
    files = repair.stored_table(spark, root).files()
    assert repair.repair_stored_transactions(spark, blocks, root).filter("corrected").isEmpty()
    assert repair.stored_table(spark, root).files() == files and repair.change_log(spark, root).read().count() == len(log)
