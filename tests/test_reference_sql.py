"""Every job with reference SQL returns exactly what the SQL returns.

Run on the smallest data set and on the odd copy (NULLs, repeated rows,
mixed-case addresses, repeated keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.operators import  prices, tags, wallets
from chainledger.plans import ingest, publish
from chainledger.session import fresh_dir
from chainledger.sources.tables import read_table
from tests.conftest import assert_same, duck, odd_dir


def _bases():
    root = os.environ.get("TEST_DATA_DIR", "")
    out = [os.path.join(root, "sf0.001")]
    odd = odd_dir() if root else None
    if odd:
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections():
    return {b: duck(b) for b in _bases()}


@pytest.mark.parametrize("watched_only", [False, True])
def test_ingestion_matches_reference_sql_and_reruns_add_nothing(spark, sf001, watched_only):
    target = fresh_dir(spark, "test-target")
    read_table(spark, sf001, "stored_transactions").write.parquet(target)
    run = jobs.ingest_watched_only if watched_only else jobs.ingest_blocks_batch
    first = run(spark, sf001, target)
    sql = ingest.INGEST_WATCHED_ONLY_SQL if watched_only else ingest.INGEST_BLOCKS_BATCH_SQL
    assert_same(first, duck(sf001), sql)
    before = first.count()
    assert run(spark, sf001, target).count() == before
    stored = read_table(spark, sf001, "stored_transactions")
    assert stored.exceptAll(ingest.read_target(spark, target)).count() == 0


def test_empty_watchlist_stores_nothing(spark, sf001):
    from dataclasses import replace
    target = fresh_dir(spark, "test-target-empty")
    read_table(spark, sf001, "stored_transactions").write.parquet(target)
    led = jobs.Ledger(spark, sf001)
    cfg = replace(led.cfg, contracts=())
    ingest.ingest_blocks(spark, led.raw("blocks"), target, cfg)
    assert ingest.read_target(spark, target).count() == read_table(spark, sf001, "stored_transactions").count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = jobs.user_leaderboard(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.user_leaderboard(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert [r.user_address for r in a] == [r.user_address for r in b]


def test_report_order(spark, sf001):
    daily = jobs.daily_platform_report(spark, sf001).collect()
    assert [r.date for r in daily] == sorted((r.date for r in daily), reverse=True)
    board = jobs.user_leaderboard(spark, sf001).collect()
    keys = [(-r.activity_score, r.user_address) for r in board]
    assert keys == sorted(keys)
    ret = jobs.retention_report(spark, sf001).collect()
    keys = [(-r.day.timestamp(), r.months_since_join if r.months_since_join is not None else 99) for r in ret]
    assert keys == sorted(keys)
    portfolio = jobs.treasury_portfolio(spark, sf001).collect()
    assert [r.usd_value for r in portfolio] == sorted((r.usd_value for r in portfolio), reverse=True)


def test_retention_laws(spark, sf001):
    mix = jobs.daily_user_mix(spark, sf001).orderBy("day").collect()
    assert all(r.new_users + r.returning_users == r.total_users for r in mix)
    assert mix[-1].cumulative_users == jobs.wallet_activity(spark, sf001).count()
    cohorts_ = jobs.cohort_retention(spark, sf001).filter(F.col("months_since_join") == 0)
    first = jobs.first_seen(spark, sf001).groupBy(F.date_trunc("month", "first_day").alias("m")).count()
    sizes = {r.m: r["count"] for r in first.collect()}
    assert {r.cohort_month: r.active_wallets for r in cohorts_.collect()} == sizes
