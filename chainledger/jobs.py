"""Jobs: each function takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the ledger tables as ``<name>.parquet``.  A job
reads what it needs with explicit schemas, lower-cases addresses and runs one
operator or report.  Nothing is collected except the two small configuration
tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainledger import schemas
from chainledger.config import PlatformConfig, load_config
from chainledger.operators import (
    activity, approx, audit, cohorts, graph, models, prices as price_ops, tags, treasury, valuation, wallets)
from chainledger.operators.common import lowered
from chainledger.plans import ingest, publish, refresh, reports
from chainledger.session import fresh_dir, use_utc
from chainledger.sources import blocks, tables
from chainledger.sources.tables import read_table, table_path


class Ledger:
    """The tables under one folder, lower-cased lazily, plus the configuration."""

    def __init__(self, spark: SparkSession, base: str):
        use_utc(spark)
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def cfg(self) -> PlatformConfig:
        return load_config(self.raw("watchlist"), self.raw("holdings"))

    @property
    def tx(self) -> DataFrame:
        return lowered(self.raw("transactions"))

    @property
    def traces(self) -> DataFrame:
        return lowered(self.raw("traces"))

    @property
    def transfers(self) -> DataFrame:
        return lowered(self.raw("token_transfers"))

    @property
    def prices(self) -> DataFrame:
        return self.raw("prices")


# ---------------------------------------------------------------- activity

def contract_interactions(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return activity.contract_interactions(led.tx, led.cfg)


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return activity.daily_activity(led.tx, led.cfg)


def daily_treasury_inflows(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return activity.daily_inflows(led.traces, led.cfg.treasury_wallets)


def daily_contract_metrics(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return activity.daily_contract_metrics(led.tx, led.cfg)


def contract_gas_spend_daily(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return activity.contract_gas_spend_daily(
        led.tx, led.raw("receipts").unionByName(led.raw("archived_receipts")), led.cfg)


# ------------------------------------------------------------------ prices

def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    return price_ops.latest_prices(Ledger(spark, base).prices)


def hourly_prices(spark: SparkSession, base: str) -> DataFrame:
    return price_ops.hourly_prices(Ledger(spark, base).prices)


def price_candles_daily(spark: SparkSession, base: str) -> DataFrame:
    return price_ops.price_candles_daily(Ledger(spark, base).prices)


def cross_chain_price_spread(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return price_ops.cross_chain_price_spread(led.prices, led.cfg)


def midnight_price_gaps(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return price_ops.midnight_price_gaps(led.prices, led.cfg)


# ----------------------------------------------------------------- reports

def daily_platform_report(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return reports.daily_platform_report(led.tx, led.traces, led.prices, led.cfg)


def daily_platform_report_successful(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return reports.daily_platform_report(led.tx, led.traces, led.prices, led.cfg, successful_only=True)


# ----------------------------------------------------------------- wallets

def wallet_activity(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.wallet_activity(led.tx, led.cfg)


def wallet_rankings(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.wallet_rankings(led.tx, led.cfg)


def contract_breakdown(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.contract_breakdown(led.tx, led.cfg)


def contract_pivot(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.contract_pivot(led.tx, led.cfg)


def user_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.user_leaderboard(led.tx, led.prices, led.cfg)


def wallet_sessions(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.wallet_sessions(led.tx, led.cfg)


def whale_transactions(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return wallets.whale_transactions(led.tx, led.prices, led.cfg)


# ----------------------------------------------------------------- cohorts

def first_seen(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.first_seen(led.tx, led.cfg)


def wallet_labels(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.wallet_labels(led.tx, led.cfg)


def cohort_activity(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.cohort_activity(led.tx, led.cfg)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.cohort_retention(led.tx, led.cfg)


def classify_daily_users(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.classify_daily_users(led.tx, led.cfg)


def daily_user_mix(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.daily_user_mix(led.tx, led.cfg)


def daily_wallet_rosters(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.daily_wallet_rosters(led.tx, led.cfg)


def retention_report(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.retention_report(led.tx, led.cfg)


def cohort_value_ltv(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.cohort_value_ltv(led.tx, led.cfg)


def entry_contract_retention(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.entry_contract_retention(led.tx, led.cfg)


def active_wallets_rolling(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return cohorts.active_wallets_rolling(led.tx, led.cfg)


# ---------------------------------------------------------------- treasury

def contract_revenue(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.contract_revenue(led.traces, led.prices, led.cfg)


def total_revenue(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.total_revenue(led.traces, led.prices, led.cfg)


def creator_payout_total(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.creator_payout_total(led.traces, led.prices, led.cfg)


def recipient_payouts(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.recipient_payouts(led.traces, led.cfg)


def creator_payouts_monthly(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.creator_payouts_monthly(led.traces, led.cfg)


def revenue_by_day_contract(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.revenue_by_day_contract(led.traces, led.prices, led.cfg)


def wallet_flows(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.wallet_flows(led.traces, led.transfers, treasury.holdings_frame(spark, led.cfg))


def treasury_portfolio(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.treasury_portfolio(led.traces, led.transfers, led.prices,
                                       treasury.holdings_frame(spark, led.cfg), led.cfg)


def treasury_portfolio_net(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.treasury_portfolio_net(led.traces, led.transfers, led.prices,
                                           treasury.holdings_frame(spark, led.cfg), led.cfg)


def treasury_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.treasury_daily_balance(led.traces, led.cfg)


def wallet_native_balances(spark: SparkSession, base: str) -> DataFrame:
    return treasury.wallet_native_balances(Ledger(spark, base).traces)


def token_holder_balances(spark: SparkSession, base: str) -> DataFrame:
    return treasury.token_holder_balances(Ledger(spark, base).transfers)


def top_token_holders(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.top_token_holders(led.transfers, treasury.holdings_frame(spark, led.cfg))


def holder_concentration(spark: SparkSession, base: str) -> DataFrame:
    return treasury.holder_concentration(Ledger(spark, base).transfers)


def token_flows_daily(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return treasury.token_flows_daily(led.transfers, treasury.holdings_frame(spark, led.cfg))


# --------------------------------------------------------------- ingestion

def decode_block_transactions(spark: SparkSession, base: str) -> DataFrame:
    return blocks.decode_block_transactions(Ledger(spark, base).raw("blocks"))


def block_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return blocks.block_quarantine(Ledger(spark, base).raw("blocks"))


def conform_ingested(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return ingest.conform_ingested(led.raw("blocks"), led.raw("receipts"))


def block_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest.block_gap_report(Ledger(spark, base).raw("blocks"))


def reconcile_stored_transactions(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return ingest.reconcile_stored_transactions(led.raw("stored_transactions"), led.raw("blocks"))


def landed_fee_daily(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return ingest.landed_fee_daily(led.raw("blocks"), led.raw("receipts"))


def ingest_blocks_batch(spark: SparkSession, base: str, target: str | None = None,
                        watched_only: bool = False) -> DataFrame:
    """Store every landed transaction of ``base`` not yet in ``target``; returns the target.

    ``target`` defaults to the folder's own stored-transactions table.
    """
    led = Ledger(spark, base)
    path = target or table_path(base, "stored_transactions")
    ingest.ingest_blocks(spark, led.raw("blocks"), path, led.cfg if watched_only else None)
    return ingest.read_target(spark, path)


def ingest_watched_only(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return ingest_blocks_batch(spark, base, target, watched_only=True)


# ------------------------------------------------------------ conformed tables

def _write_conformed(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or fresh_dir(spark, f"conformed-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def conform_transactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    led = Ledger(spark, base)
    return _write_conformed(spark, tables.conform_transactions(led.raw("transactions")), "transactions", out)


def conform_traces(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    led = Ledger(spark, base)
    return _write_conformed(spark, tables.conform_traces(led.raw("traces")), "traces", out)


def conform_token_transfers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    led = Ledger(spark, base)
    return _write_conformed(spark, tables.conform_token_transfers(led.raw("token_transfers")), "token_transfers",
                            out)


def conform_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    led = Ledger(spark, base)
    return _write_conformed(spark, tables.conform_prices(led.raw("prices")), "prices", out)


def address_tag_resolution(spark: SparkSession, base: str) -> DataFrame:
    return tags.address_tag_resolution(Ledger(spark, base).raw("address_tags"))


# ------------------------------------------------------ graph and sketches

def funding_clusters(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return graph.funding_clusters(led.tx, led.cfg)


def wallet_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graph.wallet_pagerank(Ledger(spark, base).tx)


def wallet_pagerank_personalized(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return graph.wallet_pagerank_personalized(led.tx, led.cfg)


def treasury_flow_reach(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return graph.treasury_flow_reach(led.traces, led.cfg)


def approx_daily_active_wallets(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return approx.approx_daily_active_wallets(led.tx, led.cfg)


def approx_distinct_senders_per_contract(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return approx.approx_distinct_senders_per_contract(led.tx, led.cfg)


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_value_quantiles(Ledger(spark, base).tx)


def approx_top_recipients(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_recipients(Ledger(spark, base).traces)


def gas_price_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    return approx.gas_price_daily_stats(Ledger(spark, base).tx)


# ------------------------------------------------------------------ models

def bot_classifier(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return models.bot_classifier(led.tx, led.raw("address_tags"))


def churn_prediction(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return models.churn_prediction(led.tx, led.cfg)


def transaction_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return models.transaction_anomaly_scores(led.tx, led.traces)


# ----------------------------------------------------- maintained tables

def publish_reports(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the six platform reports to ``out_root/<name>``; returns rows written per report."""
    led = Ledger(spark, base)
    built = publish.build_reports(spark, led.tx, led.traces, led.transfers, led.prices, led.cfg)
    return publish.publish_reports(spark, built, out_root or fresh_dir(spark, "reports"))


def refresh_platform(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean the ledger tables into ``out`` and run the six platform reports on them."""
    led = Ledger(spark, base)
    return refresh.refresh_platform(spark, base, out or fresh_dir(spark, "platform"), led.cfg)


# --------------------------------------------------------- several tables

def platform_income_monthly(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return valuation.platform_income_monthly(led.traces, led.prices, led.cfg)


def treasury_value_daily(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return valuation.treasury_value_daily(led.traces, led.transfers, led.prices, treasury.holdings_frame(spark, led.cfg), led.cfg)


def ledger_consistency_audit(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return audit.ledger_consistency_audit(
        led.tx, led.traces, led.transfers, led.raw("receipts").unionByName(led.raw("archived_receipts")))


def address_profiles(spark: SparkSession, base: str) -> DataFrame:
    led = Ledger(spark, base)
    return audit.address_profiles(led.tx, led.traces, led.transfers, led.raw("watchlist"), led.raw("address_tags"), led.cfg)
