"""Run the six platform reports with one configuration and write each to its own table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainledger.config import PlatformConfig
from chainledger.operators import cohorts, treasury, wallets
from chainledger.plans import reports

REPORT_NAMES = ["daily_platform_report", "user_leaderboard", "retention_report", "total_revenue",
                "treasury_portfolio", "creator_payout_total"]


def build_reports(spark: SparkSession, tx: DataFrame, traces: DataFrame, transfers: DataFrame,
                  prices: DataFrame, cfg: PlatformConfig) -> dict[str, DataFrame]:
    holdings = treasury.holdings_frame(spark, cfg)
    return {
        "daily_platform_report": reports.daily_platform_report(tx, traces, prices, cfg),
        "user_leaderboard": wallets.user_leaderboard(tx, prices, cfg),
        "retention_report": cohorts.retention_report(tx, cfg),
        "total_revenue": treasury.total_revenue(traces, prices, cfg),
        "treasury_portfolio": treasury.treasury_portfolio(traces, transfers, prices, holdings, cfg),
        "creator_payout_total": treasury.creator_payout_total(traces, prices, cfg),
    }


def publish_reports(spark: SparkSession, built: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Overwrite ``<out_root>/<report>`` for each report; one row per report with rows written."""
    counts = []
    for name in REPORT_NAMES:
        path = os.path.join(out_root, name)
        built[name].write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"


def _publish_sql() -> str:
    from chainledger.operators.cohorts import RETENTION_REPORT_SQL
    from chainledger.operators.treasury import CREATOR_PAYOUT_TOTAL_SQL, TOTAL_REVENUE_SQL, TREASURY_PORTFOLIO_SQL
    from chainledger.operators.wallets import USER_LEADERBOARD_SQL
    from chainledger.plans.reports import DAILY_PLATFORM_REPORT_SQL
    parts = [("daily_platform_report", DAILY_PLATFORM_REPORT_SQL), ("user_leaderboard", USER_LEADERBOARD_SQL),
             ("retention_report", RETENTION_REPORT_SQL), ("total_revenue", TOTAL_REVENUE_SQL),
             ("treasury_portfolio", TREASURY_PORTFOLIO_SQL), ("creator_payout_total", CREATOR_PAYOUT_TOTAL_SQL)]
    return "\nUNION ALL\n".join(_count(n, s) for n, s in parts)


# Reference SQL (DuckDB): rows each report writes.
PUBLISH_REPORTS_SQL = _publish_sql()
