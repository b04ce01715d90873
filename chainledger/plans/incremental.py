"""Incrementally maintained tables: wallet activity merged by day, the daily report by batch.

Both keep small state tables next to their output (append-only parts for
what has been seen, keyed snapshots for what is reported) and publish one
version per merge, so a repeated merge or batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, utc_day
from chainledger.operators.common import TRACE_KEY, TX_KEY, interactions, once
from chainledger.operators.prices import midnight_ticks
from chainledger.sources.tables import in_list
from chainledger.streaming.jobs import WALLET_ACTIVITY_STATE, WALLET_DAY_STATE, wallets_from_days
from chainledger.streaming.snapshots import BUCKETS, AppendTable, SnapshotTable


class WalletActivityTable:
    """Per-wallet activity kept current by merging whole days of transactions.

    A merge recomputes (wallet, day, contract) totals for the days it
    carries - replacing what an earlier merge of the same days wrote - and
    then only the wallets it touched.  Rows of other wallets are untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.days = SnapshotTable(spark, f"{root}/_wallet_days", WALLET_DAY_STATE, BUCKETS)
        self.wallets = SnapshotTable(spark, f"{root}/wallets", WALLET_ACTIVITY_STATE, BUCKETS)

    def merge(self, version: int, tx: DataFrame, cfg: PlatformConfig) -> None:
        level1 = interactions(tx, cfg).groupBy(
            "user_address", utc_day(F.col("block_time")).alias("day"), "contract_address"
        ).agg(F.count(F.lit(1)).alias("n"), F.sum("value_raw").alias("raw"),
              F.min("block_time").alias("first"), F.max("block_time").alias("last"))
        self.days.upsert(version, level1, ["user_address", "day", "contract_address"])
        touched = level1.select("user_address").distinct()
        current = self.days.read(before=version + 1).join(touched, "user_address")
        self.wallets.upsert(version, wallets_from_days(current), ["user_address"])

    def read(self) -> DataFrame:
        return self.wallets.read()


SEEN_TX = T.StructType([T.StructField("tx_hash", T.StringType()), T.StructField("day", T.TimestampType()),
                        T.StructField("value_raw", T.DecimalType(38, 0))])
SEEN_TRACE = T.StructType([T.StructField("tx_hash", T.StringType()), T.StructField("trace_address", T.StringType()),
                           T.StructField("day", T.TimestampType()), T.StructField("value_raw", T.DecimalType(38, 0))])
REPORT = T.StructType([
    T.StructField("date", T.TimestampType()), T.StructField("daily_transactions", T.LongType()),
    T.StructField("daily_volume_native", T.DoubleType()), T.StructField("daily_volume_usd", T.DoubleType()),
    T.StructField("treasury_inflow_native", T.DoubleType()), T.StructField("treasury_inflow_usd", T.DoubleType())])


class DailyReportTable:
    """The daily platform report, rewritten only for the days a batch touches.

    Seen transaction hashes and trace keys (with their day and value) are
    append-only state; a batch's genuinely new rows name the touched days,
    and only those days are recomputed from the state and replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.seen_tx = AppendTable(spark, f"{root}/_seen_transactions", SEEN_TX)
        self.seen_traces = AppendTable(spark, f"{root}/_seen_traces", SEEN_TRACE)
        self.report = SnapshotTable(spark, f"{root}/report", REPORT)

    def update(self, version: int, tx: DataFrame, traces: DataFrame, prices: DataFrame,
               cfg: PlatformConfig) -> None:
        if self.report.has(version):
            return
        t = once(tx.filter(in_list(F.col("to_address"), cfg.contracts)).select(
            "tx_hash", utc_day(F.col("block_time")).alias("day"), "value_raw"), TX_KEY)
        new_t = t.join(self.seen_tx.read(before=version).select("tx_hash"), "tx_hash", "left_anti")
        r = once(traces.filter(in_list(F.col("to_address"), cfg.treasury_wallets) & (F.col("value_raw") > 0))
                 .select("tx_hash", "trace_address", utc_day(F.col("block_time")).alias("day"), "value_raw"),
                 TRACE_KEY)
        new_r = r.join(self.seen_traces.read(before=version).select(*TRACE_KEY), TRACE_KEY, "left_anti")
        self.seen_tx.append(version, new_t)
        self.seen_traces.append(version, new_r)
        touched = new_t.select("day").unionByName(new_r.select("day")).distinct()
        activity = self.seen_tx.read(before=version + 1).join(touched, "day").groupBy("day").agg(
            F.count(F.lit(1)).alias("n"), F.sum("value_raw").alias("raw"))
        inflow = self.seen_traces.read(before=version + 1).join(touched, "day").groupBy("day").agg(
            F.sum("value_raw").alias("in_raw"))
        ticks = midnight_ticks(prices, cfg)
        rows = activity.join(inflow, "day", "left").join(ticks, "day", "left")
        inflow_native = F.coalesce(native(F.col("in_raw")), F.lit(0.0))
        fresh = rows.select(
            F.col("day").alias("date"), F.col("n").alias("daily_transactions"),
            native(F.col("raw")).alias("daily_volume_native"),
            (native(F.col("raw")) * F.col("price")).alias("daily_volume_usd"),
            inflow_native.alias("treasury_inflow_native"),
            F.when(F.col("price").isNull(), F.lit(0.0)).otherwise(inflow_native * F.col("price"))
            .alias("treasury_inflow_usd"))
        self.report.upsert(version, fresh, ["date"])

    def read(self, day_limit: int | None = 1000) -> DataFrame:
        report = self.report.read()
        if day_limit is None:
            return report
        newest = report.select("date").distinct().orderBy(F.col("date").desc()).limit(day_limit)
        return report.join(F.broadcast(newest), "date").select(*[f.name for f in REPORT]).orderBy(
            F.col("date").desc())
