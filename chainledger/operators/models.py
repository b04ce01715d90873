"""Learned scores: bot probability, next-month return, transaction anomalies.

Features are per-wallet (or per wallet-month) aggregates computed with
group-bys, so hot wallets are reduced map-side; models are Spark ML
estimators, trained and applied on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native, utc_day, utc_hour, utc_month
from chainledger.operators.common import TRACE_KEY, TX_KEY, interactions, once

BOT_FEATURES = ["log_txs", "log_days", "txs_per_day", "log_counterparties", "zero_share",
                "log_mean_value", "value_cv", "hour_spread", "gap_cv", "log_median_gap", "input_share",
                "gas_cv"]


def wallet_features(tx: DataFrame) -> DataFrame:
    """Behaviour of every sending wallet, from its transactions only."""
    t = once(tx.select("tx_hash", "from_address", "to_address", "block_time", "value_raw", "gas_price_raw",
                       "input"), TX_KEY)
    t = t.withColumn("v", native(F.col("value_raw"))).withColumn("g", F.col("gas_price_raw").cast("double"))
    t = t.withColumn("ts", F.unix_micros("block_time") / 1e6)
    base = t.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("txs"),
        F.countDistinct(utc_day(F.col("block_time"))).alias("days"),
        F.countDistinct("to_address").alias("counterparties"),
        F.avg((F.col("value_raw") == 0).cast("double")).alias("zero_share"),
        F.avg("v").alias("mean_value"), F.stddev_pop("v").alias("sd_value"),
        F.stddev_pop(F.hour("block_time").cast("double")).alias("hour_spread"),
        F.avg((F.length("input") > 2).cast("double")).alias("input_share"),
        F.avg("g").alias("mean_gas"), F.stddev_pop("g").alias("sd_gas"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    # Gaps between consecutive transactions of a wallet, within its UTC days,
    # so the window partitions are (wallet, day) and a hot wallet is spread out.
    w = Window.partitionBy("from_address", "day").orderBy("ts")
    gaps = t.withColumn("day", utc_day(F.col("block_time"))).withColumn(
        "gap", F.col("ts") - F.lag("ts").over(w)).filter(F.col("gap").isNotNull())
    gap_stats = gaps.groupBy(F.col("from_address").alias("address")).agg(
        F.avg("gap").alias("mean_gap"), F.stddev_pop("gap").alias("sd_gap"),
        F.percentile_approx("gap", 0.5, 1000).alias("median_gap"))
    f = base.join(gap_stats, "address", "left")
    return _filled(f.select(
        "address",
        F.log1p("txs").alias("log_txs"), F.log1p("days").alias("log_days"),
        (F.col("txs") / F.col("days")).alias("txs_per_day"),
        F.log1p("counterparties").alias("log_counterparties"),
        "zero_share",
        F.log1p("mean_value").alias("log_mean_value"),
        F.coalesce(F.col("sd_value") / F.when(F.col("mean_value") > 0, F.col("mean_value")), F.lit(0.0)).alias(
            "value_cv"),
        F.coalesce("hour_spread", F.lit(0.0)).alias("hour_spread"),
        F.coalesce(F.col("sd_gap") / F.when(F.col("mean_gap") > 0, F.col("mean_gap")), F.lit(-1.0)).alias("gap_cv"),
        F.coalesce(F.log1p("median_gap"), F.lit(-1.0)).alias("log_median_gap"),
        "input_share",
        F.coalesce(F.col("sd_gas") / F.when(F.col("mean_gas") > 0, F.col("mean_gas")), F.lit(0.0)).alias("gas_cv"),
    ), BOT_FEATURES)


def _filled(df: DataFrame, features: list[str]) -> DataFrame:
    """Missing feature values (a wallet without gaps, say) become 0 for the trees."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})


def tag_labels(tags: DataFrame) -> DataFrame:
    """``(address, label)``: 1 for 'bot', 0 for 'user'; addresses tagged both ways are left out."""
    t = tags.select(F.lower("address").alias("address"), "tag").filter(F.col("tag").isin("bot", "user"))
    per = t.groupBy("address").agg(F.max((F.col("tag") == "bot").cast("int")).alias("b"),
                                   F.max((F.col("tag") == "user").cast("int")).alias("u"))
    return per.filter(F.col("b") + F.col("u") == 1).select("address", F.col("b").cast("double").alias("label"))


def _gbt(features: list[str], seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
    ])


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def bot_classifier(tx: DataFrame, tags: DataFrame) -> DataFrame:
    """Probability that each sending wallet is a bot, learned from tagged wallets."""
    feats = wallet_features(tx)
    labels = tag_labels(tags)
    train = feats.join(labels, "address")
    if train.select("label").distinct().count() < 2:
        return feats.join(labels, "address", "left").select(
            "address", F.coalesce(F.col("label"), F.lit(0.5)).alias("bot_probability"),
            F.col("label").isNotNull().alias("labelled"))
    model = _gbt(BOT_FEATURES).fit(train)
    scored = model.transform(feats.join(labels, "address", "left"))
    return scored.select("address", _probability(scored).alias("bot_probability"),
                         F.col("label").isNotNull().alias("labelled"))


CHURN_FEATURES = ["txs", "days_active", "log_value", "tenure", "prior_months", "last_gap_days", "contracts",
                  "prior_txs", "active_prev"]


def wallet_month_features(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Per wallet and active month: activity that month and the wallet's history before it."""
    inter = interactions(tx, cfg)
    wm = inter.groupBy("user_address", utc_month(F.col("block_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("txs"), F.countDistinct(utc_day(F.col("block_time"))).alias("days_active"),
        F.log1p(native(F.sum("value_raw"))).alias("log_value"),
        F.countDistinct("contract_address").alias("contracts"),
        F.max("block_time").alias("last_time"))
    w = Window.partitionBy("user_address").orderBy("month")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return _filled(wm.select(
        "user_address", "month", F.col("txs").cast("double").alias("txs"),
        F.col("days_active").cast("double").alias("days_active"), "log_value",
        F.col("contracts").cast("double").alias("contracts"),
        F.months_between("month", F.min("month").over(w)).alias("tenure"),
        F.count(F.lit(1)).over(prior).cast("double").alias("prior_months"),
        F.coalesce(F.sum("txs").over(prior), F.lit(0)).cast("double").alias("prior_txs"),
        ((F.unix_seconds(F.add_months("month", 1).cast("timestamp")) - F.unix_seconds("last_time")) / 86400.0)
        .alias("last_gap_days"),
        (F.coalesce(F.months_between("month", F.lag("month").over(w)), F.lit(99.0)) == 1.0).cast("double")
        .alias("active_prev"),
        F.lead("month").over(w).alias("next_month"),
    ), CHURN_FEATURES)


def churn_prediction(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Probability that each wallet active in the last month interacts again the month after."""
    wm = wallet_month_features(tx, cfg)
    last = wm.agg(F.max("month").alias("m")).first()["m"]
    if last is None:
        return wm.select("user_address", F.lit(0.0).alias("return_probability")).limit(0)
    labelled = wm.filter(F.col("month") < F.lit(last)).withColumn(
        "label", F.coalesce(F.col("next_month") == F.add_months("month", 1).cast("timestamp"), F.lit(False))
        .cast("double"))
    current = wm.filter(F.col("month") == F.lit(last))
    if labelled.select("label").distinct().count() < 2:
        rate = labelled.agg(F.avg("label")).first()[0] or 0.0
        return current.select("user_address", F.lit(float(rate)).alias("return_probability"))
    model = _gbt(CHURN_FEATURES).fit(labelled)
    scored = model.transform(current)
    return scored.select("user_address", _probability(scored).alias("return_probability"))


def transaction_anomaly_scores(tx: DataFrame, traces: DataFrame) -> DataFrame:
    """Score transactions and internal calls against their sender's own history.

    Three signals, each from a group-by joined back to the rows (no
    per-wallet windows): how far the value's log lies from the sender's
    mean (z-score), how rare the hour of day is for the sender, and whether
    the counterparty is new (first ever contact).  anomaly_score combines them.
    """
    t = once(tx.select("tx_hash", "from_address", "to_address", "block_time", "value_raw"), TX_KEY).select(
        F.lit("transaction").alias("source"), "tx_hash", F.lit(None).cast("string").alias("trace_address"),
        "from_address", "to_address", "block_time", "value_raw")
    c = once(traces.filter(F.col("trace_address") != "").select(
        "tx_hash", "trace_address", "from_address", "to_address", "block_time", "value_raw"), TRACE_KEY).select(
        F.lit("trace").alias("source"), "tx_hash", "trace_address", "from_address", "to_address", "block_time",
        "value_raw")
    rows = t.unionByName(c).withColumn("lv", F.log1p(native(F.col("value_raw")))).withColumn(
        "hour", F.hour("block_time"))
    stats = rows.groupBy("source", "from_address").agg(
        F.avg("lv").alias("mu"), F.stddev_pop("lv").alias("sd"), F.count(F.lit(1)).alias("n"))
    hours = rows.groupBy("source", "from_address", "hour").agg(F.count(F.lit(1)).alias("hn"))
    first = rows.groupBy("source", "from_address", "to_address").agg(F.min("block_time").alias("first_contact"))
    j = (rows.join(stats, ["source", "from_address"])
         .join(hours, ["source", "from_address", "hour"])
         .join(first, ["source", "from_address", "to_address"], "left"))
    z = F.when(F.col("sd") > 0, F.abs(F.col("lv") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0))
    rarity = F.lit(1.0) - F.col("hn") / F.col("n")
    new_cp = (F.col("to_address").isNotNull() & (F.col("first_contact") == F.col("block_time"))
              & (F.col("n") > 1)).cast("double")
    return j.select(
        "source", "tx_hash", "trace_address", F.col("from_address").alias("address"), "block_time",
        z.alias("value_z"), rarity.alias("hour_rarity"), new_cp.alias("new_counterparty"),
        (F.least(z, F.lit(10.0)) / 10.0 * 0.5 + rarity * 0.25 + new_cp * 0.25).alias("anomaly_score"))
