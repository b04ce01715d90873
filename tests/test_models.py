"""Learned scores, checked on held-out data.

The bot classifier is retrained with 30% of the tagged addresses' tags
removed and must rank the held-out bots above the held-out users; churn
prediction is rerun on history cut before a month and must rank the wallets
that did come back above those that did not.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.operators import models
from tests.conftest import data_root


def auc(scores: list[float], labels: list[int]) -> float:
    """Area under the ROC curve by mean ranks (ties share their rank)."""
    s = np.asarray(scores, dtype=float)
    y = np.asarray(labels, dtype=int)
    order = np.argsort(s, kind="mergesort")
    ranks = np.empty(len(s))
    sorted_s = s[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and sorted_s[j + 1] == sorted_s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2.0 + 1
        i = j + 1
    pos, neg = int(y.sum()), int(len(y) - y.sum())
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2.0) / (pos * neg)


def test_auc_helper():
    assert auc([0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1]) == 0.75
    assert auc([0.5, 0.5], [0, 1]) == 0.5


@pytest.fixture(scope="module")
def ledger(spark):
    return jobs.Ledger(spark, os.path.join(data_root(), "sf0.1"))


def _held_out_scores(spark, ledger, labels, seed):
    rng = random.Random(seed)
    held = set(rng.sample(sorted(labels), int(0.3 * len(labels))))
    held_df = spark.createDataFrame([(a,) for a in sorted(held)], "held string")
    tags = ledger.raw("address_tags")
    kept = tags.join(held_df, F.lower(tags["address"]) == held_df["held"], "left_anti")
    out = models.bot_classifier(ledger.tx, kept)
    got = {r["address"]: (r["bot_probability"], r["labelled"]) for r in out.collect()}
    assert all(0.0 <= p <= 1.0 for p, _ in got.values())
    scored = [a for a in held if a in got]
    assert all(not got[a][1] for a in scored)
    return [(got[a][0], labels[a]) for a in scored]


def test_bot_classifier_separates_held_out_tags(spark, ledger):
    """Each run removes the tags of a random 30% of labelled addresses and retrains.

    The tables tag few unambiguous bots, so one hold-out rarely holds 10 of
    them; the held-out predictions of independent runs are pooled until at
    least 10 bots and 10 users are scored.
    """
    labels = {r["address"]: int(r["label"]) for r in models.tag_labels(ledger.raw("address_tags")).collect()}
    if sum(labels.values()) < 4:
        pytest.skip("too few tagged bots to hold any out")
    pooled: list[tuple[float, int]] = []
    seed = 0
    while sum(y for _, y in pooled) < 10 or sum(1 - y for _, y in pooled) < 10:
        pooled += _held_out_scores(spark, ledger, labels, seed)
        seed += 1
    assert auc([p for p, _ in pooled], [y for _, y in pooled]) >= 0.85


@pytest.mark.parametrize("month", [dt.datetime(2024, 6, 1), dt.datetime(2024, 10, 1)])
def test_churn_prediction_ranks_returning_wallets(spark, ledger, month):
    nxt = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    after = dt.datetime(nxt.year + nxt.month // 12, nxt.month % 12 + 1, 1)
    inter = jobs.contract_interactions(spark, ledger.base)

    def active(lo, hi):
        window = (F.col("block_time") >= F.lit(lo)) & (F.col("block_time") < F.lit(hi))
        return {r[0] for r in inter.filter(window).select("user_address").distinct().collect()}

    in_m, in_next = active(month, nxt), active(nxt, after)
    if len(in_m) < 200:
        pytest.skip("fewer than 200 wallets active in the month")
    cut = ledger.tx.filter(F.col("block_time") < F.lit(nxt))
    got = {r["user_address"]: r["return_probability"] for r in models.churn_prediction(cut, ledger.cfg).collect()}
    assert set(got) == in_m
    assert all(0.0 <= p <= 1.0 for p in got.values())
    wallets = sorted(got)
    assert auc([got[w] for w in wallets], [int(w in in_next) for w in wallets]) >= 0.65
