"""Queries without an exact SQL statement, checked against brute-force versions.

PageRank is compared with a dense power iteration, clusters with a union-find,
and every sketch with the exact count, rank or share it must approximate.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from chainledger import jobs
from chainledger.operators import graph
from tests.conftest import data_root, duck, odd_dir


def _bases():
    out = [os.path.join(data_root(), "sf0.001"), os.path.join(data_root(), "sf0.01")]
    odd = odd_dir()
    if odd:
        out.append(odd)
    return out


BASES = _bases() if os.environ.get("TEST_DATA_DIR") else []

SUCCESS_TX = """
  SELECT DISTINCT lower(tx_hash) AS h, lower(from_address) AS f, lower(to_address) AS t, value_raw AS v,
         block_time, success
  FROM transactions
"""


def _pagerank_dense(con) -> dict[str, float]:
    rows = con.sql(f"""
      WITH t AS ({SUCCESS_TX})
      SELECT f, t, count(DISTINCT h) FROM t WHERE success AND t IS NOT NULL GROUP BY 1, 2""").fetchall()
    lone = [r[0] for r in con.sql(f"WITH t AS ({SUCCESS_TX}) SELECT DISTINCT f FROM t WHERE success AND t IS NULL")
            .fetchall()]
    names = sorted({r[0] for r in rows} | {r[1] for r in rows} | set(lone))
    idx = {a: i for i, a in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for f, t, c in rows:
        w[idx[f], idx[t]] += c
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-14:
            r = nxt
            break
        r = nxt
    return dict(zip(names, r))


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_pagerank_matches_dense_power_iteration(spark, base):
    exp = _pagerank_dense(duck(base))
    got = {r["address"]: r["rank"] for r in jobs.wallet_pagerank(spark, base).collect()}
    assert set(got) == set(exp)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for a, v in exp.items():
        assert abs(got[a] - v) <= 1e-3 * v


def test_restarted_pagerank_solves_its_equation(spark):
    links = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "a", 1.0), ("c", "d", 1.0), ("x", "a", 5.0), ("x", "y", 1.0), ("e", "e", 1.0), ("b", "e", 1.0)]
    names, starts = sorted("abcdexyzt"), ["a", "t"]  # d, y, z and t have no way out; no path leads to x, y and z
    edges = spark.createDataFrame(links, "src string, dst string, w double")
    node = lambda rows: spark.createDataFrame([(n,) for n in rows], "node string")
    got = {r.node: r["rank"] for r in graph.pagerank(edges, node("z"), restart=node(starts)).collect()}
    w = np.zeros((9, 9))
    for s, d, x in links:
        w[names.index(s), names.index(d)] = x
    s = np.array([0.5 if n in starts else 0.0 for n in names])
    out = w.sum(1)
    step = np.where(out[:, None] > 0, w / np.maximum(out[:, None], 1), s[None])
    exp = np.linalg.solve(np.eye(9) - 0.85 * step.T, 0.15 * s)
    assert abs(sum(got.values()) - 1) < 1e-9 and [n for n in names if got[n] == 0] == ["x", "y", "z"]
    assert np.allclose([got[n] for n in names], exp, rtol=1e-3)


def _exchanges(plan) -> int:
    """Shuffles of a physical plan, without those that filled the tables it finds in storage."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _exchanges(plan.initialPlan())
    below = plan.children()
    return (plan.nodeName() == "Exchange") + sum(_exchanges(below.apply(i)) for i in range(below.size()))


def _shuffles_of_steps(spark, monkeypatch, **kwargs) -> list[int]:
    """Shuffles in each of the last five steps of a PageRank whose tables are too large to broadcast."""
    found, cut = [], graph._cut

    def counted(df):
        found.append(_exchanges(df._jdf.queryExecution().executedPlan()))
        return cut(df)

    monkeypatch.setattr(graph, "_cut", counted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = [(s, d, 1.0) for s in "ab" for d in "ab"]  # settled after one step
        graph.pagerank(spark.createDataFrame(links, "src string, dst string, w double"), **kwargs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return found[-5:]


def test_pagerank_steps_shuffle_ranks_and_sums_but_no_links(spark, monkeypatch):
    assert max(_shuffles_of_steps(spark, monkeypatch)) == 2


def test_restarted_pagerank_steps_shuffle_no_links_either(spark, monkeypatch):
    treasury = spark.createDataFrame([("a",)], "node string")
    assert max(_shuffles_of_steps(spark, monkeypatch, restart=treasury)) == 2


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_funding_clusters_match_union_find(spark, base):
    con = duck(base)
    skip = {r[0] for r in con.sql("SELECT lower(address) FROM watchlist").fetchall()}
    skip.add("0x" + "0" * 40)
    edges = [(f, t) for f, t in con.sql(f"""
      WITH t AS ({SUCCESS_TX}) SELECT DISTINCT f, t FROM t WHERE success AND v > 0 AND t IS NOT NULL""").fetchall()
             if f not in skip and t not in skip]
    parent: dict[str, str] = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for f, t in edges:
        ra, rb = find(f), find(t)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for a in list(parent):
        members.setdefault(find(a), []).append(a)
    exp = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r["address"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.funding_clusters(spark, base).collect()}
    assert got == exp


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_approx_daily_active_wallets_within_five_percent(spark, base):
    exact = dict((d.replace(tzinfo=None), (w, c)) for d, w, c in duck(base).sql(f"""
      WITH t AS ({SUCCESS_TX}),
           c AS (SELECT lower(address) AS a FROM watchlist WHERE lower(role) = 'contract')
      SELECT date_trunc('day', block_time), count(DISTINCT f), count(DISTINCT h)
      FROM t JOIN c ON t.t = c.a WHERE success GROUP BY 1""").fetchall())
    got = jobs.approx_daily_active_wallets(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        w, c = exact[r["day"]]
        assert r["tx_count"] == c
        assert abs(r["approx_wallets"] - w) <= 0.05 * w


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_approx_distinct_senders_within_five_percent(spark, base):
    exact = {(a, m.replace(tzinfo=None)): n for a, m, n in duck(base).sql(f"""
      WITH t AS ({SUCCESS_TX}),
           c AS (SELECT lower(address) AS a FROM watchlist WHERE lower(role) = 'contract')
      SELECT t.t, date_trunc('month', block_time), count(DISTINCT f)
      FROM t JOIN c ON t.t = c.a GROUP BY 1, 2""").fetchall()}
    got = jobs.approx_distinct_senders_per_contract(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["contract_address"], r["month"])]
        assert abs(r["approx_senders"] - n) <= 0.05 * n


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_approx_value_quantiles_within_one_percent_rank(spark, base):
    by_day: dict = {}
    for d, v in duck(base).sql("""
      SELECT date_trunc('day', block_time), value_raw
      FROM (SELECT DISTINCT ON (lower(tx_hash)) tx_hash, block_time, value_raw FROM transactions)""").fetchall():
        by_day.setdefault(d.replace(tzinfo=None), []).append(float(v) / 1e18)
    got = jobs.approx_value_quantiles(spark, base).collect()
    assert len(got) == len(by_day)
    for r in got:
        vals = np.sort(np.array(by_day[r["day"]]))
        n = len(vals)
        assert r["tx_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            # Exact decimals scaled to double may differ in the last place.
            x = r[col]
            lo = np.searchsorted(vals, x - 1e-12 * abs(x), side="left") + 1
            hi = np.searchsorted(vals, x + 1e-12 * abs(x), side="right")
            assert hi >= lo, f"{col} is not a value of the day"
            target = q * n
            best = min(abs(k - target) for k in (lo, hi, min(max(round(target), lo), hi)))
            assert best <= 0.01 * n + 1


@pytest.mark.parametrize("base", BASES, ids=os.path.basename)
def test_approx_top_recipients_finds_every_heavy_hitter(spark, base):
    con = duck(base)
    counts = dict(con.sql("""
      SELECT lower(to_address), count(*) FROM
        (SELECT DISTINCT lower(tx_hash), trace_address, lower(to_address) AS to_address FROM traces
         WHERE to_address IS NOT NULL)
      GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r["recipient"]: r for r in jobs.approx_top_recipients(spark, base).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
    for a, r in got.items():
        assert counts[a] >= 0.005 * n
        assert abs(r["est_count"] - counts[a]) <= 0.001 * n
        assert abs(r["share"] - r["est_count"] / n) < 1e-12
