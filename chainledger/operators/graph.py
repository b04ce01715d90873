"""Graph analytics over the transfer graph: components, PageRank, bounded reach.

All three are iterative DataFrame jobs.  Each iteration's result is cut
from its lineage with ``checkpoint()`` (the session's shared checkpoint
folder), so a lost executor recomputes one iteration, not the whole chain.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PlatformConfig
from chainledger.functions.amounts import native
from chainledger.operators.common import TRACE_KEY, TX_KEY, ZERO_ADDRESS, once
from chainledger.session import ensure_checkpoint_dir
from chainledger.sources.tables import in_list


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ------------------------------------------------------- connected components

def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's closed neighbourhood."""
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its not-larger neighbours to the smallest of them."""
    low = e.filter(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    ends = low.join(m, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return ends.filter(F.col("u") != F.col("v"))


def _fingerprint(e: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal sets of edges have equal ones."""
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)`` with component = smallest node of its connected component.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which converge in a
    logarithmic number of rounds; every round is a group-by and a join on the
    node, never a walk over the graph on the driver.
    """
    e = _cut(_both_ways(edges.filter(F.col("u") != F.col("v"))))
    before, now = None, _fingerprint(e)
    while now != before:
        e = _cut(_both_ways(_small_star(_both_ways(_large_star(e)))))
        before, now = now, _fingerprint(e)
    parent = e.groupBy("u").agg(F.min("v").alias("p"))
    return nodes.join(parent, nodes["node"] == parent["u"], "left").select(
        "node", F.least(F.coalesce(F.col("p"), F.col("node")), F.col("node")).alias("component"))


def funding_clusters(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """Wallet clusters joined by successful native transfers, platform and zero addresses ignored."""
    skip = list(cfg.platform_addresses) + [ZERO_ADDRESS]
    t = once(
        tx.filter(F.col("success") & (F.col("value_raw") > 0) & F.col("to_address").isNotNull())
        .filter(~in_list(F.col("from_address"), skip) & ~in_list(F.col("to_address"), skip))
        .select("tx_hash", "from_address", "to_address"),
        TX_KEY,
    )
    edges = t.select(F.col("from_address").alias("u"), F.col("to_address").alias("v")).distinct()
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("cluster_id"), "cluster_size")


# ------------------------------------------------------------------ PageRank

NO_WAY_OUT = -1  # stands for all nodes without outgoing edges; ids of nodes start at 0


def _kept_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` held in sorted partitions by ``key``: joins on it move only their other side."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, key).sortWithinPartitions(key).persist()
    kept.count()  # later plans see the partitions only once they are there
    return kept


def _pass_on(rank: DataFrame, links: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """One step of power iteration: ``nodes`` with the ranks that they get from ``rank`` over ``links``."""
    dangling = rank.filter(F.col("id") == NO_WAY_OUT).agg(F.sum("rank")).first()[0] or 0.0
    given = links.join(rank, links["src"] == rank["id"]).groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("given"))
    return nodes.join(given, nodes["id"] == given["dst"], "left").withColumn(
        "rank", F.col("restart") * F.lit(1.0 - damping + damping * dangling) + F.lit(damping) * F.coalesce(F.col("given"), F.lit(0.0)))


def pagerank(edges: DataFrame, extra_nodes: DataFrame | None = None, damping: float = 0.85, tol: float = 1e-5,
             check_every: int = 5, restart: DataFrame | None = None) -> DataFrame:
    """PageRank of a weighted directed graph ``(src, dst, w)``; restarts and dangling mass are spread evenly.

    With ``restart`` (one row per ``node``) they go only to those nodes, which
    belong to the graph even without edges; ranks then tell how close a node is
    to them, and are exactly 0 where no path leads.

    Ranks are exact to a relative change of ``tol`` in the last step, taken
    over nodes with outgoing edges; the ranks of all others follow from theirs.
    ``extra_nodes`` (column ``node``) adds nodes that have no edges at all.
    Power iteration: each step is one join of the rank vector with the links
    on ``src`` and one aggregation by ``dst``.  Steps know nodes by number, and
    the links stay where they are: only ranks and sums of them are shuffled.
    Nodes without outgoing edges hand all they have to the restart, whichever
    of them has it, so the steps treat them as one node; the last step is taken
    again over all links to tell them apart.
    """
    sides = [edges.select(F.col("src").alias("node"), F.lit(False).alias("dangling"), "w"),
             edges.select(F.col("dst").alias("node"), F.lit(True).alias("dangling"), F.lit(None).cast("double").alias("w"))]
    sides += [more.select("node", F.lit(True).alias("dangling"), F.lit(None).cast("double").alias("w"))
              for more in (extra_nodes, restart) if more is not None]
    nodes = reduce(DataFrame.unionByName, sides).groupBy("node").agg(F.min("dangling").alias("dangling"), F.sum("w").alias("out_w"))
    if restart is None:
        nodes = nodes.withColumn("_in", F.lit(True))
    else:
        nodes = nodes.join(restart.select("node", F.lit(True).alias("_in")), "node", "left")
    nodes = _cut(nodes.withColumn("id", F.monotonically_increasing_id()))
    starts = nodes.filter("_in").count()
    if starts == 0:
        return nodes.select("node", F.lit(None if restart is None else 0.0).cast("double").alias("rank"))
    nodes = nodes.withColumn("restart", F.when(F.col("_in"), F.lit(1.0 / starts)).otherwise(F.lit(0.0)))
    sources = nodes.filter(F.col("out_w") > 0).select(F.col("node").alias("src"), F.col("id").alias("src_id"), "out_w")
    targets = nodes.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"), F.col("dangling").alias("last"))
    links = _cut(edges.join(sources, "src").join(targets, "dst").select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "last", (F.col("w") / F.col("out_w")).alias("share")))

    inner_links = _kept_by(links.groupBy("src", F.when(F.col("last"), F.lit(NO_WAY_OUT)).otherwise(F.col("dst")).alias("dst")).agg(
        F.sum("share").alias("share")), "src")
    inner_nodes = _kept_by(nodes.groupBy(F.when(F.col("dangling"), F.lit(NO_WAY_OUT)).otherwise(F.col("id")).alias("id")).agg(
        F.sum("restart").alias("restart")), "id")
    rank = inner_nodes.select("id", F.col("restart").alias("rank"))
    for i in count(1):
        before, rank = rank, _cut(_pass_on(rank, inner_links, inner_nodes, damping).select("id", "rank"))
        if i % check_every == 0:
            change = F.when(F.col("old") > 0, F.abs(F.col("rank") - F.col("old")) / F.col("old")).when(F.col("rank") > 0, F.lit(1.0))
            delta = rank.join(before.select("id", F.col("rank").alias("old")), "id").agg(F.max(change)).first()[0]
            if delta is None or delta < tol:
                break
    inner_links.unpersist()
    inner_nodes.unpersist()
    return _pass_on(before, links, nodes, damping).select("node", "rank")


def _transaction_graph(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges of successful transactions, weighted by distinct hashes, and the senders of contract creations."""
    t = once(tx.filter(F.col("success")).select("tx_hash", "from_address", "to_address"), TX_KEY)
    edges = _cut(t.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")))
    return edges.filter(F.col("dst").isNotNull()), edges.filter(F.col("dst").isNull()).select(F.col("src").alias("node"))


def wallet_pagerank(tx: DataFrame) -> DataFrame:
    """PageRank over successful transactions, edges weighted by distinct hashes."""
    return pagerank(*_transaction_graph(tx)).select(F.col("node").alias("address"), "rank")


def wallet_pagerank_personalized(tx: DataFrame, cfg: PlatformConfig) -> DataFrame:
    """PageRank restarted at the treasury: how close each address is to platform money."""
    treasury = tx.sparkSession.createDataFrame([(w,) for w in cfg.treasury_wallets], "node string")
    return pagerank(*_transaction_graph(tx), restart=treasury).select(F.col("node").alias("address"), "rank")


# ------------------------------------------------------------- bounded reach

def treasury_flow_reach(traces: DataFrame, cfg: PlatformConfig, max_hops: int = 3) -> DataFrame:
    """Addresses reached from the treasury in 1..max_hops directed value-carrying calls."""
    t = once(
        traces.filter(F.col("success") & (F.col("value_raw") > 0) & F.col("to_address").isNotNull())
        .select("tx_hash", "trace_address", "from_address", "to_address", "value_raw"),
        TRACE_KEY,
    )
    edges = _cut(t.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.sum("value_raw").alias("raw")))
    spark = traces.sparkSession
    visited = spark.createDataFrame([(w, 0) for w in cfg.treasury_wallets], "address string, hops int")
    frontier = visited.select("address")
    found = []
    for k in range(1, max_hops + 1):
        step = edges.join(frontier, edges["src"] == frontier["address"]).groupBy("dst").agg(
            F.sum("raw").alias("raw"))
        new = _cut(step.join(visited, step["dst"] == visited["address"], "left_anti").select(
            F.col("dst").alias("address"), F.lit(k).cast("long").alias("hops"), "raw"))
        found.append(new)
        visited = _cut(visited.unionByName(new.select("address", F.col("hops").cast("int"))))
        frontier = new.select("address")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("address", "hops", native(F.col("raw")).alias("direct_value_native"))


TREASURY_FLOW_REACH_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT lower(tx_hash) AS k1, trace_address AS k2, lower(from_address) AS s, lower(to_address) AS d,
         value_raw AS v
  FROM traces WHERE success AND value_raw > 0 AND to_address IS NOT NULL),
e AS (SELECT s, d, sum(v) AS raw FROM t GROUP BY 1, 2),
start AS (SELECT lower(address) AS a FROM watchlist WHERE role = 'treasury'),
r(a, hops) AS (SELECT a, 0 FROM start
               UNION SELECT e.d, r.hops + 1 FROM r JOIN e ON e.s = r.a WHERE r.hops < 3),
dist AS (SELECT a, min(hops) AS hops FROM r GROUP BY a)
SELECT x.a AS address, CAST(x.hops AS BIGINT) AS hops,
       CAST(CAST(sum(e.raw) AS VARCHAR) || 'E-18' AS DOUBLE) AS direct_value_native
FROM dist x JOIN e ON e.d = x.a JOIN dist p ON p.a = e.s AND p.hops = x.hops - 1
WHERE x.hops BETWEEN 1 AND 3
GROUP BY x.a, x.hops
"""
