"""Iterative graph algorithms as DataFrame joins and aggregations.

Each round is a join plus a group-by, so the work is spread by node key;
skewed hubs are split by adaptive execution. Every round's state is written to
the reliable checkpoint folder (``spark.checkpoint.dir``), which cuts lineage
and lets a job survive lost executors. Loops stop on a convergence test
computed by an aggregate, never by collecting the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes(node)``, ``edges(src, dst)``, undirected; edges with a null end are
    ignored. Every round links each node's larger neighbours to the smallest
    one, and then its smaller neighbours, until only stars around the smallest
    nodes are left. Even a long chain with shuffled names needs few rounds. The
    loop has no cap: it ends when a round changes nothing.
    """
    ends = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    links = edges.where(F.col("src") != F.col("dst")).select(*ends).distinct()
    links, mark = _marked(links)
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        larger = (both.join(_smallest(both), "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = larger.join(_smallest(larger), "node")
        turned = (smaller.select("node", "least").union(smaller.select("other", "least"))
                  .where(F.col("node") != F.col("least")).distinct().toDF("node", "root"))
        links, changed = _marked(turned)
        if changed == mark:
            break
        mark = changed
    own = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    return own.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _smallest(pairs: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours.

    Dealt out anew, so that the join that follows shuffles both of its sides and
    adaptive execution can split the rows of a node with very many neighbours.
    """
    return pairs.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("least")).hint("rebalance")


def _marked(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links in the checkpoint folder, with a fingerprint that tells whether a round changed them."""
    links = written(links)
    return links, tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 400, check_every: int = 8) -> DataFrame:
    """PageRank over weighted directed edges ``edges(src, dst, weight)``.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + D/N),
    where D is the rank held by nodes without out-edges.

    Teleport and dangling mass are both spread uniformly, so the fixed point
    is proportional to the solution of x = (1-d)/N + d * P^T x, in which
    dangling mass is simply dropped. That linear iteration needs no global
    scalar per round: each round is one checkpointed job, and only every
    ``check_every`` rounds is the L1 change measured. The result is normalised
    to sum to 1. Raises RuntimeError if ``max_rounds`` don't bring the change
    below ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(None).cast("double").alias("rank"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    # Edges are laid out by source once; every round joins them with ranks on
    # the source without moving them again. Sort-merge joins keep the ranks on the
    # executors: a broadcast would send all of them to the driver in every round.
    trans = cut_lineage(edges.join(out_w, "src")
                        .select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
                        .repartition(parts, "src").sortWithinPartitions("src"))
    base = (1.0 - damping) / n
    state = cut_lineage(nodes.select("node").distinct().withColumn("rank", F.lit(base))
                        .repartition(parts, "node").sortWithinPartitions("node"))
    for r in range(1, max_rounds + 1):
        contrib = (trans.join(state.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        nxt = (state.join(contrib.hint("merge"), "node", "left")
               .select("node", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        nxt = cut_lineage(nxt.repartition(parts, "node").sortWithinPartitions("node"))
        state = nxt.drop("old")
        if r % check_every and r < max_rounds:
            continue
        delta = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if delta is None or delta < tol * base * n:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_rounds} rounds")
    total = state.agg(F.sum("rank")).first()[0]
    return state.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def chain_roots(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Follow parent pointers to the root of every chain, by pointer jumping.

    ``links(id, parent)`` has one row per known node; ``parent`` is NULL for
    a root. For every node with a parent the result gives ``root_id`` (the
    first id reached that is unknown or has no parent), ``depth`` (steps
    taken) and ``root_known``. A chain that runs into a cycle gets NULLs.
    Each round doubles the distance every unresolved pointer covers, so a
    chain of length L resolves in about log2(L) rounds. Distances
    are 64-bit, as those in a cycle double too.
    """
    known = links.select(F.col("id").alias("ptr"), F.lit(True).alias("known"), F.col("parent").alias("p"))
    start = (links.where(F.col("parent").isNotNull())
             .select("id", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("dist")))
    # A pointer is final when it names an unknown id or an id without parent.
    state = written(start.join(known, "ptr", "left").select(
        "id", "ptr", "dist", (F.col("known").isNull() | F.col("p").isNull()).alias("done"),
        F.coalesce("known", F.lit(False)).alias("root_known")))
    rounds = max_rounds if max_rounds is not None else max(2, state.count()).bit_length() + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        further = state.toDF("ptr", "ptr2", "dist2", "done2", "known2")
        # Rows that are done find no partner, and keep what they have.
        found = state.withColumn("at", F.when(~F.col("done"), F.col("ptr"))).join(
            further.withColumnRenamed("ptr", "at"), "at", "left")
        state = written(found.select(
            "id", F.coalesce("ptr2", "ptr").alias("ptr"), (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            F.coalesce("done2", "done").alias("done"), F.coalesce("known2", "root_known").alias("root_known")))
    ok = F.col("done")
    return state.select("id", F.when(ok, F.col("ptr")).alias("root_id"), F.when(ok, F.col("dist")).cast("int").alias("depth"),
                        (ok & F.col("root_known")).alias("root_known"))
