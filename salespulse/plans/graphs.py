"""Graph queries over the post archive: repost chains, mention communities, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import mention_handles
from ..operators import graph as G
from ..operators.dedup import latest_copy
from ..sources.tables import post_archive
from .social import latest_posts


def repost_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every repost, the original at the root of its chain and the chain length."""
    posts = latest_posts(spark, data_dir)
    links = posts.select("id", F.col("retweeted_status.id").alias("parent"))
    roots = G.chain_roots(links)
    return roots.select("id", "root_id", "depth", F.col("root_known").alias("root_in_archive"))


def mention_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into communities by who mentions whom.

    Nodes are lower-cased handles of authors and mentioned accounts; each is
    labelled with the smallest handle of its connected component.
    """
    posts = latest_copy(post_archive(spark, data_dir).select(
        "id", "fetched_at", F.lower("user.screen_name").alias("author"), mention_handles("full_text").alias("m")))
    posts = posts.where(F.col("author").isNotNull())
    edges = posts.select(F.col("author").alias("src"), F.explode("m").alias("dst")).distinct()
    nodes = posts.select(F.col("author").alias("node")).union(edges.select(F.col("dst").alias("node")))
    comp = G.connected_components(nodes.distinct(), edges)
    return comp.select(F.col("node").alias("handle"), "component")


def author_repost_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors over the weighted graph of who reposts whom."""
    posts = latest_posts(spark, data_dir).select("id", F.col("user.id").alias("author"),
                                                 F.col("retweeted_status.id").alias("target"))
    nodes = posts.select(F.col("author").alias("node")).distinct()
    authors = posts.select(F.col("id").alias("target"), F.col("author").alias("dst"))
    edges = (posts.where(F.col("target").isNotNull()).join(authors, "target")
             .groupBy(F.col("author").alias("src"), "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = G.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("user_id"), "rank")

