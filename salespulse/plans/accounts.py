"""Jobs about single accounts: whom to work with, and erasing one on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_copy
from ..session import cut_lineage, join_small, written
from ..sinks.tables import rewrite_in_place, write_overwrite
from ..sources.tables import post_archive, post_labels
from .workspace import fresh_namespace

PARTNERS = 20
AUTHOR = 102

# -- accounts that together reach the most others ---------------------------------------


def reposters(archive: DataFrame) -> DataFrame:
    """Each pair of an account and another one that reposted a post of its, once."""
    posts = latest_copy(archive.select("id", "fetched_at", F.col("user.id").alias("user_id"),
                                       F.col("retweeted_status.id").alias("original"))).where("user_id IS NOT NULL")
    originals = posts.select(F.col("id").alias("original"), F.col("user_id").alias("account"))
    reposts = posts.where("original IS NOT NULL").select("original", F.col("user_id").alias("reached"))
    return reposts.join(originals, "original").where("account != reached").select("account", "reached").distinct()


def widest_reach(pairs: DataFrame, n: int) -> DataFrame:
    """Choose up to ``n`` accounts, each time the one that reaches most accounts not yet reached.

    Ties go to the smaller id. The driver sees one row per choice; what is left to reach stays a table.
    """
    left, total, chosen = written(pairs), 0, []
    while len(chosen) < n:
        best = left.groupBy("account").count().orderBy(F.desc("count"), "account").first()
        if best is None:
            break
        total += best["count"]
        chosen.append((len(chosen) + 1, best["account"], best["count"], total))
        if len(chosen) < n:
            left = written(left.join(left.where(F.col("account") == best["account"]).select("reached"), "reached", "left_anti"))
    return pairs.sparkSession.createDataFrame(chosen, "position int, user_id bigint, new_accounts bigint, total_accounts bigint")


def partner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 accounts whose posts together were reposted by the most different accounts."""
    return widest_reach(reposters(post_archive(spark, data_dir)), PARTNERS)


# -- erasing an author ---------------------------------------------------------------------

AUTHOR_ERASURE_SQL = f"""
WITH RECURSIVE names AS (SELECT DISTINCT lower("user".screen_name) AS name FROM post_archive
                         WHERE "user".id = {AUTHOR} AND "user".screen_name IS NOT NULL),
reached AS (
  SELECT id, 0 AS step FROM post_archive WHERE "user".id = {AUTHOR}
  UNION SELECT id, 1 FROM post_archive, names
        WHERE retweeted_status IS NOT NULL AND starts_with(lower(full_text), 'rt @' || name || ':')
  UNION SELECT p.id, r.step + 1 FROM reached r JOIN post_archive p ON p.retweeted_status.id = r.id WHERE r.step < 50),
erased AS (SELECT id, min(step) AS step FROM reached GROUP BY id)
SELECT id, CAST(step AS INTEGER) AS step, (SELECT count(*) FROM post_archive p WHERE p.id = e.id) AS copies,
       (SELECT count(*) FROM post_labels l WHERE l.id = e.id) AS labels
FROM erased e
"""


def posts_carrying(archive: DataFrame, author: int) -> DataFrame:
    """Ids of an author's posts (``step`` 0) and of reposts of them, with the number of reposts in between.

    A repost also counts, as step 1, if its text names the author as its source.
    """
    rows = archive.select("id", F.col("user.id").alias("user_id"), F.lower("user.screen_name").alias("name"),
                          F.col("retweeted_status").isNotNull().alias("is_repost"), F.col("retweeted_status.id").alias("original"),
                          F.when(F.lower(F.substring("full_text", 1, 4)) == "rt @",
                                 F.lower(F.regexp_extract("full_text", "^.{4}([^:]*):", 1))).alias("source"),
                          F.col("full_text").rlike("^.{4}[^:]*:").alias("has_source"))
    own = rows.where(F.col("user_id") == author)
    names = own.where("name IS NOT NULL").select(F.col("name").alias("source")).distinct()
    named = join_small(rows.where("is_repost AND has_source"), names, "source", "left_semi").select("id")
    links = written(rows.where("original IS NOT NULL").select("id", "original").distinct())
    found = written(own.select("id").distinct().withColumn("step", F.lit(0)))
    last, step = found, 0
    while step == 0 or not last.isEmpty():
        step += 1
        after = join_small(links, last.select(F.col("id").alias("original")), "original", "left_semi").select("id")
        after = after.union(named) if step == 1 else after
        last = written(after.distinct().join(found, "id", "left_anti").withColumn("step", F.lit(step)))
        found = found.union(last)
    return found


def erase_author(spark: SparkSession, posts: str, labels: str, author: int) -> tuple[DataFrame, list[str]]:
    """Rewrite the tables ``posts`` and ``labels`` without an author's posts, reposts of them and the labels of both.

    Returns one row per erased id with the rows that went, and the tables that hold the superseded
    rows. The erasure is complete once their owner has removed those with their files. Erasing again removes nothing.
    """
    erased = posts_carrying(spark.table(posts), author)
    count = lambda table, name: join_small(spark.table(table), erased, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias(name))
    report = cut_lineage(erased.join(count(posts, "copies"), "id").join(count(labels, "labels"), "id", "left")
                         .select("id", "step", "copies", F.coalesce("labels", F.lit(0).cast("bigint")).alias("labels")))
    without = lambda rows: join_small(rows, report.select("id"), "id", "left_anti").select(*rows.columns)
    # Labels go first: if the job stops in between, the posts are still there to find the rest by.
    return report, [rewrite_in_place(spark, table, without) for table in (labels, posts)]


def author_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and its labels as tables, erase one author from both, and report what went."""
    db, _ = fresh_namespace(spark, "erasure")
    write_overwrite(post_archive(spark, data_dir), f"{db}.posts")
    write_overwrite(post_labels(spark, data_dir), f"{db}.labels")
    return erase_author(spark, f"{db}.posts", f"{db}.labels", AUTHOR)[0]
