"""Streams over post deliveries: first copies, hourly mention counts, search export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_hour_start
from ..functions.text import clean_text, has_token, word_tokens
from ..schemas import POST
from ..session import remove_own_folder, work_dir
from ..sinks.tables import export_csv


def _on_time():
    """First copy fetched at most 24 hours after the post was created."""
    return F.col("fetched_at") <= F.col("created_at") + F.expr("INTERVAL 24 HOURS")


def first_copies(stream: DataFrame, key: str = "id") -> DataFrame:
    """Each id once, from its earliest fetched copy, for sinks in update mode.

    The first copy of every id is a running minimum in checkpointed state. An update is passed on
    only if the id was never seen before its own micro-batch, whose time all its rows carry. That time
    is part of the stream's progress log, so a replayed batch passes the same rows on again. Within a
    batch the smallest ``fetched_at`` wins. All columns must be orderable.
    """
    rest = [c for c in stream.columns if c not in (key, "fetched_at")]
    copy = F.struct(F.col("fetched_at").isNull().alias("undated"), "fetched_at", *rest)
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy(key).agg(
        F.min(copy).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("now"))
    return seen.where("since = now").select(key, "first.*").select(*stream.columns)


def read_deliveries(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Post delivery files as a stream, oldest files first."""
    return (spark.readStream.schema(POST).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch of what has arrived to ``write_batch``, then stop."""
    (stream.writeStream.outputMode("update").foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def run_post_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> None:
    """Pass each post through once.

    Each micro-batch has a folder of its own, ``batch_id=<n>``, which is written anew if the batch is replayed.
    """
    flat = read_deliveries(spark, source_dir, files_per_batch).select(
        "id", "created_at", "fetched_at", "favorite_count", "retweet_count",
        F.col("retweeted_status").isNotNull().alias("is_repost"))
    _run(first_copies(flat), lambda df, n: df.write.mode("overwrite").parquet(f"{out_dir}/batch_id={n}"), checkpoint)


def run_hourly_mentions(spark: SparkSession, source_dir: str, out_dir: str, late_dir: str,
                        checkpoint: str, brand: str, files_per_batch: int = 1) -> None:
    """Hourly post and brand-mention counts of on-time posts; late posts to a side output.

    A post is on time when its first fetched copy came at most 24 hours after
    it was created. Each micro-batch writes its partial counts under its own
    batch folder (rewritten if the batch is replayed), so the totals are
    exact whatever the batch split.
    """
    flat = read_deliveries(spark, source_dir, files_per_batch).select(
        "id", "created_at", "fetched_at",
        has_token(word_tokens("full_text"), F.lit(brand.lower())).alias("names_brand"))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch's posts from one written copy, so that state is updated once.
        copy = work_dir(spark, "hourly-batch")
        df.write.parquet(copy)
        posts, on_time = spark.read.schema(df.schema).parquet(copy), _on_time()
        counts = (posts.where(on_time).groupBy(utc_hour_start("created_at").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("names_brand"), 1)).alias("brand_posts")))
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        posts.where(~on_time).write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")
        remove_own_folder(spark, copy)

    _run(first_copies(flat), write_batch, checkpoint)


def hourly_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per hour over every committed batch's partial counts."""
    parts = spark.read.parquet(out_dir)
    return parts.groupBy("hour_start").agg(F.sum("posts").cast("bigint").alias("posts"),
                                           F.sum("brand_posts").cast("bigint").alias("brand_posts"))


def run_search_export(spark: SparkSession, source_dir: str, export_dir: str, checkpoint: str,
                      brand: str, line_term: str | None, lang: str, files_per_batch: int = 1) -> None:
    """Append cleaned original posts naming the brand or line to a CSV export, each id once.

    The decision uses the id's first fetched copy. Each micro-batch adds the folder ``batch_id=<n>`` to the
    export and writes it anew if the batch is replayed. State holds the texts of exported posts only.
    """
    tokens = word_tokens("full_text")
    matched = has_token(tokens, F.lit(brand.lower()))
    if line_term is not None:
        matched = matched | has_token(tokens, F.lit(line_term.lower()))
    wanted = F.col("retweeted_status").isNull() & (F.col("lang") == lang) & matched
    rows = read_deliveries(spark, source_dir, files_per_batch).select(
        F.col("id").alias("ID"), "fetched_at", wanted.alias("wanted"),
        F.when(wanted, F.col("user.name")).alias("UserName"), F.when(wanted, clean_text("full_text")).alias("TweetText"))
    chosen = first_copies(rows, "ID").where("wanted").select("ID", "UserName", "TweetText")
    _run(chosen, lambda df, n: export_csv(df, f"{export_dir}/batch_id={n}"), checkpoint)
