"""Operators over archived social posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, has_token, text_length, word_tokens
from ..session import join_small


def is_repost():
    """A repost carries a non-null ``retweeted_status``, whatever its text says."""
    return F.col("retweeted_status").isNotNull()


def drop_reposts(posts: DataFrame) -> DataFrame:
    return posts.where(~is_repost())


def filter_language(posts: DataFrame, lang: str) -> DataFrame:
    """Keep one post language (the post's own, not the author's profile language)."""
    return posts.where(F.col("lang") == F.lit(lang))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """The thirteen export fields; ``len`` measures the cleaned text."""
    text = clean_text("full_text")
    return posts.select(
        text_length(text).alias("len"), F.col("id").alias("ID"),
        F.col("user.screen_name").alias("User"), F.col("user.name").alias("UserName"),
        F.col("user.location").alias("UserLocation"), text.alias("TweetText"),
        F.col("user.lang").alias("Language"), F.col("created_at").alias("Date"),
        F.col("source").alias("Source"), F.col("favorite_count").alias("Likes"),
        F.col("retweet_count").alias("Retweets"), F.col("coordinates").alias("Coordinates"),
        F.col("place").alias("Place"))


def export_rows(posts: DataFrame) -> DataFrame:
    """Author display name and cleaned text, as exported."""
    return posts.select(F.col("user.name").alias("UserName"), clean_text("full_text").alias("TweetText"))


def match_terms(posts: DataFrame, brand: str, line_term: str | None) -> DataFrame:
    """Flag posts whose tokens name the brand or the line term (both lower-cased).

    Adds ``matched_brand`` and ``matched_line``; with no line term only the
    brand can match.
    """
    tokens = word_tokens("full_text")
    with_tokens = posts.withColumn("_tokens", tokens)
    line = F.lit(line_term.lower() if line_term is not None else None).cast("string")
    return (with_tokens
            .withColumn("matched_brand", has_token(F.col("_tokens"), F.lit(brand.lower())))
            .withColumn("matched_line", has_token(F.col("_tokens"), line))
            .drop("_tokens"))


def matching_posts(posts: DataFrame, brand: str, line_term: str | None) -> DataFrame:
    flagged = match_terms(posts, brand, line_term)
    return flagged.where(F.col("matched_brand") | F.col("matched_line"))


def newest(posts: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` newest posts, ties by the larger id (a distributed top-k).

    ``n=None`` keeps every post.
    """
    if n is None:
        return posts
    return posts.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n)


def latest_terms(archive: DataFrame, terms_col, wanted: DataFrame | None = None) -> DataFrame:
    """The distinct terms of every post's latest copy, as (id, created_at, term); only ``wanted`` ones if given.

    Terms are taken where copies are read, and older copies' terms are dropped by comparing times, so no text
    is shuffled.
    """
    terms = archive.select("id", "fetched_at", "created_at", F.explode(F.array_distinct(terms_col)).alias("term"))
    if wanted is not None:
        terms = join_small(terms, wanted, "term", "left_semi")
    last = terms.groupBy("id", "term").agg(F.max(F.struct("fetched_at", "created_at")).alias("copy"))
    latest = archive.groupBy("id").agg(F.max("fetched_at").alias("latest"))
    return (last.join(latest, "id").where(F.col("copy.fetched_at") == F.col("latest"))
            .select("id", "copy.created_at", "term"))
