"""Learned and derived insights: sentiment, forecasts, relevance search, post upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day, year_of, month_of
from ..functions.text import search_term, word_tokens
from ..operators import posts as P
from ..operators.dedup import keep_first
from ..operators.sentiment import predict_sentiment, train_sentiment
from ..session import join_small, remove_own_folder, work_dir
from ..sources.tables import post_archive, post_labels, sale_records
from .sales_reports import dated_line_counts, month_index
from .social import LATEST_POSTS_SQL, LIMIT, POST_TERM_MATCHES_SQL, latest_posts, term_matches

HORIZON = 3


# -- sentiment -------------------------------------------------------------------

def sentiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment of every original post; trained on labelled even ids only."""
    posts = latest_posts(spark, data_dir)
    labels = post_labels(spark, data_dir).select("id", "sentiment")
    train = posts.select("id", "full_text").join(labels, "id").where(F.col("id") % 2 == 0)
    model = train_sentiment(train)
    originals = P.drop_reposts(posts).select("id", "created_at", "full_text")
    return predict_sentiment(model, originals, ["id", "created_at", "full_text"])


def post_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment (positivo, negativo or neutro) of every original post."""
    return sentiment_predictions(spark, data_dir).select("id", "sentiment")


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct product-line label with its search term."""
    lines = sale_records(spark, data_dir).where(F.col("linha").isNotNull()).select("linha").distinct()
    return lines.select("linha", search_term("linha").alias("term"))


def sentiment_by_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product line and month: original posts naming it and the share predicted negative.

    A post names a line when one of its tokens equals the line's term (label
    with spaces removed, lower-cased); months are UTC months of creation.
    """
    scored = sentiment_predictions(spark, data_dir)
    tokens = scored.select("id", "created_at", "sentiment",
                           F.explode(F.array_distinct(word_tokens("full_text"))).alias("term"))
    named = join_small(tokens, line_terms(spark, data_dir), "term", "inner")
    day = utc_day("created_at")
    out = named.groupBy("linha", year_of(day).alias("ano"), month_of(day).alias("mes")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("sentiment") == "negativo", 1)).alias("negative_posts"))
    return out.withColumn("negative_share", (F.col("negative_posts") / F.col("posts")).cast("double"))


# -- forecast ----------------------------------------------------------------------

def forecast_line_counts(counts: DataFrame, last_idx: int, horizon: int = HORIZON) -> DataFrame:
    """Forecast monthly counts per line: linear trend times a month-of-year index.

    ``counts(linha, ano, mes, total_vendas, idx)`` with idx = ano*12+mes-1.
    Months without sales since a line's first one count as 0.
    The trend is a least-squares line over the line's months (its mean when
    it has a single month); the seasonal index is the line's average for that
    calendar month over its overall average (1 when unseen). Forecasts are
    never negative. Each line's history is a handful of rows, aggregated in
    place, so the work scales with the number of lines.
    """
    months = (counts.groupBy("linha").agg(F.min("idx").alias("first"))
              .select("linha", F.explode(F.sequence(F.col("first").cast("bigint"), F.lit(last_idx).cast("bigint"))).alias("idx")))
    sold = counts.select(F.col("linha").alias("s_linha"), F.col("idx").alias("s_idx"), "total_vendas")
    counts = (months.join(sold, F.col("linha").eqNullSafe(F.col("s_linha")) & (F.col("idx") == F.col("s_idx")), "left")
              .select("linha", "idx", (F.pmod("idx", F.lit(12)) + 1).cast("bigint").alias("mes"),
                      F.coalesce("total_vendas", F.lit(0)).alias("total_vendas")))
    fit = counts.groupBy("linha").agg(
        F.regr_slope("total_vendas", "idx").alias("slope"),
        F.regr_intercept("total_vendas", "idx").alias("intercept"),
        F.avg("total_vendas").alias("mean"))
    season = counts.groupBy("linha", "mes").agg(F.avg("total_vendas").alias("month_mean"))
    future = fit.select("linha", "slope", "intercept", "mean",
                        F.explode(F.sequence(F.lit(last_idx + 1), F.lit(last_idx + horizon))).alias("idx"))
    future = future.select("*", (F.floor(F.col("idx") / 12)).cast("bigint").alias("ano"),
                           (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("bigint").alias("mes"))
    s = season.withColumnRenamed("linha", "s_linha").withColumnRenamed("mes", "s_mes")
    joined = future.join(s, future["linha"].eqNullSafe(s["s_linha"]) & (future["mes"] == s["s_mes"]), "left")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("idx"), F.col("mean"))
    index = F.when(F.col("mean") > 0, F.coalesce(F.col("month_mean") / F.col("mean"), F.lit(1.0))) \
             .otherwise(F.lit(1.0))
    return joined.select("linha", "ano", "mes",
                         F.greatest(F.lit(0.0), trend * index).cast("double").alias("forecast_vendas"))


def line_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' sales count per product line, from the monthly history."""
    sales = sale_records(spark, data_dir)
    counts = dated_line_counts(sales).withColumn("idx", month_index("ano", "mes"))
    last = sales.agg(F.max("data_venda")).first()[0]
    if last is None:
        return counts.select("linha", "ano", "mes", F.lit(None).cast("double").alias("forecast_vendas")).limit(0)
    return forecast_line_counts(counts, last.year * 12 + last.month - 1)


# -- relevance-ordered search ---------------------------------------------------------

def relevance(posts: DataFrame, newest: F.Column) -> F.Column:
    """Engagement blended with recency: ln(1 + likes + 2 reposts) minus age in weeks.

    Age is measured from ``newest``, the newest matching post, so the score
    does not depend on when the query runs. A negative count is taken as 0.
    """
    likes, reposts = (F.greatest(F.col(c), F.lit(0)) for c in ("favorite_count", "retweet_count"))
    engagement = F.log1p(likes + 2 * reposts)
    age_weeks = (F.unix_micros(newest) - F.unix_micros("created_at")) / F.lit(7 * 86_400_000_000)
    return engagement - age_weeks


def posts_relevance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 matching Portuguese posts ranked by a mix of engagement and recency."""
    return most_relevant(term_matches(spark, data_dir), LIMIT)


def most_relevant(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` most relevant posts; equal ones by the later time, then the larger id."""
    newest = found.agg(F.max("created_at")).first()[0]
    newest = F.current_timestamp() if newest is None else F.lit(newest)
    scored = found.select("id", "created_at", "is_repost",
                          "favorite_count", "retweet_count", relevance(found, newest).alias("relevance"))
    return scored.orderBy(F.col("relevance").desc(), F.col("created_at").desc(), F.col("id").desc()).limit(n)


# -- upsert of post deliveries ------------------------------------------------------------

POST_TABLE_COLUMNS = ["id", "full_text", "created_at", "favorite_count", "retweet_count", "fetched_at",
                      "is_repost"]


PARTITION = "created_day"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def upsert_latest(spark: SparkSession, root: str, batch: DataFrame, key: str = "id",
                  version: str = "fetched_at", created: str = "created_at") -> None:
    """Merge a batch into a post table keyed by ``key``, keeping the latest ``version``.

    The table is partitioned by the UTC day of ``created`` (fixed for a
    post), and a day's deliveries concern recently created posts, so a merge
    reads and rewrites only the days its batch touches, each as few files. The merged days
    are staged first and then swapped in by dynamic partition overwrite; a
    merge that fails part-way can simply be repeated. An incoming row wins
    only with a later version, so merging twice or in another order gives the
    same table.
    """
    batch = batch.withColumn(PARTITION, utc_day(created))
    merged = batch
    if _exists(spark, root):
        # One value per calendar day that the batch touches.
        days = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        touched = F.col(PARTITION).isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col(PARTITION).isNull()
        held = spark.read.schema(batch.schema).parquet(root).where(touched)
        merged = held.unionByName(batch)
    winners = keep_first(merged, [key], [F.col(version).desc()])
    staging = f"{root}__staging_{uuid.uuid4().hex[:12]}"
    winners.hint("rebalance", F.col(PARTITION)).write.partitionBy(PARTITION).parquet(staging)
    (spark.read.schema(winners.schema).parquet(staging).write.mode("overwrite").partitionBy(PARTITION)
     .option("partitionOverwriteMode", "dynamic").parquet(root))
    remove_own_folder(spark, staging)


def read_post_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop(PARTITION)


def posts_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive day by day of fetch time into a post table keyed by id.

    The archive is read once, into a folder of this run that is laid out by
    fetch day, so that each merge reads its own batch only.
    """
    folder = work_dir(spark, "posts_upsert")
    root, stage = f"{folder}/posts", f"{folder}/deliveries"
    deliveries = post_archive(spark, data_dir).select(
        *POST_TABLE_COLUMNS[:-1], P.is_repost().alias("is_repost"), utc_day("fetched_at").alias("fetched_day"))
    deliveries.hint("rebalance", F.col("fetched_day")).write.partitionBy("fetched_day").parquet(stage)
    staged = spark.read.schema(deliveries.schema).parquet(stage)
    for row in staged.select("fetched_day").distinct().orderBy("fetched_day").collect():
        upsert_latest(spark, root, staged.where(F.col("fetched_day") == F.lit(row["fetched_day"])).drop("fetched_day"))
    remove_own_folder(spark, stage)
    return read_post_table(spark, root).select(*POST_TABLE_COLUMNS)


# -- equivalent SQL (DuckDB dialect) ---------------------------------------------------

POSTS_UPSERT_LATEST_SQL = """
SELECT id, full_text, created_at, favorite_count, retweet_count, fetched_at,
       retweeted_status IS NOT NULL AS is_repost
FROM post_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""


def _relevance_sql() -> str:
    return f"""
WITH m AS (SELECT p.* FROM ({POST_TERM_MATCHES_SQL}) t JOIN {LATEST_POSTS_SQL} p USING (id)),
     top AS (SELECT max(created_at) AS newest FROM m)
SELECT id, created_at, retweeted_status IS NOT NULL AS is_repost, favorite_count, retweet_count,
       ln(1 + greatest(favorite_count, 0) + 2 * greatest(retweet_count, 0))
         - (epoch_us(top.newest) - epoch_us(created_at)) / (7 * 86400000000.0) AS relevance
FROM m, top ORDER BY relevance DESC, created_at DESC, id DESC LIMIT 50
"""


POSTS_RELEVANCE_SEARCH_SQL = _relevance_sql()
