"""Queries over the social-post archive: cleaning, search, export and activity.

Most queries see one row per post id, the copy fetched last. Each
deterministic query has equivalent SQL (DuckDB dialect, over a view named
``post_archive`` and, where needed, ``sale_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, utc_day, year_of
from ..functions.text import clean_text, hashtags, html_anchor_text, search_term, text_length, word_tokens
from ..operators import posts as P
from ..operators.dedup import latest_copy
from ..schemas import FLAT_POST, POST_EXPORT
from ..session import join_small
from ..sinks.tables import (export_csv, read_export_csv, table_size, write_overwrite,
                            write_with_schema)
from ..sources.files import scan_posts
from ..sources.tables import post_archive, sale_records
from .sales_reports import BRAND, PERIOD, SEARCH_TERMS_FOR_MONTH_SQL, search_terms, top_lines_in
from .workspace import fresh_namespace

LANG = "pt"
LIMIT = 50
POST_TABLE = "tweets_extract"

# Unicode white space plus U+001C..U+001F, in RE2 syntax, for the equivalent SQL.
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}\x{1c}-\x{1f}]"
_NON_WS = r"[^\t\n\x0b\f\r\x{85}\p{Z}\x{1c}-\x{1f}]"
LATEST_POSTS_SQL = """(SELECT * FROM post_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"""
CLEAN_TEXT_SQL = ("replace(regexp_replace(regexp_replace(regexp_replace(full_text, 'RT+', '', 'g'), "
                  "'@" + _NON_WS + "+', '', 'g'), 'http" + _NON_WS + "+', '', 'g'), chr(10), ' ')")
UTC_DAY_SQL = "CAST(timezone('UTC', created_at) AS DATE)"
TOKENS_SQL = r"list_transform(regexp_extract_all(full_text, '[\p{L}\p{M}\p{Nd}_]+'), lambda t: lower(t))"


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_copy(post_archive(spark, data_dir))


def top_line_for(spark: SparkSession, data_dir: str, year: int, month: int) -> Row | None:
    """The month's top line with its search term (one row read on the driver); None without sales."""
    return search_terms(top_lines_in(sale_records(spark, data_dir), year, month), BRAND).first()


def line_term_for(spark: SparkSession, data_dir: str, year: int, month: int) -> str | None:
    """The search term of a month's top line, or None."""
    row = top_line_for(spark, data_dir, year, month)
    return None if row is None else row["line_term"]


# -- cleaning and flattening ----------------------------------------------------

POST_TEXT_CLEANING_SQL = f"""
SELECT id, {CLEAN_TEXT_SQL} AS TweetText, CAST(length({CLEAN_TEXT_SQL}) AS INTEGER) AS len
FROM {LATEST_POSTS_SQL}
"""


def post_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's text cleaned the export's way, with its length in code points."""
    text = clean_text("full_text")
    return latest_posts(spark, data_dir).select("id", text.alias("TweetText"), text_length(text).alias("len"))


ORIGINAL_POSTS_FLAT_SQL = f"""
SELECT CAST(length({CLEAN_TEXT_SQL}) AS INTEGER) AS len, id AS ID, "user".screen_name AS "User",
       "user".name AS UserName, "user".location AS UserLocation, {CLEAN_TEXT_SQL} AS TweetText,
       "user".lang AS Language, created_at AS Date, source AS Source, favorite_count AS Likes,
       retweet_count AS Retweets, coordinates AS Coordinates, place AS Place
FROM {LATEST_POSTS_SQL} WHERE retweeted_status IS NULL
"""


def original_posts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original posts flattened to the thirteen export fields."""
    return P.flatten_posts(P.drop_reposts(latest_posts(spark, data_dir)))


def flat_posts_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Original posts of an archive of JSON lines, flattened to the thirteen export fields."""
    return P.flatten_posts(P.drop_reposts(latest_copy(scan_posts(spark, path))))


def load_posts_json(spark: SparkSession, path: str, table: str) -> None:
    """Replace a post archive table with search results kept as JSON lines; repeated deliveries give one row."""
    write_overwrite(scan_posts(spark, path).dropDuplicates(["id", "fetched_at"]), table)


def flat_posts_typed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened original posts written straight to a table with a declared schema."""
    db, _ = fresh_namespace(spark, "flat_posts")
    table = f"{db}.flat_posts"
    write_with_schema(original_posts_flat(spark, data_dir), table, FLAT_POST)
    return spark.table(table)


CLEANED_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(20 * floor(length({CLEAN_TEXT_SQL}) / 20) AS INTEGER) AS bucket, count(*) AS posts
FROM {LATEST_POSTS_SQL} WHERE retweeted_status IS NULL GROUP BY 1
"""


def cleaned_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original posts per 20-code-point bucket of cleaned length."""
    sizes = post_archive(spark, data_dir).select("id", "fetched_at", "retweeted_status",
                                                 text_length(clean_text("full_text")).alias("len"))
    bucket = (F.floor(F.col("len") / 20) * 20).cast("int")
    return P.drop_reposts(latest_copy(sizes)).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("posts"))


# -- search and export ----------------------------------------------------------

_TERM_SQL = ("(SELECT lower(line_term) FROM (" + "{search}" + "))")


def _term_matches_sql() -> str:
    term = _TERM_SQL.format(search=SEARCH_TERMS_FOR_MONTH_SQL)
    return f"""
SELECT id, created_at, retweeted_status IS NOT NULL AS is_repost,
       list_contains(tokens, 'orvalha') AS matched_brand,
       coalesce(list_contains(tokens, {term}), false) AS matched_line
FROM (SELECT *, {TOKENS_SQL} AS tokens FROM {LATEST_POSTS_SQL} WHERE lang = 'pt')
WHERE list_contains(tokens, 'orvalha') OR coalesce(list_contains(tokens, {term}), false)
"""


POST_TERM_MATCHES_SQL = _term_matches_sql()


def find_matches(archive: DataFrame, brand: str, line_term: str | None, lang: str) -> DataFrame:
    """Posts of an archive in one language that name the brand or the line, each once, without texts.

    Copies are flagged where they are read, so no text is shuffled to find the latest ones.
    """
    flagged = P.match_terms(archive, brand, line_term).select(
        "id", "created_at", "fetched_at", "lang", "favorite_count", "retweet_count",
        P.is_repost().alias("is_repost"), "matched_brand", "matched_line")
    return P.filter_language(latest_copy(flagged), lang).where("matched_brand or matched_line")


def term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in the language that name the brand or the period's top line."""
    return find_matches(post_archive(spark, data_dir), BRAND, line_term_for(spark, data_dir, *PERIOD), LANG)


def post_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Portuguese posts naming the company or December 2019's top line, uncapped."""
    return term_matches(spark, data_dir).select("id", "created_at", "is_repost", "matched_brand", "matched_line")


NEWEST_MATCHING_POSTS_SQL = f"""
SELECT id, created_at, is_repost FROM ({POST_TERM_MATCHES_SQL})
ORDER BY created_at DESC, id DESC LIMIT 50
"""


def newest_matching_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest matches, reposts counted toward the cap."""
    return P.newest(post_term_matches(spark, data_dir), LIMIT).select("id", "created_at", "is_repost")


def job_social_extract(archive: DataFrame, brand: str, line_term: str | None, lang: str, n: int, path: str) -> None:
    """Search, cap, drop reposts, clean and export author and text as comma CSV.

    The cap applies before reposts are dropped, so fewer than ``n`` rows is
    normal. Only the copies of the posts within the cap are gathered with their texts. The export is one
    file (at most ``n`` rows); an empty result still writes the header. Pass no posts for a period without sales.
    """
    found = F.broadcast(P.newest(find_matches(archive, brand, line_term, lang), n).select("id"))
    posts = latest_copy(archive.join(found, "id", "left_semi"))
    export_csv(P.export_rows(P.drop_reposts(posts)).coalesce(1), path)


SOCIAL_POSTS_EXTRACT_SQL = f"""
SELECT p."user".name AS UserName, {CLEAN_TEXT_SQL.replace('full_text', 'p.full_text')} AS TweetText
FROM ({NEWEST_MATCHING_POSTS_SQL}) m JOIN {LATEST_POSTS_SQL} p USING (id) WHERE NOT m.is_repost
"""


def social_posts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export December 2019's post search result and return the exported rows."""
    _, root = fresh_namespace(spark, "social_extract")
    path, top = f"{root}/export/tweets_csv", top_line_for(spark, data_dir, *PERIOD)
    archive = post_archive(spark, data_dir).where(F.lit(top is not None))
    job_social_extract(archive, BRAND, top and top["line_term"], LANG, LIMIT, path)
    return read_export_csv(spark, path, POST_EXPORT)


def job_social_load(spark: SparkSession, path: str, table: str) -> tuple[int, int]:
    """Load an export into ``table`` under the declared two-column schema; audit after."""
    write_overwrite(read_export_csv(spark, path, POST_EXPORT), table)
    return table_size(spark, table)


SOCIAL_POSTS_LOAD_SQL = f"""
SELECT "user".name AS UserName, {CLEAN_TEXT_SQL} AS TweetText
FROM {LATEST_POSTS_SQL} WHERE retweeted_status IS NULL
"""


def social_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every original post's author and text, load it back, return the table."""
    db, root = fresh_namespace(spark, "social_load")
    path = f"{root}/export/tweets_csv"
    export_csv(P.export_rows(P.drop_reposts(latest_posts(spark, data_dir))), path)
    job_social_load(spark, path, f"{db}.{POST_TABLE}")
    return spark.table(f"{db}.{POST_TABLE}")


# -- activity -------------------------------------------------------------------

def _terms_sql() -> str:
    return "(SELECT 'orvalha' AS term UNION SELECT DISTINCT lower(replace(linha, ' ', '')) FROM sale_records WHERE linha IS NOT NULL)"


POST_MENTIONS_BY_DAY_SQL = f"""
SELECT day, term, count(*) AS posts FROM (
  SELECT DISTINCT p.id, p.day, t.term
  FROM (SELECT id, {UTC_DAY_SQL} AS day, unnest({TOKENS_SQL}) AS tok FROM {LATEST_POSTS_SQL}) p
  JOIN {_terms_sql()} t ON p.tok = t.term)
GROUP BY 1, 2
"""


def search_terms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand term and every product line's term (spaces removed, lower-cased)."""
    lines = sale_records(spark, data_dir).where(F.col("linha").isNotNull())
    terms = lines.select(search_term("linha").alias("term"))
    return terms.union(spark.range(1).select(F.lit(BRAND.lower()).alias("term"))).distinct()


def post_mentions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day naming the company or each product line."""
    found = P.latest_terms(post_archive(spark, data_dir), word_tokens("full_text"), search_terms_table(spark, data_dir))
    return found.groupBy(utc_day("created_at").alias("day"), "term").agg(F.count(F.lit(1)).alias("posts"))


HASHTAG_COUNTS_BY_DAY_SQL = rf"""
SELECT day, hashtag, count(*) AS posts FROM (
  SELECT DISTINCT id, {UTC_DAY_SQL} AS day,
         unnest(list_transform(regexp_extract_all(full_text, '#([\p{{L}}\p{{M}}\p{{Nd}}_]+)', 1), lambda t: lower(t))) AS hashtag
  FROM {LATEST_POSTS_SQL})
GROUP BY 1, 2
"""


def hashtag_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day using each hashtag (lower-cased, accents kept)."""
    tags = P.latest_terms(post_archive(spark, data_dir), hashtags("full_text"))
    return (tags.groupBy(utc_day("created_at").alias("day"), F.col("term").alias("hashtag"))
            .agg(F.count(F.lit(1)).alias("posts")))


TOP_POSTING_USERS_SQL = f"""
SELECT "user".id AS user_id, count(*) FILTER (WHERE retweeted_status IS NULL) AS originals,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS reposts,
       CAST(coalesce(sum(favorite_count) FILTER (WHERE retweeted_status IS NULL), 0) AS BIGINT) AS likes
FROM {LATEST_POSTS_SQL} GROUP BY 1 ORDER BY originals DESC, user_id ASC LIMIT 100
"""


def top_posting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 authors with the most original posts, with reposts and likes."""
    posts = latest_posts(spark, data_dir)
    original = ~P.is_repost()
    per_user = posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.when(original, 1)).alias("originals"),
        F.count(F.when(~original, 1)).alias("reposts"),
        F.coalesce(F.sum(F.when(original, F.col("favorite_count"))), F.lit(0)).cast("bigint").alias("likes"))
    return per_user.orderBy(F.col("originals").desc(), F.col("user_id").asc()).limit(100)


REPOST_SHARE_BY_DAY_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, count(*) AS posts, count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS reposts,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) / count(*) AS share
FROM {LATEST_POSTS_SQL} GROUP BY 1
"""


def repost_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day and the share that are reposts."""
    posts = latest_posts(spark, data_dir)
    out = posts.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(P.is_repost(), 1)).alias("reposts"))
    return out.withColumn("share", (F.col("reposts") / F.col("posts")).cast("double"))


MOST_REPOSTED_ORIGINALS_SQL = f"""
SELECT retweeted_status.id AS id, count(DISTINCT id) AS reposts, min(created_at) AS first_repost_at
FROM {LATEST_POSTS_SQL} WHERE retweeted_status IS NOT NULL
  AND retweeted_status.id IN (SELECT id FROM post_archive)
GROUP BY 1
"""


def most_reposted_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts that others repost: direct reposts and when the first came."""
    posts = latest_posts(spark, data_dir)
    targets = (posts.where(P.is_repost())
               .groupBy(F.col("retweeted_status.id").alias("id"))
               .agg(F.count(F.lit(1)).alias("reposts"), F.min("created_at").alias("first_repost_at")))
    archived = post_archive(spark, data_dir).select("id")
    return targets.join(archived, "id", "left_semi")


POSTS_BY_COUNTRY_SQL = f"""
SELECT place.country_code AS country_code, lang, count(*) AS posts FROM {LATEST_POSTS_SQL} GROUP BY 1, 2
"""


def posts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per tagged-place country and post language."""
    return (latest_posts(spark, data_dir)
            .groupBy(F.col("place.country_code").alias("country_code"), "lang")
            .agg(F.count(F.lit(1)).alias("posts")))


POST_LANG_VS_PROFILE_LANG_SQL = f"""
SELECT lang, "user".lang AS profile_lang, count(*) AS posts FROM {LATEST_POSTS_SQL} GROUP BY 1, 2
"""


def post_lang_vs_profile_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-count of post language against the author's profile language."""
    return (latest_posts(spark, data_dir)
            .groupBy("lang", F.col("user.lang").alias("profile_lang"))
            .agg(F.count(F.lit(1)).alias("posts")))


POSTS_BY_CLIENT_SQL = f"""
SELECT CASE WHEN regexp_matches(source, '^[^>]*>[^<]*<') THEN regexp_extract(source, '^[^>]*>([^<]*)<', 1) END AS client,
       count(*) AS posts, count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS reposts
FROM {LATEST_POSTS_SQL} GROUP BY 1
"""


def posts_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and reposts per posting client (the anchor text of ``source``)."""
    return (latest_posts(spark, data_dir)
            .groupBy(html_anchor_text("source").alias("client"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(P.is_repost(), 1)).alias("reposts")))


# -- sketches ---------------------------------------------------------------------

def approx_distinct_authors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per UTC day (1% relative error).

    Repeated deliveries do not change a distinct count, so no dedup is needed.
    """
    posts = post_archive(spark, data_dir)
    return posts.groupBy(utc_day("created_at").alias("day")).agg(
        F.approx_count_distinct("user.id", rsd=0.01).cast("double").alias("authors_estimate"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of raw text length per language (rank error 1e-4)."""
    posts = latest_copy(post_archive(spark, data_dir).select("id", "fetched_at", "lang", F.length("full_text").alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10_000)
    out = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return out.select("lang", "posts", *[F.col("q")[i].cast("int").alias(c)
                                          for i, c in enumerate(["p50", "p90", "p99"])])


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty hashtags used by the most posts.

    Counts are exact (a partial-aggregated group-by), which is within any
    estimate's error bound; the top 20 come from a distributed top-k.
    """
    tags = P.latest_terms(post_archive(spark, data_dir), hashtags("full_text"))
    counts = tags.groupBy(F.col("term").alias("hashtag")).agg(F.count(F.lit(1)).alias("posts_estimate"))
    return counts.orderBy(F.col("posts_estimate").desc(), F.col("hashtag").asc()).limit(20)


# -- sales next to mentions ---------------------------------------------------------

SALES_VS_MENTIONS_BY_MONTH_SQL = f"""
WITH p AS {LATEST_POSTS_SQL},
     months AS (SELECT DISTINCT year(timezone('UTC', created_at)) AS ano, month(timezone('UTC', created_at)) AS mes FROM p),
     lines AS (SELECT DISTINCT linha, lower(replace(linha, ' ', '')) AS term FROM sale_records WHERE linha IS NOT NULL),
     sold AS (SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS n
              FROM sale_records WHERE linha IS NOT NULL GROUP BY 1, 2, 3),
     toks AS (SELECT DISTINCT id, year(timezone('UTC', created_at)) AS ano, month(timezone('UTC', created_at)) AS mes,
                     unnest({TOKENS_SQL}) AS term FROM p),
     named AS (SELECT l.linha, t.ano, t.mes, count(DISTINCT t.id) AS n FROM toks t JOIN lines l USING (term) GROUP BY 1, 2, 3)
SELECT l.linha, m.ano, m.mes, coalesce(s.n, 0) AS total_vendas, coalesce(x.n, 0) AS mention_posts
FROM (SELECT DISTINCT linha FROM lines) l CROSS JOIN months m
LEFT JOIN sold s ON s.linha = l.linha AND s.ano = m.ano AND s.mes = m.mes
LEFT JOIN named x ON x.linha = l.linha AND x.ano = m.ano AND x.mes = m.mes
"""


def sales_vs_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's monthly sales next to the posts naming it, for months with posts.

    The post months are a handful of calendar months, read as a small list
    and laid out per line, so no line-by-month cross join is planned.
    """
    archive, day = post_archive(spark, data_dir), utc_day("created_at")
    posts = latest_copy(archive.select("id", "fetched_at", "created_at"))
    months = [(r["ano"], r["mes"]) for r in posts.select(year_of(day).alias("ano"), month_of(day).alias("mes"))
              .distinct().collect()]
    sales = sale_records(spark, data_dir).where(F.col("linha").isNotNull())
    terms = sales.select("linha").distinct().select("linha", search_term("linha").alias("term"))
    month_array = F.array(*[F.struct(F.lit(a).cast("bigint").alias("ano"), F.lit(m).cast("bigint").alias("mes"))
                            for a, m in months]) if months else F.array().cast("array<struct<ano:bigint,mes:bigint>>")
    grid = terms.select("linha", F.explode(month_array).alias("m")).select("linha", "m.ano", "m.mes")
    sold = (sales.select("linha", year_of("data_venda").alias("ano"), month_of("data_venda").alias("mes"), "qtd_venda")
            .groupBy("linha", "ano", "mes").agg(F.count("qtd_venda").alias("total_vendas")))
    toks = P.latest_terms(archive, word_tokens("full_text"), terms.select("term").distinct()).select(
        "id", year_of(day).alias("ano"), month_of(day).alias("mes"), "term")
    named = (join_small(toks, terms, "term", "inner")
             .groupBy("linha", "ano", "mes").agg(F.count(F.lit(1)).alias("mention_posts")))
    out = grid.join(sold, ["linha", "ano", "mes"], "left").join(named, ["linha", "ano", "mes"], "left")
    return out.select("linha", "ano", "mes", F.coalesce("total_vendas", F.lit(0)).alias("total_vendas"),
                      F.coalesce("mention_posts", F.lit(0)).cast("bigint").alias("mention_posts"))
