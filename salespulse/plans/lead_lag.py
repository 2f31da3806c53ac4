"""Whether posts about a product line run ahead of its sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import search_term
from ..sources.tables import sale_records
from .social import POST_MENTIONS_BY_DAY_SQL, post_mentions_by_day

FIRST_DAY, LAST_DAY, MAX_LAG = dt.date(2019, 11, 1), dt.date(2019, 12, 31), 14


def daily_series(counts: DataFrame, value: str, first: dt.date, last: dt.date) -> DataFrame:
    """(term, day, value) counts as one array for each term, with 0 on days without a count."""
    held = counts.where(F.col("day").between(F.lit(first), F.lit(last)))
    by_day = F.map_from_entries(F.collect_list(F.struct("day", value)))  # one entry a day at most
    days = F.sequence(F.lit(first), F.lit(last))
    return held.groupBy("term").agg(by_day.alias("found")).select(
        "term", F.transform(days, lambda d: F.coalesce(F.col("found")[d], F.lit(0))).alias(value))


def lagged_correlation(leading: DataFrame, following: DataFrame, terms: DataFrame, first: dt.date, last: dt.date,
                       max_lag: int) -> DataFrame:
    """Pearson correlation of two daily counts per term, the second one 0 to ``max_lag`` days later.

    Sums are exact decimals, so a series that is the same every day is recognised as such; its correlation is NULL.
    """
    n_days = (last - first).days + 1
    none = F.array_repeat(F.lit(0).cast("bigint"), n_days)
    both = (terms.join(daily_series(leading, "x", first, last), "term", "left")
            .join(daily_series(following, "y", first, last), "term", "left")
            .select("term", F.coalesce("x", none).alias("x"), F.coalesce("y", none).alias("y"))
            .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))))
    pairs = both.select("term", "lag", F.explode(F.arrays_zip(
        F.slice("x", F.lit(1), n_days - F.col("lag")).alias("x"), F.slice("y", F.col("lag") + 1, n_days).alias("y"))).alias("p"))
    x, y = (F.col(f"p.{c}").cast("decimal(18,0)") for c in "xy")
    sums = pairs.groupBy("term", "lag").agg(
        F.count(F.lit(1)).alias("day_pairs"),
        *[F.sum(v).cast("decimal(38,0)").alias(k) for k, v in {"sx": x, "sy": y, "sxx": x * x, "syy": y * y, "sxy": x * y}.items()])

    def spread(a: str, b: str, ab: str) -> Column:
        return (F.col("day_pairs").cast("decimal(6,0)") * F.col(ab) - F.col(a) * F.col(b)).cast("double")

    vx, vy = spread("sx", "sx", "sxx"), spread("sy", "sy", "syy")
    r = F.when((vx > 0) & (vy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread("sx", "sy", "sxy") / F.sqrt(vx) / F.sqrt(vy))))
    return sums.select("term", "lag", "day_pairs", r.alias("correlation"))


MENTIONS_BEFORE_SALES_SQL = f"""
WITH terms AS (SELECT DISTINCT lower(replace(linha, ' ', '')) AS term FROM sale_records WHERE linha IS NOT NULL),
     days AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day),
     sold AS (SELECT lower(replace(linha, ' ', '')) AS term, data_venda AS day, count(qtd_venda) AS n
              FROM sale_records WHERE linha IS NOT NULL GROUP BY 1, 2),
     named AS ({POST_MENTIONS_BY_DAY_SQL}),
     series AS (SELECT t.term, d.day, coalesce(named.posts, 0) AS x, coalesce(sold.n, 0) AS y
                FROM terms t CROSS JOIN days d LEFT JOIN named USING (term, day) LEFT JOIN sold USING (term, day)),
     lags AS (SELECT unnest(range(0, {MAX_LAG + 1})) AS lag)
SELECT a.term, CAST(lag AS INTEGER) AS lag, count(*) AS day_pairs,
       CASE WHEN min(a.x) < max(a.x) AND min(b.y) < max(b.y) THEN corr(a.x, b.y) END AS correlation
FROM series a CROSS JOIN lags JOIN series b ON b.term = a.term AND b.day = a.day + CAST(lag AS INTEGER)
GROUP BY 1, 2
"""


def mentions_before_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each line's daily mentions with its sales of 0 to 14 days later, for the last two months of 2019."""
    lines = sale_records(spark, data_dir).where(F.col("linha").isNotNull()).select(
        search_term("linha").alias("term"), F.col("data_venda").alias("day"), "qtd_venda")
    sold = lines.where(F.col("day").between(F.lit(FIRST_DAY), F.lit(LAST_DAY))).groupBy("term", "day").agg(F.count("qtd_venda").alias("y"))
    named = post_mentions_by_day(spark, data_dir).select("term", "day", F.col("posts").alias("x"))
    return lagged_correlation(named, sold, lines.select("term").distinct(), FIRST_DAY, LAST_DAY, MAX_LAG)
