"""Reports over the sales staging table (``sale_records``).

Every total is a count of rows with a non-null quantity; labels are grouped
exactly as stored. Each report has a equivalent SQL text (DuckDB dialect, over a
view named ``sale_records``) that states the same result for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.text import build_search_query, strip_spaces
from ..operators import summaries as S
from ..operators.dedup import SALE_KEY, dedup_by_sale_key, distinct_rows
from ..operators.ranking import pick_greatest, rank_within, top_with_ties
from ..schemas import SALE_COLUMNS
from ..sources.tables import sale_records

BRAND = "Orvalha"
PERIOD = (2019, 12)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_records(spark, data_dir)


def month_index(ano, mes):
    return F.col(ano) * 12 + F.col(mes) - 1


# -- the four summary tables ------------------------------------------------

SALES_COUNT_BY_MONTH_SQL = """
SELECT year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
FROM sale_records GROUP BY 1, 2
"""


def sales_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_month(_sales(spark, data_dir))


SALES_COUNT_BY_BRAND_LINE_SQL = """
SELECT marca, linha, count(qtd_venda) AS total_vendas FROM sale_records GROUP BY 1, 2
"""


def sales_count_by_brand_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_brand_line(_sales(spark, data_dir))


SALES_COUNT_BY_BRAND_MONTH_SQL = """
SELECT marca, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
FROM sale_records GROUP BY 1, 2, 3
"""


def sales_count_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_brand_month(_sales(spark, data_dir))


SALES_COUNT_BY_LINE_MONTH_SQL = """
SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
FROM sale_records GROUP BY 1, 2, 3
"""


def sales_count_by_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_by_line_month(_sales(spark, data_dir))


# -- deduplication ----------------------------------------------------------

SALES_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM sale_records"


def sales_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(_sales(spark, data_dir).select(*SALE_COLUMNS))


SALES_DEDUP_BY_SALE_KEY_SQL = """
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda FROM (
  SELECT *, row_number() OVER (PARTITION BY id_marca, id_linha, data_venda, qtd_venda
                               ORDER BY marca ASC NULLS LAST, linha ASC NULLS LAST) AS rn
  FROM sale_records) WHERE rn = 1
"""


def sales_dedup_by_sale_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_sale_key(_sales(spark, data_dir))


DUPLICATE_SALE_ROWS_SQL = """
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda, count(*) AS copies
FROM sale_records GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale records stored more than once, with the number of copies."""
    return (_sales(spark, data_dir).groupBy(*SALE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


# -- top lines and ranks ----------------------------------------------------

def dated_line_counts(sales: DataFrame) -> DataFrame:
    return S.sales_by_line_month(sales.where(F.col("data_venda").isNotNull()))


LINE_RANK_BY_MONTH_SQL = """
SELECT linha, ano, mes, total_vendas,
       CAST(rank() OVER (PARTITION BY ano, mes ORDER BY total_vendas DESC) AS INTEGER) AS rank_id
FROM (SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
      FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)
"""


def line_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every product line within every month by number of sales."""
    ranked = rank_within(dated_line_counts(_sales(spark, data_dir)), ["ano", "mes"], "total_vendas")
    return ranked.withColumn("rank_id", F.col("rank_id").cast("int"))


TOP_LINE_EACH_MONTH_SQL = """
SELECT ano, mes, linha, total_vendas FROM (
  SELECT *, rank() OVER (PARTITION BY ano, mes ORDER BY total_vendas DESC) AS r
  FROM (SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
        FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)) WHERE r = 1
"""


def top_line_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling product line or lines of every month, ties kept."""
    top = top_with_ties(dated_line_counts(_sales(spark, data_dir)), ["ano", "mes"], "total_vendas")
    return top.select("ano", "mes", "linha", "total_vendas")


TOP_BRAND_EACH_MONTH_SQL = """
SELECT ano, mes, marca, total_vendas FROM (
  SELECT *, rank() OVER (PARTITION BY ano, mes ORDER BY total_vendas DESC) AS r
  FROM (SELECT marca, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
        FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)) WHERE r = 1
"""


def top_brand_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling brand label or labels of every month, ties kept."""
    counts = S.sales_by_brand_month(_sales(spark, data_dir).where(F.col("data_venda").isNotNull()))
    return top_with_ties(counts, ["ano", "mes"], "total_vendas").select("ano", "mes", "marca", "total_vendas")


def top_lines_in(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Product lines with the most sales in one month, every tie kept.

    The month filter is a date range, so it reaches the Parquet scan.
    """
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    in_month = sales.where((F.col("data_venda") >= start) & (F.col("data_venda") < F.add_months(start, 1)))
    counts = S.sales_by_line_month(in_month)
    return top_with_ties(counts, ["ano", "mes"], "total_vendas").select("linha", "total_vendas")


TOP_LINE_IN_MONTH_SQL = """
SELECT linha, total_vendas FROM (
  SELECT linha, total_vendas, rank() OVER (ORDER BY total_vendas DESC) AS r
  FROM (SELECT linha, count(qtd_venda) AS total_vendas FROM sale_records
        WHERE year(data_venda) = 2019 AND month(data_venda) = 12 GROUP BY 1)) WHERE r = 1
"""


def top_line_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line or lines with the most sales in December 2019."""
    return top_lines_in(_sales(spark, data_dir), *PERIOD)


def search_terms(top_lines: DataFrame, brand: str) -> DataFrame:
    """Reduce tied top lines to the greatest label and build the post search terms.

    ``line_term`` is the label with every space removed; ``search_query`` is
    the brand and the term in single quotes joined by `` OR ``.
    """
    one = pick_greatest(top_lines, "linha")
    term = strip_spaces("linha")
    return one.select(
        "linha", "total_vendas", term.alias("line_term"),
        F.when(term.isNotNull(), build_search_query(brand, term))
         .otherwise(F.format_string("'%s'", F.lit(brand))).alias("search_query"))


SEARCH_TERMS_FOR_MONTH_SQL = """
SELECT linha, total_vendas, replace(linha, ' ', '') AS line_term,
       '''Orvalha''' || coalesce(' OR ''' || replace(linha, ' ', '') || '''', '') AS search_query
FROM (""" + TOP_LINE_IN_MONTH_SQL + """) ORDER BY linha DESC NULLS LAST LIMIT 1
"""


def search_terms_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms for the company and December 2019's top line."""
    return search_terms(top_line_in_month(spark, data_dir), BRAND)


# -- shares, growth and running totals -------------------------------------

BRAND_SHARE_OF_MONTH_SQL = """
SELECT marca, ano, mes, total_vendas, month_total,
       CASE WHEN month_total = 0 THEN NULL ELSE total_vendas / month_total END AS share
FROM (SELECT *, CAST(sum(total_vendas) OVER (PARTITION BY ano, mes) AS BIGINT) AS month_total
      FROM (SELECT marca, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
            FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3))
"""


def brand_share_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand label's share of all sales in each month."""
    counts = S.sales_by_brand_month(_sales(spark, data_dir).where(F.col("data_venda").isNotNull()))
    month_total = F.sum("total_vendas").over(Window.partitionBy("ano", "mes")).cast("bigint")
    out = counts.withColumn("month_total", month_total)
    share = F.when(F.col("month_total") != 0, F.col("total_vendas") / F.col("month_total"))
    return out.withColumn("share", share.cast("double"))


LINE_SHARE_OF_MONTH_SQL = """
SELECT linha, ano, mes, total_vendas, month_total,
       CASE WHEN month_total = 0 THEN NULL ELSE total_vendas / month_total END AS share
FROM (SELECT *, CAST(sum(total_vendas) OVER (PARTITION BY ano, mes) AS BIGINT) AS month_total
      FROM (SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
            FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3))
"""


def line_share_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's share of all sales in each month (labels as stored)."""
    counts = dated_line_counts(_sales(spark, data_dir))
    month_total = F.sum("total_vendas").over(Window.partitionBy("ano", "mes")).cast("bigint")
    out = counts.withColumn("month_total", month_total)
    share = F.when(F.col("month_total") != 0, F.col("total_vendas") / F.col("month_total"))
    return out.withColumn("share", share.cast("double"))


LINE_MONTH_OVER_MONTH_SQL = """
WITH c AS (SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes,
                  year(data_venda) * 12 + month(data_venda) - 1 AS idx, count(qtd_venda) AS total_vendas
           FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3, 4),
     lo AS (SELECT min(idx) AS first_idx FROM c)
SELECT c.linha, c.ano, c.mes, c.total_vendas,
       CASE WHEN c.idx - 1 < lo.first_idx THEN NULL ELSE coalesce(p.total_vendas, 0) END AS prev_total,
       c.total_vendas - (CASE WHEN c.idx - 1 < lo.first_idx THEN NULL ELSE coalesce(p.total_vendas, 0) END) AS change
FROM c CROSS JOIN lo LEFT JOIN c AS p ON p.linha IS NOT DISTINCT FROM c.linha AND p.idx = c.idx - 1
"""


def _first_month_idx(sales: DataFrame) -> int | None:
    """Index (year * 12 + month - 1) of the earliest sale month: one scalar."""
    row = sales.agg(F.min("data_venda").alias("d")).first()
    return None if row["d"] is None else row["d"].year * 12 + row["d"].month - 1


def line_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of each line against the previous calendar month.

    The previous month comes from ``lag`` within each line's own months, so no
    self-join is needed; a gap of a month compares with 0.
    """
    sales = _sales(spark, data_dir)
    first_idx = _first_month_idx(sales.select("data_venda"))
    counts = dated_line_counts(sales).withColumn("idx", month_index("ano", "mes"))
    w = Window.partitionBy("linha").orderBy("idx")
    prev_idx, prev_n = F.lag("idx").over(w), F.lag("total_vendas").over(w)
    prev = (F.when(F.col("idx") - 1 < F.lit(first_idx), F.lit(None).cast("bigint"))
             .when(prev_idx == F.col("idx") - 1, prev_n)
             .otherwise(F.lit(0).cast("bigint")))
    out = counts.withColumn("prev_total", prev)
    return out.select("linha", "ano", "mes", "total_vendas", "prev_total",
                      (F.col("total_vendas") - F.col("prev_total")).alias("change"))


BRAND_YEAR_OVER_YEAR_SQL = """
WITH c AS (SELECT marca, year(data_venda) AS ano, count(qtd_venda) AS total_vendas
           FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2)
SELECT c.marca, c.ano, c.total_vendas, p.total_vendas AS prev_total,
       CASE WHEN p.total_vendas IS NULL OR p.total_vendas = 0 THEN NULL
            ELSE c.total_vendas / p.total_vendas - 1 END AS growth
FROM c LEFT JOIN c AS p ON p.marca IS NOT DISTINCT FROM c.marca AND p.ano = c.ano - 1
"""


def brand_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count per brand label and its growth over the previous year."""
    sales = _sales(spark, data_dir).where(F.col("data_venda").isNotNull())
    counts = S.count_sales(sales.withColumn("ano", year_of("data_venda")), ["marca", "ano"])
    w = Window.partitionBy("marca").orderBy("ano")
    prev = F.when(F.lag("ano").over(w) == F.col("ano") - 1, F.lag("total_vendas").over(w))
    out = counts.withColumn("prev_total", prev)
    growth = F.when(F.col("prev_total") != 0, F.col("total_vendas") / F.col("prev_total") - 1)
    return out.withColumn("growth", growth.cast("double"))


BRAND_CUMULATIVE_BY_MONTH_SQL = """
SELECT marca, ano, mes, total_vendas,
       CAST(sum(total_vendas) OVER (PARTITION BY marca, ano ORDER BY mes
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_total
FROM (SELECT marca, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas
      FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3)
"""


def brand_cumulative_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date running count per brand label, month by month."""
    counts = S.sales_by_brand_month(_sales(spark, data_dir).where(F.col("data_venda").isNotNull()))
    w = (Window.partitionBy("marca", "ano").orderBy("mes")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("ytd_total", F.sum("total_vendas").over(w).cast("bigint"))


UNITS_BY_LINE_MONTH_SQL = """
SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS total_vendas,
       CAST(sum(qtd_venda) AS BIGINT) AS units,
       CASE WHEN count(qtd_venda) = 0 THEN NULL ELSE sum(qtd_venda) / count(qtd_venda) END AS avg_units
FROM sale_records GROUP BY 1, 2, 3
"""


def units_by_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per line and month next to the number of sales."""
    sales = S.with_year_month(_sales(spark, data_dir))
    out = sales.groupBy("linha", "ano", "mes").agg(
        F.count("qtd_venda").alias("total_vendas"), F.sum("qtd_venda").cast("bigint").alias("units"))
    avg = F.when(F.col("total_vendas") != 0, F.col("units") / F.col("total_vendas"))
    return out.withColumn("avg_units", avg.cast("double"))


# -- activity, gaps and calendars ------------------------------------------

BRAND_LINE_ACTIVITY_SPAN_SQL = """
SELECT id_marca, id_linha, min(data_venda) AS first_sale, max(data_venda) AS last_sale,
       count(DISTINCT year(data_venda) * 12 + month(data_venda)) AS active_months,
       count(qtd_venda) AS total_vendas
FROM sale_records WHERE id_marca IS NOT NULL AND id_linha IS NOT NULL GROUP BY 1, 2
"""


def brand_line_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, active months and sales per brand id and line id."""
    sales = _sales(spark, data_dir).where(F.col("id_marca").isNotNull() & F.col("id_linha").isNotNull())
    month = year_of("data_venda") * 12 + month_of("data_venda")
    return sales.groupBy("id_marca", "id_linha").agg(
        F.min("data_venda").alias("first_sale"), F.max("data_venda").alias("last_sale"),
        F.count_distinct(month).alias("active_months"), F.count("qtd_venda").alias("total_vendas"))


LINE_MONTHS_WITHOUT_SALES_SQL = """
WITH b AS (SELECT min(data_venda) AS lo, max(data_venda) AS hi FROM sale_records),
     cal AS (SELECT year(m) AS ano, month(m) AS mes
             FROM b, range(date_trunc('month', lo), date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)),
     ids AS (SELECT DISTINCT id_linha FROM sale_records WHERE id_linha IS NOT NULL),
     sold AS (SELECT DISTINCT id_linha, year(data_venda) AS ano, month(data_venda) AS mes FROM sale_records
              WHERE id_linha IS NOT NULL AND data_venda IS NOT NULL AND qtd_venda IS NOT NULL)
SELECT ids.id_linha, CAST(cal.ano AS BIGINT) AS ano, CAST(cal.mes AS BIGINT) AS mes FROM ids, cal
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.id_linha = ids.id_linha AND s.ano = cal.ano AND s.mes = cal.mes)
"""


def line_months_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, between the table's first and last sale month, in which a line id sold nothing.

    Each line id carries the small set of months it sold in; the calendar is a
    ``sequence`` subtracted from that set per id, so no id-by-month cross join
    is ever built.
    """
    sales = _sales(spark, data_dir)
    bounds = sales.agg(F.min("data_venda").alias("lo"), F.max("data_venda").alias("hi")).first()
    ids = sales.where(F.col("id_linha").isNotNull())
    if bounds["lo"] is None:
        return ids.select("id_linha", F.lit(None).cast("bigint").alias("ano"),
                          F.lit(None).cast("bigint").alias("mes")).limit(0)
    lo = bounds["lo"].year * 12 + bounds["lo"].month - 1
    hi = bounds["hi"].year * 12 + bounds["hi"].month - 1
    sold = F.when(F.col("qtd_venda").isNotNull() & F.col("data_venda").isNotNull(),
                  year_of("data_venda") * 12 + month_of("data_venda") - 1)
    per_id = ids.groupBy("id_linha").agg(F.collect_set(sold).alias("sold"))
    calendar = F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))
    gaps = per_id.select("id_linha", F.explode(F.array_except(calendar, F.col("sold"))).alias("idx"))
    return gaps.select("id_linha", F.floor(F.col("idx") / 12).cast("bigint").alias("ano"),
                       (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("bigint").alias("mes"))


DAILY_SALES_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT data_venda, count(qtd_venda) AS total_vendas FROM sale_records
           WHERE data_venda IS NOT NULL GROUP BY 1)
SELECT d.data_venda, d.total_vendas,
       (SELECT sum(e.total_vendas) FROM d e WHERE e.data_venda BETWEEN d.data_venda - 6 AND d.data_venda) / 7.0 AS avg_7d
FROM d
"""


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with the trailing seven-calendar-day average (missing days count 0).

    Each day's count is sent to itself and the six following days and summed
    there: a distributed sliding window with no single-partition sort.
    """
    sales = _sales(spark, data_dir).where(F.col("data_venda").isNotNull())
    daily = sales.groupBy("data_venda").agg(F.count("qtd_venda").alias("total_vendas"))
    offsets = daily.select("data_venda", "total_vendas", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"))
    spread = offsets.select(F.date_add("data_venda", F.col("k")).alias("data_venda"), "total_vendas")
    window_sum = spread.groupBy("data_venda").agg(F.sum("total_vendas").alias("w"))
    out = daily.join(window_sum, "data_venda", "left")
    return out.select("data_venda", "total_vendas", (F.col("w") / F.lit(7.0)).alias("avg_7d"))


SALES_BY_WEEKDAY_SQL = """
SELECT year(data_venda) AS ano, CAST(isodow(data_venda) AS INTEGER) AS weekday, count(qtd_venda) AS total_vendas
FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2
"""


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per year and ISO day of the week (1 Monday .. 7 Sunday)."""
    sales = _sales(spark, data_dir).where(F.col("data_venda").isNotNull())
    keyed = sales.select(year_of("data_venda").alias("ano"),
                         (F.weekday("data_venda") + 1).cast("int").alias("weekday"), "qtd_venda")
    return S.count_sales(keyed, ["ano", "weekday"])


RETURNS_BY_BRAND_MONTH_SQL = """
SELECT marca, year(data_venda) AS ano, month(data_venda) AS mes, count(*) AS return_rows,
       CAST(sum(-qtd_venda) AS BIGINT) AS returned_units
FROM sale_records WHERE qtd_venda < 0 GROUP BY 1, 2, 3
"""


def returns_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a negative quantity and units returned, per brand label and month."""
    sales = S.with_year_month(_sales(spark, data_dir).where(F.col("qtd_venda") < 0))
    return sales.groupBy("marca", "ano", "mes").agg(
        F.count(F.lit(1)).alias("return_rows"), F.sum(-F.col("qtd_venda")).cast("bigint").alias("returned_units"))


# -- label quality -----------------------------------------------------------

BRAND_LABEL_VARIANTS_SQL = """
SELECT id_marca, marca, count(*) AS rows FROM sale_records
WHERE id_marca IS NOT NULL AND marca IS NOT NULL
  AND id_marca IN (SELECT id_marca FROM sale_records WHERE id_marca IS NOT NULL AND marca IS NOT NULL
                   GROUP BY 1 HAVING count(DISTINCT marca) >= 2)
GROUP BY 1, 2
"""


def _pairs_with_conflict(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value) pair counts for keys that map to two or more values."""
    pairs = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, value).agg(F.count(F.lit(1)).alias("rows")))
    variants = F.count(F.lit(1)).over(Window.partitionBy(key))
    return pairs.withColumn("_n", variants).where(F.col("_n") >= 2).drop("_n")


def brand_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand ids that appear under more than one label, with each label's rows."""
    return _pairs_with_conflict(_sales(spark, data_dir), "id_marca", "marca").select("id_marca", "marca", "rows")


LABEL_ID_CONFLICTS_SQL = """
SELECT 'marca' AS kind, marca AS label, id_marca AS id, count(*) AS rows FROM sale_records
WHERE marca IS NOT NULL AND id_marca IS NOT NULL
  AND marca IN (SELECT marca FROM sale_records WHERE marca IS NOT NULL AND id_marca IS NOT NULL
                GROUP BY 1 HAVING count(DISTINCT id_marca) >= 2)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'linha', linha, id_linha, count(*) FROM sale_records
WHERE linha IS NOT NULL AND id_linha IS NOT NULL
  AND linha IN (SELECT linha FROM sale_records WHERE linha IS NOT NULL AND id_linha IS NOT NULL
                GROUP BY 1 HAVING count(DISTINCT id_linha) >= 2)
GROUP BY 1, 2, 3
"""


def label_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand or line labels that map to more than one id."""
    sales = _sales(spark, data_dir)
    marca = _pairs_with_conflict(sales, "marca", "id_marca").select(
        F.lit("marca").alias("kind"), F.col("marca").alias("label"), F.col("id_marca").alias("id"), "rows")
    linha = _pairs_with_conflict(sales, "linha", "id_linha").select(
        F.lit("linha").alias("kind"), F.col("linha").alias("label"), F.col("id_linha").alias("id"), "rows")
    return marca.unionByName(linha)


SALES_NULL_PROFILE_SQL = """
SELECT column_name, null_rows, total_rows FROM (
  SELECT 'id_marca' AS column_name, count(*) FILTER (WHERE id_marca IS NULL) AS null_rows, count(*) AS total_rows FROM sale_records
  UNION ALL SELECT 'marca', count(*) FILTER (WHERE marca IS NULL), count(*) FROM sale_records
  UNION ALL SELECT 'id_linha', count(*) FILTER (WHERE id_linha IS NULL), count(*) FROM sale_records
  UNION ALL SELECT 'linha', count(*) FILTER (WHERE linha IS NULL), count(*) FROM sale_records
  UNION ALL SELECT 'data_venda', count(*) FILTER (WHERE data_venda IS NULL), count(*) FROM sale_records
  UNION ALL SELECT 'qtd_venda', count(*) FILTER (WHERE qtd_venda IS NULL), count(*) FROM sale_records)
"""


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls per column in one pass over ``df``, unpivoted to one row per column."""
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    long = wide.unpivot("total_rows", cols, "column_name", "null_rows")
    return long.select("column_name", "null_rows", "total_rows")


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each staging-table column."""
    return null_profile(_sales(spark, data_dir), SALE_COLUMNS)


# -- sketches ------------------------------------------------------------------

def approx_distinct_sale_keys_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct sale keys per month (1% relative error).

    Null flags are part of the hashed key, so a NULL in one field never
    collides with a value in another.
    """
    sales = S.with_year_month(_sales(spark, data_dir).where(F.col("data_venda").isNotNull()))
    key = F.struct(*[x for c in SALE_KEY for x in (F.col(c).isNull(), F.col(c))])
    return sales.groupBy("ano", "mes").agg(
        F.approx_count_distinct(key, rsd=0.01).cast("double").alias("keys_estimate"))


def approx_quantity_quantiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity percentiles per line from a mergeable quantile sketch (rank error 1e-4)."""
    sales = _sales(spark, data_dir).where(F.col("qtd_venda").isNotNull())
    q = F.percentile_approx("qtd_venda", [0.01, 0.5, 0.99], 10_000)
    out = sales.groupBy("linha").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return out.select("linha", "sales", *[F.col("q")[i].cast("bigint").alias(n)
                                          for i, n in enumerate(["p01", "p50", "p99"])])
