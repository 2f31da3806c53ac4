"""Sales counts by month, brand and product line.

A "sale" is a row with a non-null quantity: totals are ``count(qtd_venda)``,
never a sum of quantities. Groups are labels exactly as stored; a NULL label or
date is a group of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of

SUMMARIES = {
    "mes_ano": ["ano", "mes"],
    "marca_linha": ["marca", "linha"],
    "marca_ano_mes": ["marca", "ano", "mes"],
    "linha_ano_mes": ["linha", "ano", "mes"],
}
STACKED_COLUMNS = ["summary", "marca", "linha", "ano", "mes", "total_vendas"]


def with_year_month(sales: DataFrame, date_col: str = "data_venda") -> DataFrame:
    return sales.withColumn("ano", year_of(date_col)).withColumn("mes", month_of(date_col))


def count_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    """``count(qtd_venda)`` per group; partial counts are combined before the shuffle."""
    return sales.groupBy(*keys).agg(F.count("qtd_venda").alias("total_vendas"))


def sales_by_month(sales: DataFrame) -> DataFrame:
    return count_sales(with_year_month(sales), SUMMARIES["mes_ano"])


def sales_by_brand_line(sales: DataFrame) -> DataFrame:
    return count_sales(sales, SUMMARIES["marca_linha"])


def sales_by_brand_month(sales: DataFrame) -> DataFrame:
    return count_sales(with_year_month(sales), SUMMARIES["marca_ano_mes"])


def sales_by_line_month(sales: DataFrame) -> DataFrame:
    return count_sales(with_year_month(sales), SUMMARIES["linha_ano_mes"])


def finest_counts(sales: DataFrame) -> DataFrame:
    """Counts at (marca, linha, ano, mes); every summary is a roll-up of these."""
    return count_sales(with_year_month(sales), ["marca", "linha", "ano", "mes"])


def rollup(fine: DataFrame, summary: str) -> DataFrame:
    """One summary from finest-grain counts (counts add up across groups)."""
    keys = SUMMARIES[summary]
    return fine.groupBy(*keys).agg(F.sum("total_vendas").cast("bigint").alias("total_vendas"))


def stack_summaries(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack the four summaries into one frame told apart by ``summary``."""
    frames = []
    for name, df in parts.items():
        cols = [F.lit(name).alias("summary")]
        for c in ["marca", "linha"]:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
        for c in ["ano", "mes"]:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c))
        cols.append(F.col("total_vendas"))
        frames.append(df.select(*cols))
    return reduce(DataFrame.unionByName, frames)


def all_summaries(sales: DataFrame) -> dict[str, DataFrame]:
    """The four summaries, each a roll-up of one shared finest-grain aggregate."""
    fine = finest_counts(sales)
    return {name: rollup(fine, name) for name in SUMMARIES}
