"""Deduplication: whole-row, by sale key, and latest copy of a post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SALE_COLUMNS

SALE_KEY = ["id_marca", "id_linha", "data_venda", "qtd_venda"]


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct value of ``cols`` (all columns by default); nulls equal."""
    return df.dropDuplicates(cols) if cols else df.distinct()


def keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ``order``. Spark adds a partial top-1 before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_sale_key(df: DataFrame) -> DataFrame:
    """One row per (id_marca, id_linha, data_venda, qtd_venda), nulls equal.

    The survivor has the smallest marca, then linha, by code point, nulls last,
    so the result is deterministic and idempotent. No helper column remains.
    """
    order = [F.col("marca").asc_nulls_last(), F.col("linha").asc_nulls_last()]
    return keep_first(df.select(*SALE_COLUMNS), SALE_KEY, order)


def latest_copy(posts: DataFrame, key: str = "id", version: str = "fetched_at") -> DataFrame:
    """One row per post id: the copy fetched last (copies equal in both are identical)."""
    return keep_first(posts, [key], [F.col(version).desc()])
