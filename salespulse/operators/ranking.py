"""Ranks with ties, top groups per partition, and reducing ties to one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: list[str], measure: str, name: str = "rank_id") -> DataFrame:
    """SQL RANK() by ``measure`` descending: ties share a rank, the next one skips."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w))


def top_with_ties(df: DataFrame, partition: list[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its partition's highest."""
    return rank_within(df, partition, measure, "_rank").where(F.col("_rank") == 1).drop("_rank")


def pick_greatest(df: DataFrame, by: str) -> DataFrame:
    """Reduce rows to the one with the greatest ``by``; NULL loses."""
    return df.orderBy(F.col(by).desc_nulls_last()).limit(1)
