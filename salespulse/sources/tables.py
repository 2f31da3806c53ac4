"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every delivered sales file."""
    return read_table(spark, data_dir, "sales_csv_lines")


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales as appended to the staging table."""
    return read_table(spark, data_dir, "sale_records")


def post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived social posts, one row per delivery."""
    return read_table(spark, data_dir, "post_archive")


def post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-made sentiment labels of some original posts."""
    return read_table(spark, data_dir, "post_labels")
