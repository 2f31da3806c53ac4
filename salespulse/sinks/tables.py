"""Table management on the session catalog (Parquet tables).

Tables live in namespaces (databases) created with an explicit location, so
the caller decides where data goes. Overwrites replace rows and schema; an
in-place rewrite writes a new folder and then points the table at it, so that
readers find a whole table whenever the job stops (Spark refuses, or worse
half-does, an overwrite of a table that the same query reads).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import remove_own_folder

FORMAT = "parquet"
# Marks the folder of a table that was rewritten in place.
_MOVED = "__rewritten_"


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it is missing; an existing one is kept as is."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table reads."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return found.collect()[-1]["data_type"].rstrip("/")


def write_overwrite(df: DataFrame, table: str) -> None:
    """Truncate and load: rows and schema are replaced. A table moved by a rewrite stays where it is."""
    spark, writer = df.sparkSession, df.write.mode("overwrite").format(FORMAT)
    if spark.catalog.tableExists(table) and _MOVED in (folder := table_location(spark, table)).rsplit("/", 1)[-1]:
        writer = writer.option("path", folder)
    writer.saveAsTable(table)


def write_append(df: DataFrame, table: str) -> None:
    """Append a batch, keeping duplicates; columns bind by name."""
    df.write.mode("append").format(FORMAT).saveAsTable(table)


def write_relaxed_schema(df: DataFrame, table: str) -> None:
    """Overwrite, letting the load change the schema.

    New columns are added, nullability follows the frame, and columns of the
    old table that the frame lacks are kept as NULL columns.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        for f in spark.table(table).schema:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    write_overwrite(df, table)


def write_with_schema(df: DataFrame, table: str, schema: T.StructType) -> None:
    """Replace a table's contents with ``df`` under a schema declared up front."""
    write_overwrite(df.to(schema), table)


def recreate_typed_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Make ``table`` an empty table with the declared schema (rows and schema replaced)."""
    write_overwrite(spark.createDataFrame([], schema), table)


def add_columns(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that ``table`` lacks, nullable; rows already there read as NULL."""
    held = {f.name.lower() for f in spark.table(table).schema}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name.lower() not in held]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


def append_widening(df: DataFrame, table: str) -> None:
    """Append a batch by column name; new columns widen the table first, missing ones are NULL."""
    add_columns(df.sparkSession, table, df.schema)
    write_append(df.to(T.StructType([T.StructField(f.name, f.dataType) for f in df.sparkSession.table(table).schema])), table)


def _register(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"CREATE TABLE {table} USING {FORMAT} LOCATION '{folder}'")


def _point_at(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def rewrite_in_place(spark: SparkSession, table: str,
                     transform: Callable[[DataFrame], DataFrame]) -> str:
    """Replace the rows of an unpartitioned ``table`` with ``transform(table)``; its columns stay.

    The new rows go to a folder of their own. One catalog change then points the
    table at it, so a job that stops at any moment leaves the old table or the new
    one, never less. The superseded rows stay readable under the returned
    name. That is an external table: dropping it, and deleting its files, is the
    owner's call. One writer at a time is assumed.
    """
    old, suffix = table_location(spark, table), uuid.uuid4().hex[:8]
    folder, aside = f"{old.split(_MOVED)[0]}{_MOVED}{suffix}", f"{table}__replaced_{suffix}"
    new = transform(spark.table(table))
    if new.columns != spark.table(table).columns:
        raise ValueError(f"the rewrite changes the columns of {table}")
    try:
        new.write.format(FORMAT).save(folder)
    except Exception:
        remove_own_folder(spark, folder)
        raise
    _register(spark, aside, old)
    _point_at(spark, table, folder)
    return aside


def write_counted(df: DataFrame, table: str, write: Callable[[DataFrame, str], None]) -> int:
    """Write ``df`` with ``write`` and return its number of rows, counted on the way instead of by another scan."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")), table)
    return seen.get.get("rows", 0)


def table_size(spark: SparkSession, table: str) -> tuple[int, int]:
    """Row and column count of the whole table, read now."""
    df = spark.table(table)
    return df.count(), len(df.columns)


# Options for a comma CSV that round-trips text exactly: quotes are doubled,
# edge spaces kept, and NULL is an empty field while '' is a quoted one.
CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "header": "true",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Comma CSV with one header row per part file and no index column."""
    df.write.mode("overwrite").options(nullValue="", emptyValue='""', **CSV_OPTIONS).csv(path)


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export under a declared schema, skipping header rows.

    ``multiLine`` keeps carriage returns and line feeds inside quoted fields. The
    null marker is a character that no text holds, so that '' stays ''. Columns that the
    names of subfolders add are left out.
    """
    return (spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", nullValue="\u0000", **CSV_OPTIONS)
            .csv(path).select(*schema.names))
