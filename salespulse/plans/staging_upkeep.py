"""Keeping a loaded staging table in order: wider deliveries, one label per id, versions, compaction, withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, utc_day, year_of
from ..operators.cleanse import KEPT, classify_lines, kept_records
from ..schemas import SALE_COLUMNS, SALE_RECORD
from ..session import join_small, remove_own_folder, work_dir
from ..sinks.tables import append_widening, recreate_typed_table, rewrite_in_place, write_append, write_overwrite
from ..sinks.versions import LOAD, VersionedTable
from ..sources.tables import sale_records, sales_lines
from ..streaming.sales import MONTH, STAGED, sale_month
from .sales_load import (CLASSIFIED_LINES_SQL, MERGE_CUTOFF, QUARANTINE, SALES_CLEANSE_LOAD_SQL, STAGING, anti_join_null_safe, file_year,
                         job_build_summaries, load_classified, stage_classified)
from .workspace import fresh_namespace


def _kept(lines: DataFrame, *extra: Column | str) -> DataFrame:
    return classify_lines(lines).where(F.col("status") == KEPT).select(*SALE_COLUMNS, *extra)


# -- a delivery with a new column ------------------------------------------------

SALES_STAGING_NEW_COLUMN_SQL = f"""
SELECT DISTINCT id_marca, marca, id_linha, linha, data_venda, qtd_venda,
       CASE WHEN arrived_at >= TIMESTAMPTZ '{MERGE_CUTOFF}+00' THEN file_name END AS file_name
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'
"""


def sales_staging_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load later files with their names into a table that has no such column, widening it on the way."""
    db, _ = fresh_namespace(spark, "sales_wider")
    table, lines = f"{db}.{STAGING}", sales_lines(spark, data_dir)
    late = F.col("arrived_at") >= F.to_timestamp(F.lit(MERGE_CUTOFF + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    recreate_typed_table(spark, table, SALE_RECORD)
    write_append(_kept(lines.where(~late)).distinct().to(SALE_RECORD), table)
    append_widening(_kept(lines.where(late), "file_name").distinct(), table)
    return spark.table(table)


# -- one label per id ------------------------------------------------------------------

def usual_labels(sales: DataFrame, key: str, label: str) -> DataFrame:
    """The label in most rows of each id, by exact text; the smallest by code point in a tie."""
    counts = sales.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col(label).alias("usual")))
    return counts.groupBy(key).agg(best.alias("best")).select(key, F.col("best.usual").alias(f"usual_{label}"))


def unify_labels(sales: DataFrame) -> DataFrame:
    """Every row with its ids' usual labels; rows without an id keep their own. Doing it again changes nothing."""
    out = sales
    for key, label in (("id_marca", "marca"), ("id_linha", "linha")):
        out = join_small(out, usual_labels(sales, key, label), key, "left")
        out = out.withColumn(label, F.when(F.col(key).isNull(), F.col(label)).otherwise(F.col(f"usual_{label}")))
    return out.select(*sales.columns)


SALES_LABELS_UNIFIED_SQL = """
WITH m AS (SELECT id_marca, marca AS usual FROM sale_records WHERE id_marca IS NOT NULL AND marca IS NOT NULL GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY id_marca ORDER BY count(*) DESC, marca) = 1),
     l AS (SELECT id_linha, linha AS usual FROM sale_records WHERE id_linha IS NOT NULL AND linha IS NOT NULL GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY id_linha ORDER BY count(*) DESC, linha) = 1)
SELECT s.id_marca, CASE WHEN s.id_marca IS NULL THEN s.marca ELSE m.usual END AS marca,
       s.id_linha, CASE WHEN s.id_linha IS NULL THEN s.linha ELSE l.usual END AS linha, data_venda, qtd_venda
FROM sale_records s LEFT JOIN m ON s.id_marca = m.id_marca LEFT JOIN l ON s.id_linha = l.id_linha
"""


def sales_labels_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the staging table so that counts by label no longer split by spelling."""
    db, _ = fresh_namespace(spark, "sales_labels")
    write_overwrite(sale_records(spark, data_dir), f"{db}.{STAGING}")
    rewrite_in_place(spark, f"{db}.{STAGING}", unify_labels)
    return spark.table(f"{db}.{STAGING}")


# -- loads as versions -----------------------------------------------------------------

def load_by_arrival_month(table: VersionedTable, lines: DataFrame) -> dict[int, object]:
    """Load the files month by month of arrival; each version adds the records that the table lacks by then.

    Returns each version's month, as its first day. The lines are parsed once and compared with the table once: a
    record belongs to the first month that brings it, so a load costs the size of its own records.
    """
    spark, stage = lines.sparkSession, work_dir(lines.sparkSession, "arrivals")
    arrival = F.trunc(utc_day("arrived_at"), "month").alias("arrival_month")
    held = table.read().select(*SALE_COLUMNS, F.lit(None).cast("date").alias("arrival_month"), F.lit(True).alias("held"))
    first = (_kept(lines, arrival, F.lit(False).alias("held")).unionByName(held).groupBy(*SALE_COLUMNS)
             .agg(F.min("arrival_month").alias("arrival_month"), F.max("held").alias("held")).where("not held").drop("held"))
    first.write.partitionBy("arrival_month").parquet(stage)
    staged = spark.read.schema(f"{SALE_RECORD.toDDL()}, arrival_month DATE").parquet(stage).withColumn(MONTH, sale_month())
    months = [r[0] for r in lines.select(arrival).distinct().orderBy("arrival_month").collect()]
    loaded = {table.add(staged.where(F.col("arrival_month") == m).hint("rebalance", F.col(MONTH))): m for m in months}
    remove_own_folder(spark, stage)
    return loaded


def _fresh_versions(spark: SparkSession, name: str) -> VersionedTable:
    db, root = fresh_namespace(spark, name)
    table = VersionedTable(spark, f"{db}.{STAGING}", f"{root}/{STAGING}", STAGED, (MONTH,))
    table.create()
    return table


SALES_STAGING_VERSIONS_SQL = f"""
WITH kept AS (SELECT DISTINCT date_trunc('month', timezone('UTC', arrived_at)) AS arrived, id_marca, marca, id_linha, linha,
                     data_venda, qtd_venda FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'),
     loads AS (SELECT arrived, row_number() OVER (ORDER BY arrived) AS version
               FROM (SELECT DISTINCT date_trunc('month', timezone('UTC', arrived_at)) AS arrived FROM sales_csv_lines)),
     held AS (SELECT DISTINCT version, l.arrived, id_marca, marca, id_linha, linha, data_venda, qtd_venda
              FROM loads l JOIN kept k ON k.arrived <= l.arrived)
SELECT CAST(version AS INTEGER) AS version, CAST(arrived AS DATE) AS arrival_month, year(data_venda) AS ano,
       month(data_venda) AS mes, count(qtd_venda) AS total_vendas
FROM held GROUP BY 1, 2, 3, 4
"""


def version_counts(table: VersionedTable) -> DataFrame:
    """Sales per month as every version shows them. Each load is counted once, however many versions hold it."""
    versions = [(n, load) for n, loads in table.versions().items() for load in loads]
    counts = (table.read(details=True).groupBy(LOAD, year_of("data_venda").alias("ano"), month_of("data_venda").alias("mes"))
              .agg(F.count("qtd_venda").alias("n")))
    members = table.spark.createDataFrame(versions, f"version int, {LOAD} string")
    return counts.join(members, LOAD).groupBy("version", "ano", "mes").agg(F.sum("n").cast("bigint").alias("total_vendas"))


def sales_staging_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's arrivals as a new version of the staging table, and compare what the versions show."""
    table = _fresh_versions(spark, "sales_versions")
    loaded = load_by_arrival_month(table, sales_lines(spark, data_dir))
    months = spark.createDataFrame(list(loaded.items()), "version int, arrival_month date")
    return version_counts(table).join(months, "version").select("version", "arrival_month", "ano", "mes", "total_vendas")


# -- compaction --------------------------------------------------------------------------

ROWS_PER_FILE = 1_000_000


def month_files(table: VersionedTable) -> DataFrame:
    """Rows and data files of every sale month."""
    per_file = table.read(details=True).groupBy(MONTH, "file").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(MONTH).agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"))


def compact(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Gather each sale month in one file, and one more for each full ``rows_per_file`` rows.

    Readers see the old files until all new ones are written. Returns the folders that are no longer
    used. Earlier versions end with them. A table that is compact already stays as it is.
    """
    allowed = F.expr(f"cast(rows div {rows_per_file} + 1 as int)")
    files = month_files(table).withColumn("allowed", allowed)
    if files.where("files > allowed").isEmpty():
        return []
    share = F.pmod(F.xxhash64(*SALE_COLUMNS), F.col("allowed"))
    rows = join_small(table.read(), files.select(MONTH, "allowed"), MONTH).repartition(MONTH, share)
    table.replace(rows)
    return table.forget_others()


SALES_STAGING_COMPACTION_SQL = f"""
SELECT year(data_venda) AS ano, month(data_venda) AS mes, count(*) AS rows FROM ({SALES_CLEANSE_LOAD_SQL}) GROUP BY 1, 2
"""


def sales_staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files month by month, then merge what that left in many small data files."""
    table = _fresh_versions(spark, "sales_compaction")
    load_by_arrival_month(table, sales_lines(spark, data_dir))
    before = {r[MONTH]: r["files"] for r in month_files(table).collect()}
    for folder in compact(table):  # all of them were written by the loads above
        remove_own_folder(spark, folder)
    was = spark.createDataFrame(list(before.items()), f"{MONTH} string, files_before bigint")
    first_day = F.try_to_date(MONTH, "yyyy-MM")
    return month_files(table).join(was, MONTH).select(
        year_of(first_day).alias("ano"), month_of(first_day).alias("mes"), "rows", "files_before",
        F.col("files").alias("files_after"))


# -- withdrawing files ---------------------------------------------------------------------

WITHDRAWN_YEAR = 2018


def job_withdraw_year(lines: DataFrame, namespace: str, year: int) -> None:
    """Take the records that only files of ``year`` deliver out of the staging table, and rebuild its summaries.

    A record that any other file has among its kept lines stays. Withdrawing a year again changes nothing.
    """
    withdraw_records(_kept(lines, "file_name"), namespace, year)


def withdraw_records(kept: DataFrame, namespace: str, year: int) -> None:
    """As ``job_withdraw_year``, from lines that are parsed already: the records of all kept lines with their ``file_name``."""
    spark, table = kept.sparkSession, f"{namespace}.{STAGING}"
    withdrawn = F.coalesce(file_year("file_name") == year, F.lit(False))
    only_there = kept.select(*SALE_COLUMNS, withdrawn.alias("withdrawn")).groupBy(*SALE_COLUMNS).agg(F.every("withdrawn").alias("gone")).where("gone")
    rewrite_in_place(spark, table, lambda held: anti_join_null_safe(held, only_there.select(*SALE_COLUMNS), SALE_COLUMNS))
    job_build_summaries(spark.table(table), namespace)


SALES_YEAR_WITHDRAWN_SQL = SALES_CLEANSE_LOAD_SQL + f"""
  AND NOT coalesce(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), 'vendas_([0-9]{{4}})', 1) = '{WITHDRAWN_YEAR}', false)
"""


def sales_year_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then take one year's deliveries back out."""
    db, _ = fresh_namespace(spark, "sales_withdrawn")
    classified, stage = stage_classified(sales_lines(spark, data_dir))
    load_classified(classified, f"{db}.{STAGING}", f"{db}.{QUARANTINE}")
    withdraw_records(kept_records(classified, "file_name"), db, WITHDRAWN_YEAR)
    remove_own_folder(spark, stage)
    return spark.table(f"{db}.{STAGING}")
