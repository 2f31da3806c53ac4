"""The whole refresh as one job: from delivered sales files to the table of exported posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_with_ties
from ..sinks.tables import table_size, write_overwrite
from ..sources.tables import post_archive, sales_lines
from .sales_load import QUARANTINE, SALES_CLEANSE_LOAD_SQL, STAGING, job_build_summaries, job_cleanse_load
from .sales_reports import BRAND, PERIOD, search_terms
from .social import LANG, LIMIT, POST_TABLE, SOCIAL_POSTS_EXTRACT_SQL, job_social_extract, job_social_load
from .workspace import fresh_namespace

AUDIT = "refresh_audit"


def job_full_refresh(lines: DataFrame, archive: DataFrame, namespace: str, export_path: str, year: int, month: int,
                     brand: str = BRAND, lang: str = LANG, limit: int = LIMIT) -> None:
    """Load the sales, rebuild the summaries, and export and load the posts about the month's top line.

    The stages hand each other tables of ``namespace``: the summaries count the new staging table, the
    search takes its line from the new line-month summary, and the post table is read from the exported CSV.
    Every table is replaced, so the same input gives the same tables again. After each load the whole table is
    counted, and the counts are kept in ``refresh_audit`` in the order of the loads. A stage that fails ends the job;
    running it again starts from the files.
    """
    spark, audit = lines.sparkSession, []

    def loaded(table: str) -> None:
        audit.append((len(audit) + 1, table.rsplit(".", 1)[1], *table_size(spark, table)))

    staging = f"{namespace}.{STAGING}"
    job_cleanse_load(lines, staging, f"{namespace}.{QUARANTINE}")
    loaded(staging)
    summaries = job_build_summaries(spark.table(staging), namespace)
    for table in summaries.values():
        loaded(table)

    in_month = spark.table(summaries["linha_ano_mes"]).where((F.col("ano") == year) & (F.col("mes") == month))
    top = search_terms(top_with_ties(in_month, ["ano", "mes"], "total_vendas"), brand).first()
    job_social_extract(archive.where(F.lit(top is not None)), brand, top and top["line_term"], lang, limit, export_path)
    job_social_load(spark, export_path, f"{namespace}.{POST_TABLE}")
    loaded(f"{namespace}.{POST_TABLE}")
    write_overwrite(spark.createDataFrame(audit, "step int, table_name string, table_rows bigint, table_columns int"),
                    f"{namespace}.{AUDIT}")


FULL_REFRESH_SQL = SOCIAL_POSTS_EXTRACT_SQL.replace("FROM sale_records", f"FROM ({SALES_CLEANSE_LOAD_SQL})")


def full_refresh_files_to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh for December 2019 into fresh tables, and return the post table."""
    db, root = fresh_namespace(spark, "refresh")
    job_full_refresh(sales_lines(spark, data_dir), post_archive(spark, data_dir), db, f"{root}/export/tweets_csv", *PERIOD)
    return spark.table(f"{db}.{POST_TABLE}")
