"""Mending deliveries: sales lines that can be read in only one way, and files that were sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import strip_space
from ..operators.cleanse import INTEGER_FIELDS, KEPT, REJECTED, classify_lines, file_layouts
from ..schemas import SALE_COLUMNS, SALE_RECORD
from ..session import join_small, written
from ..sinks.tables import write_append, write_overwrite
from ..sources.tables import sales_lines
from .sales_load import (CLASSIFIED_LINES_SQL, QUARANTINE, SALES_CLEANSE_LOAD_SQL, STAGING, _trim, anti_join_null_safe, job_cleanse_load)
from .workspace import fresh_namespace

# Whole numbers written with a decimal part of zeros, and dates with the year first.
WHOLE_NUMBER = r"^([+-]?[0-9]+)[.,]0{1,2}$"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def repair_lines(rejected: DataFrame, headers: DataFrame) -> DataFrame:
    """Rejected lines with their numbers and dates written the usual way; other fields stay as they are.

    ``headers`` are the first lines of their files, which say what each field means.
    """
    def repaired(field: Column, position: Column) -> Column:
        name, text = F.get("names", position), strip_space(field)
        return (F.when(name.isin(*INTEGER_FIELDS) & text.rlike(WHOLE_NUMBER), F.regexp_replace(text, WHOLE_NUMBER, "$1"))
                .when((name == "data_venda") & text.rlike(YEAR_FIRST), F.regexp_replace(text, YEAR_FIRST, "$3/$2/$1"))
                .otherwise(field))

    named = join_small(rejected, file_layouts(headers).select("file_name", "names"), "file_name")
    fields = F.transform(F.split("body", ";", -1), repaired)
    return named.select("file_name", "line_no", F.array_join(fields, ";").alias("body"), "arrived_at")


def job_repair_rejects(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Add the sales of repairable lines to the loaded ``table``, and leave the other rejects in ``quarantine``.

    A line counts when every fault in it can be repaired, by the load's own rules. Each record that the table lacks is
    added once. Returns the repaired lines; ``is_new`` tells whether the table lacked the record.
    """
    headers = lines.where("line_no = 1")
    rejected = written(classify_lines(lines).where(F.col("status") == REJECTED).select("file_name", "line_no", "body", "arrived_at", "reason"))
    again = classify_lines(repair_lines(rejected, headers).unionByName(headers))
    repaired = written(again.where(F.col("status") == KEPT).select("file_name", "line_no", *SALE_COLUMNS))
    new = written(anti_join_null_safe(repaired.select(*SALE_COLUMNS).distinct(), lines.sparkSession.table(table), SALE_COLUMNS))
    write_append(new.to(SALE_RECORD), table)
    write_overwrite(rejected.drop("arrived_at").join(repaired, ["file_name", "line_no"], "left_anti"), quarantine)
    marked = new.withColumn("is_new", F.lit(True))
    same = [repaired[c].eqNullSafe(marked[c]) for c in SALE_COLUMNS]
    return repaired.join(marked, same, "left").select(
        *[repaired[c] for c in repaired.columns], F.coalesce("is_new", F.lit(False)).alias("is_new"))


def _repaired_sql() -> str:
    number = lambda c: f"CASE WHEN names[i] IN ('id_marca', 'id_linha', 'qtd_venda') AND regexp_full_match({c}, '[+-]?[0-9]+[.,]0{{1,2}}') THEN regexp_replace({c}, '[.,]0+$', '')"
    date = lambda c: f"WHEN names[i] = 'data_venda' AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN regexp_replace({c}, '([0-9]+)-([0-9]+)-([0-9]+)', '\\3/\\2/\\1')"
    text = _trim("f")
    names = "(SELECT file_name, list_transform(string_split(body, ';'), lambda x: CASE WHEN regexp_matches(x, '(?i)id_marca') THEN 'id_marca' ELSE lower(trim(x)) END) AS names FROM sales_csv_lines WHERE line_no = 1)"
    bodies = f"""(
      SELECT file_name, line_no, arrived_at, string_agg({number(text)} {date(text)} ELSE f END, ';' ORDER BY i) AS body
      FROM (SELECT r.*, names, unnest(string_split(body, ';')) AS f, unnest(range(1, len(string_split(body, ';')) + 1)) AS i
            FROM ({CLASSIFIED_LINES_SQL}) r JOIN {names} USING (file_name) WHERE status = 'rejected')
      GROUP BY ALL
      UNION ALL SELECT file_name, line_no, arrived_at, body FROM sales_csv_lines WHERE line_no = 1)"""
    again = CLASSIFIED_LINES_SQL.replace("FROM sales_csv_lines", f"FROM {bodies}")
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in SALE_COLUMNS)
    columns = ", ".join(f"r.{c}" for c in SALE_COLUMNS)
    return f"""
SELECT r.file_name, r.line_no, {columns}, NOT EXISTS (SELECT 1 FROM ({SALES_CLEANSE_LOAD_SQL}) s WHERE {same}) AS is_new
FROM ({again}) r WHERE status = 'kept'
"""


SALES_REJECTS_REPAIRED_SQL = _repaired_sql()


def sales_rejects_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then repair what the load rejected."""
    db, _ = fresh_namespace(spark, "sales_repairs")
    lines = sales_lines(spark, data_dir)
    job_cleanse_load(lines, f"{db}.{STAGING}", f"{db}.{QUARANTINE}")
    return job_repair_rejects(lines, f"{db}.{STAGING}", f"{db}.{QUARANTINE}")


# -- files sent twice ----------------------------------------------------------------

RESENT_FILES_SQL = f"""
WITH r AS (SELECT DISTINCT file_name, arrived_at, id_marca, marca, id_linha, linha, data_venda, qtd_venda
           FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'),
     k AS (SELECT file_name, arrived_at, row(id_marca, marca, id_linha, linha, data_venda, qtd_venda) AS record FROM r),
     n AS (SELECT file_name, count(*) AS records FROM k GROUP BY 1)
SELECT a.file_name, b.file_name AS earlier_file, any_value(records) AS records, count(*) AS shared_records,
       count(*) / any_value(records) AS share
FROM k a JOIN k b ON a.record IS NOT DISTINCT FROM b.record AND (b.arrived_at, b.file_name) < (a.arrived_at, a.file_name)
JOIN n ON n.file_name = a.file_name
GROUP BY 1, 2 HAVING 2 * count(*) >= any_value(records)
"""


def find_resent_files(lines: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs of files where the later one has at least ``percent`` of its records in common with the earlier one.

    Files are numbered by arrival, and a record is grouped with the numbers of the files that hold it, so that a
    record costs a few bytes for each of its files. Records with the same files are counted together.
    """
    order = Window.orderBy("arrived_at", "file_name")
    numbers = written(lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
                      .select("file_name", F.row_number().over(order).alias("number")))
    kept = classify_lines(lines).where(F.col("status") == KEPT).select("file_name", *SALE_COLUMNS)
    holders = (join_small(kept, numbers, "file_name").select(*SALE_COLUMNS, "number").distinct()
               .groupBy(*SALE_COLUMNS).agg(F.array_sort(F.collect_list("number")).alias("files"))
               .groupBy("files").agg(F.count(F.lit(1)).alias("n")))
    later = written(holders).select("files", "n", F.posexplode("files").alias("place", "own"))
    totals = later.groupBy("own").agg(F.sum("n").cast("bigint").alias("records"))
    pairs = later.where("place > 0").select("own", "n", F.explode(F.slice("files", F.lit(1), F.col("place"))).alias("earlier"))
    shared = pairs.groupBy("own", "earlier").agg(F.sum("n").cast("bigint").alias("shared_records"))
    found = shared.join(totals, "own").where(F.col("shared_records") * 100 >= F.col("records") * percent)
    return (found.join(numbers.toDF("file_name", "own"), "own").join(numbers.toDF("earlier_file", "earlier"), "earlier")
            .select("file_name", "earlier_file", "records", "shared_records", (F.col("shared_records") / F.col("records")).alias("share")))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that largely repeat an earlier one, whatever their names."""
    return find_resent_files(sales_lines(spark, data_dir))
