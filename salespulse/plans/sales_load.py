"""Loading delivered sales files into the staging table, and load diagnostics.

The canonical load parses every file with its own header, types the fields,
sets bad lines aside with a reason, unions all files and keeps one row per
distinct record. The script-style load appends yearly batches and then
deduplicates the table in place by sale key. Diagnostics report headers,
date texts, per-file quality, late sales and cross-file repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import is_blank, parse_day_month_year, utc_day
from ..functions.names import cleanse_name_col, squash_column_names, squash_name_col
from ..operators.cleanse import (KEPT, REJECTED, IGNORED, classify_lines, file_layouts,
                                 kept_records, rejected_lines)
from ..operators.column_types import detect_column_types
from ..operators.dedup import dedup_by_sale_key
from ..operators.summaries import finest_counts, rollup, stack_summaries
from ..schemas import SALE_COLUMNS, SALE_RECORD
from ..session import DEFAULT_BROADCAST_ROWS, fits, remove_own_folder, work_dir
from ..sinks.tables import (create_namespace, rewrite_in_place, table_size, write_append, write_counted,
                            write_overwrite, write_relaxed_schema)
from ..sources.files import scan_sales_files
from ..sources.tables import sale_records, sales_lines
from .workspace import fresh_namespace

STAGING = "s_csv_load"
QUARANTINE = "s_csv_rejects"
SUMMARY_TABLES = {
    "mes_ano": "agg_vendas_mes_ano",
    "marca_linha": "agg_vendas_marca_linha",
    "marca_ano_mes": "agg_vendas_marca_ano_mes",
    "linha_ano_mes": "agg_vendas_linha_ano_mes",
}


def file_year(file_name) -> Column:
    """The four-digit year after ``vendas_`` in a file's base name, as INT."""
    base = F.regexp_extract(F.col(file_name), r"([^/]*)$", 1)
    return F.regexp_extract(base, r"vendas_([0-9]{4})", 1).try_cast("int")


# -- jobs ------------------------------------------------------------------

def job_cleanse_load(lines: DataFrame, table: str, quarantine: str | None = None,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Canonical load: cleanse, union, deduplicate, widen and overwrite ``table``.

    Rejected lines go to ``quarantine`` with their reason when it is given. Each line
    is parsed once: both tables are filled from a copy laid out by status.
    """
    if not quarantine:
        load_classified(classify_lines(lines, max_broadcast_rows), table)
        return
    classified, stage = stage_classified(lines, max_broadcast_rows)
    load_classified(classified, table, quarantine)
    remove_own_folder(lines.sparkSession, stage)


def stage_classified(lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, str]:
    """The parsed lines, laid out by status in a folder of this run, and that folder. Only rejected lines keep their text."""
    stage = work_dir(lines.sparkSession, "classified")
    stored = [F.when(F.col("status") == REJECTED, F.col(c)).alias(c) for c in ("line_no", "body")]
    parsed = classify_lines(lines, max_broadcast_rows).select("file_name", *stored, "reason", *SALE_COLUMNS, "status")
    parsed.write.partitionBy("status").parquet(stage)
    return lines.sparkSession.read.schema(parsed.schema).parquet(stage), stage


def load_classified(classified: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Fill ``table`` with the distinct records of kept lines, and ``quarantine``, if given, with the rejected lines."""
    if quarantine:
        write_overwrite(rejected_lines(classified), quarantine)
    write_relaxed_schema(kept_records(classified).distinct().to(SALE_RECORD), table)


def job_build_summaries(sales: DataFrame, namespace: str, location: str | None = None) -> dict[str, str]:
    """Rebuild the four summary tables from the staged sales, each in full.

    The sales are scanned once: the four tables are roll-ups of one
    finest-grain count, whose size is set by the number of labels and months,
    not by the number of sales, so it is kept in memory between the writes.
    """
    create_namespace(sales.sparkSession, namespace, location)
    fine = finest_counts(sales).persist()
    written = {}
    for name in SUMMARY_TABLES:
        target = f"{namespace}.{SUMMARY_TABLES[name]}"
        write_overwrite(rollup(fine, name), target)
        written[name] = target
    fine.unpersist()
    return written


def read_summaries(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    return stack_summaries({name: spark.table(t) for name, t in tables.items()})


def job_load_by_year(classified: DataFrame, table: str) -> list[dict]:
    """Script-style load: overwrite with the first year's kept lines, append the rest.

    Lines are classified once: kept records are staged partitioned by their
    file's year in a folder of this run, and each yearly write reads only its
    own partition. A year whose lines are all rejected is still a write, of no
    rows. Returns one audit entry per write, with the rows that the whole table holds after it: each
    write counts its own, so the table is never scanned for the audit.
    """
    spark = classified.sparkSession
    stage = work_dir(spark, "yearly_load")
    kept = classified.where(F.col("status") == KEPT).select(*SALE_COLUMNS, file_year("file_name").alias("year"))
    kept.write.partitionBy("year").parquet(stage)
    staged = spark.read.schema(f"{SALE_RECORD.toDDL()}, year INT").parquet(stage)
    years = [r["year"] for r in classified.select(file_year("file_name").alias("year")).distinct().orderBy(F.col("year").asc_nulls_last()).collect()]
    audit, rows = [], 0
    for step, year in enumerate(years, start=1):
        batch = staged.where(F.col("year").eqNullSafe(F.lit(year))).select(*SALE_COLUMNS).to(SALE_RECORD)
        action = "overwrite" if step == 1 else "append"
        rows += write_counted(batch, table, write_overwrite if step == 1 else write_append)
        audit.append({"step": step, "year": year, "action": action,
                      "table_rows": rows, "table_columns": len(spark.table(table).columns)})
    remove_own_folder(spark, stage)
    return audit


def audit_frame(spark: SparkSession, audit: list[dict]) -> DataFrame:
    schema = "step int, year int, action string, table_rows bigint, table_columns int"
    return spark.createDataFrame([(a["step"], a["year"], a["action"], a["table_rows"],
                                   a["table_columns"]) for a in audit], schema)


def anti_join_null_safe(new: DataFrame, existing: DataFrame, cols: list[str],
                        max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``new`` absent from ``existing``, comparing ``cols`` with nulls equal.

    When ``new`` is small (checked), the large table is only scanned: it is
    semi-joined with the broadcast batch, and the few hits are removed from the
    batch. Otherwise a shuffle anti join is used.
    """
    def cond(a, b):
        return [a[c].eqNullSafe(b[c]) for c in cols]

    if fits(new, max_rows):
        small = F.broadcast(new.select(*cols))
        hits = existing.select(*cols).join(small, cond(existing, small), "left_semi")
        return new.join(hits, cond(new, hits), "left_anti")
    return new.join(existing, cond(new, existing), "left_anti")


# -- queries ------------------------------------------------------------------

def sales_cleanse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered file into a fresh staging table and return its rows."""
    db, _ = fresh_namespace(spark, "sales_load")
    job_cleanse_load(sales_lines(spark, data_dir), f"{db}.{STAGING}", f"{db}.{QUARANTINE}")
    return spark.table(f"{db}.{STAGING}")


def load_sales_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Load delivered `;` files into a fresh staging table and return its rows."""
    db, _ = fresh_namespace(spark, "sales_files")
    job_cleanse_load(scan_sales_files(spark, paths), f"{db}.{STAGING}", f"{db}.{QUARANTINE}")
    return spark.table(f"{db}.{STAGING}")


def sales_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table and read back."""
    db, _ = fresh_namespace(spark, "sales_rejects")
    classified = classify_lines(sales_lines(spark, data_dir))
    write_overwrite(rejected_lines(classified), f"{db}.{QUARANTINE}")
    return spark.table(f"{db}.{QUARANTINE}")


def sales_summaries_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four summary tables from all staged sales; return them stacked."""
    db, _ = fresh_namespace(spark, "sales_summaries")
    return read_summaries(spark, job_build_summaries(sale_records(spark, data_dir), db))


def sales_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the staging table after each yearly write."""
    db, _ = fresh_namespace(spark, "sales_audit")
    audit = job_load_by_year(classify_lines(sales_lines(spark, data_dir)), f"{db}.{STAGING}")
    return audit_frame(spark, audit)


def job_load_dedup(lines: DataFrame, table: str) -> list[dict]:
    """Script-style load followed by an in-place dedup by sale key."""
    spark = lines.sparkSession
    audit = job_load_by_year(classify_lines(lines), table)
    rewrite_in_place(spark, table, dedup_by_sale_key)
    rows, cols = table_size(spark, table)
    audit.append({"step": len(audit) + 1, "year": None, "action": "dedup",
                  "table_rows": rows, "table_columns": cols})
    return audit


def sales_load_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly appends into the staging table, then one row per sale key, in place."""
    db, _ = fresh_namespace(spark, "sales_load_dedup")
    job_load_dedup(sales_lines(spark, data_dir), f"{db}.{STAGING}")
    return spark.table(f"{db}.{STAGING}")


MERGE_CUTOFF = "2019-01-01 00:00:00"


def job_merge_new_files(staging_table: str, new_lines: DataFrame, batch_table: str) -> None:
    """Insert the distinct records of newly arrived files that the staging table lacks.

    The inserted rows are kept in ``batch_table`` as the record of this merge;
    existing rows are never rewritten. Merging the same batch again inserts nothing.
    """
    spark = new_lines.sparkSession
    stage = work_dir(spark, "merge")
    kept_records(classify_lines(new_lines)).distinct().to(SALE_RECORD).write.parquet(stage)
    batch = spark.read.schema(SALE_RECORD).parquet(stage)
    write_overwrite(anti_join_null_safe(batch, spark.table(staging_table), SALE_COLUMNS), batch_table)
    remove_own_folder(spark, stage)
    write_append(spark.table(batch_table), staging_table)


def sales_staging_merge_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of files arriving at or after the cutoff that the staging table did not hold."""
    db, _ = fresh_namespace(spark, "sales_merge")
    lines = sales_lines(spark, data_dir)
    cutoff = F.to_timestamp(F.lit(MERGE_CUTOFF + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    job_cleanse_load(lines.where(F.col("arrived_at") < cutoff), f"{db}.{STAGING}")
    job_merge_new_files(f"{db}.{STAGING}", lines.where(F.col("arrived_at") >= cutoff),
                        f"{db}.merge_batch")
    return spark.table(f"{db}.merge_batch")


# -- diagnostics ------------------------------------------------------------------

def sales_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header names raw, cleansed (pipeline rule) and squashed (script rule)."""
    header = sales_lines(spark, data_dir).where(F.col("line_no") == 1)
    names = header.select("file_name", F.posexplode(F.split("body", ";", -1)).alias("pos", "raw_name"))
    return names.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                        cleanse_name_col(F.col("raw_name")).alias("cleansed"),
                        squash_name_col(F.col("raw_name")).alias("squashed"))


def sales_file_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files grouped by cleansed header layout, so reordered files are seen at once."""
    lines = sales_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"))
    layouts = file_layouts(lines).select("file_name", F.col("names").alias("layout"))
    joined = per_file.join(layouts, "file_name")
    return joined.groupBy("layout").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("data_lines").cast("bigint").alias("data_lines"),
                                        F.min("file_name").alias("first_file"))


def sales_file_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of every delivered file, to find those that would load as text."""
    return detect_column_types(sales_lines(spark, data_dir))


def sales_date_text_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every distinct sale-date text parses, with the number of lines carrying it."""
    classified = classify_lines(sales_lines(spark, data_dir))
    data = classified.where(F.col("status").isin(KEPT, REJECTED) & F.col("date_text").isNotNull())
    counts = data.groupBy("date_text").agg(F.count(F.lit(1)).alias("lines"))
    parsed = F.when(~is_blank("date_text"), parse_day_month_year("date_text"))
    return counts.select("date_text", parsed.alias("data_venda"),
                         (is_blank("date_text") | parsed.isNotNull()).alias("valid"), "lines")


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per delivered file: read, kept, rejected by reason, ignored."""
    c = classify_lines(sales_lines(spark, data_dir))
    status, reason = F.col("status"), F.col("reason")

    def n(cond):
        return F.count(F.when(cond, 1))

    record = F.struct(*SALE_COLUMNS)
    return c.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        n(status == KEPT).alias("kept"),
        n(reason == "fields").alias("rejected_fields"),
        n(reason == "integer").alias("rejected_integer"),
        n(reason == "date").alias("rejected_date"),
        n(status == IGNORED).alias("ignored"),
        F.count_distinct(F.when(status == KEPT, record)).alias("distinct_kept"))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records kept from two or more different files (e.g. resent batches)."""
    kept = classify_lines(sales_lines(spark, data_dir)).where(F.col("status") == KEPT)
    per_file = kept.groupBy(*SALE_COLUMNS, "file_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("files"),
                                              F.sum("n").cast("bigint").alias("copies"))
    return out.where(F.col("files") >= 2)


def late_sales_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept sales dated outside the year their file is named for."""
    kept = classify_lines(sales_lines(spark, data_dir)).where(
        (F.col("status") == KEPT) & F.col("data_venda").isNotNull())
    tagged = kept.select("file_name", file_year("file_name").alias("file_year"),
                         F.year("data_venda").cast("int").alias("sale_year"))
    late = tagged.where(~F.col("sale_year").eqNullSafe(F.col("file_year")))
    return late.groupBy("file_name", "file_year", "sale_year").agg(F.count(F.lit(1)).alias("rows"))


# -- equivalent SQL (DuckDB dialect, over a view named sales_csv_lines) ----------

# Unicode white space plus U+001C..U+001F, in RE2 syntax.
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}\x{1c}-\x{1f}]"


def _trim(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _cleanse(x: str) -> str:
    c = "regexp_replace(lower(" + _trim(x) + "), '[^a-z0-9_]', '_', 'g')"
    return f"CASE WHEN {c} = '_id_marca' THEN 'id_marca' ELSE {c} END"


def _blank(x: str) -> str:
    return f"regexp_full_match({x}, '{_WS}*')"


def _int_ok(x: str) -> str:
    t = _trim(x)
    return (f"({_blank(x)} OR (regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND coalesce(TRY_CAST({t} AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))")


def _date(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _field(c: str) -> str:
    return f"fields[list_position(names, '{c}')]"


CLASSIFIED_LINES_SQL = f"""
WITH hdr AS (
  SELECT file_name, list_transform(string_split(body, ';'), lambda x: {_cleanse('x')}) AS names
  FROM sales_csv_lines WHERE line_no = 1),
lay AS (
  SELECT *, len(names) = 6 AND len(list_distinct(names)) = 6
            AND list_has_all(names, ['id_marca','marca','id_linha','linha','data_venda','qtd_venda']) AS layout_ok
  FROM hdr),
l AS (
  SELECT s.*, string_split(s.body, ';') AS fields, lay.names, coalesce(lay.layout_ok, false) AS layout_ok
  FROM sales_csv_lines s LEFT JOIN lay USING (file_name)),
t AS (
  SELECT *, layout_ok AND len(fields) = 6 AS shape_ok,
         coalesce(list_transform(fields, lambda x: {_cleanse('x')}) = names, false) AS rep
  FROM l),
u AS (
  SELECT *,
    CASE WHEN shape_ok THEN {_field('data_venda')} END AS date_text,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN {_blank('body')} OR rep THEN 'ignored'
         WHEN NOT shape_ok THEN 'rejected'
         WHEN NOT ({_int_ok(_field('id_marca'))} AND {_int_ok(_field('id_linha'))} AND {_int_ok(_field('qtd_venda'))}) THEN 'rejected'
         WHEN NOT ({_blank(_field('data_venda'))} OR {_date(_field('data_venda'))} IS NOT NULL) THEN 'rejected'
         ELSE 'kept' END AS status,
    CASE WHEN line_no = 1 OR {_blank('body')} OR rep THEN NULL
         WHEN NOT shape_ok THEN 'fields'
         WHEN NOT ({_int_ok(_field('id_marca'))} AND {_int_ok(_field('id_linha'))} AND {_int_ok(_field('qtd_venda'))}) THEN 'integer'
         WHEN NOT ({_blank(_field('data_venda'))} OR {_date(_field('data_venda'))} IS NOT NULL) THEN 'date' END AS reason
  FROM t)
SELECT file_name, line_no, body, arrived_at, status, reason, date_text,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('id_marca'))} THEN CAST({_trim(_field('id_marca'))} AS BIGINT) END AS id_marca,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('marca'))} THEN {_field('marca')} END AS marca,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('id_linha'))} THEN CAST({_trim(_field('id_linha'))} AS BIGINT) END AS id_linha,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('linha'))} THEN {_field('linha')} END AS linha,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('data_venda'))} THEN {_date(_field('data_venda'))} END AS data_venda,
  CASE WHEN status = 'kept' AND NOT {_blank(_field('qtd_venda'))} THEN CAST({_trim(_field('qtd_venda'))} AS BIGINT) END AS qtd_venda
FROM u
"""

SALES_CLEANSE_LOAD_SQL = f"""
SELECT DISTINCT id_marca, marca, id_linha, linha, data_venda, qtd_venda
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'
"""

SALES_REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, body, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'rejected'
"""

FILE_QUALITY_REPORT_SQL = f"""
SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'kept') AS kept,
       count(*) FILTER (WHERE reason = 'fields') AS rejected_fields,
       count(*) FILTER (WHERE reason = 'integer') AS rejected_integer,
       count(*) FILTER (WHERE reason = 'date') AS rejected_date,
       count(*) FILTER (WHERE status = 'ignored') AS ignored,
       count(DISTINCT CASE WHEN status = 'kept' THEN row(id_marca, marca, id_linha, linha, data_venda, qtd_venda) END) AS distinct_kept
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""

CROSS_FILE_DUPLICATES_SQL = f"""
SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda,
       count(DISTINCT file_name) AS files, count(*) AS copies
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept'
GROUP BY ALL HAVING count(DISTINCT file_name) >= 2
"""

LATE_SALES_IN_FILES_SQL = f"""
SELECT file_name, TRY_CAST(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), 'vendas_([0-9]{{4}})', 1) AS INTEGER) AS file_year,
       CAST(year(data_venda) AS INTEGER) AS sale_year, count(*) AS rows
FROM ({CLASSIFIED_LINES_SQL}) WHERE status = 'kept' AND data_venda IS NOT NULL
GROUP BY 1, 2, 3 HAVING sale_year IS DISTINCT FROM file_year
"""

SALES_DATE_TEXT_PARSING_SQL = f"""
SELECT date_text,
       CASE WHEN NOT {_blank('date_text')} THEN {_date('date_text')} END AS data_venda,
       {_blank('date_text')} OR {_date('date_text')} IS NOT NULL AS valid,
       count(*) AS lines
FROM ({CLASSIFIED_LINES_SQL}) WHERE status IN ('kept', 'rejected') AND date_text IS NOT NULL
GROUP BY 1, 2, 3
"""

SALES_HEADER_NAMES_SQL = f"""
SELECT file_name, CAST(pos AS INTEGER) AS position, raw_name,
       {_cleanse('raw_name')} AS cleansed, lower(replace(raw_name, ' ', '')) AS squashed
FROM (SELECT file_name, unnest(string_split(body, ';')) AS raw_name,
             unnest(range(1, len(string_split(body, ';')) + 1)) AS pos
      FROM sales_csv_lines WHERE line_no = 1)
"""

SALES_FILE_TYPE_DETECTION_SQL = f"""
WITH hdr AS (
  SELECT file_name, list_transform(string_split(body, ';'), lambda x: {_cleanse('x')}) AS names
  FROM sales_csv_lines WHERE line_no = 1),
cols AS (SELECT file_name, unnest(range(1, len(names) + 1)) AS pos, unnest(names) AS column_name FROM hdr),
body AS (
  SELECT file_name, names, string_split(body, ';') AS fields
  FROM sales_csv_lines JOIN hdr USING (file_name) WHERE line_no > 1),
vals AS (
  SELECT file_name, unnest(range(1, len(fields) + 1)) AS pos, unnest(list_transform(fields, lambda x: {_trim('x')})) AS v
  FROM body WHERE len(fields) = len(names) AND list_transform(fields, lambda x: {_cleanse('x')}) <> names),
forms AS (
  SELECT file_name, pos, CASE
    WHEN v = '' THEN NULL
    WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 'i'
    WHEN regexp_full_match(v, '[+-]?[0-9]+[.][0-9]+') THEN 'f'
    WHEN {_date('v')} IS NOT NULL THEN 'd' ELSE 't' END AS form
  FROM vals),
n AS (
  SELECT file_name, CAST(pos AS INTEGER) AS position, any_value(column_name) AS column_name,
         count(*) FILTER (WHERE form = 'i') AS integers, count(*) FILTER (WHERE form = 'f') AS decimals,
         count(*) FILTER (WHERE form = 'd') AS dates, count(*) FILTER (WHERE form = 't') AS texts
  FROM cols LEFT JOIN forms USING (file_name, pos) GROUP BY 1, 2)
SELECT *, CASE WHEN integers + decimals + dates + texts = 0 THEN 'string' WHEN decimals + dates + texts = 0 THEN 'bigint'
               WHEN dates + texts = 0 THEN 'double' WHEN integers + decimals + texts = 0 THEN 'date' ELSE 'string' END AS detected_type
FROM n
"""

SALES_FILE_HEADER_LAYOUTS_SQL = f"""
WITH f AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM sales_csv_lines GROUP BY 1),
     h AS (SELECT file_name, list_transform(string_split(body, ';'), lambda x: {_cleanse('x')}) AS layout
           FROM sales_csv_lines WHERE line_no = 1)
SELECT layout, count(*) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines, min(file_name) AS first_file
FROM f JOIN h USING (file_name) GROUP BY layout
"""


# -- script-style load straight from delimited files --------------------------------

def job_script_load(spark: SparkSession, paths: list[str], table: str) -> list[dict]:
    """Load files one after another (first overwrites, the rest append), then dedup in place.

    Each file is read as text and goes through the same rules as every other
    load: fields by the file's own header, labels exactly as delivered, and no
    line with a bad number or date. Returns the audit of every write, each
    counted after the write.
    """
    audit = []
    for step, path in enumerate(paths, start=1):
        batch = kept_records(classify_lines(scan_sales_files(spark, path))).to(SALE_RECORD)
        (write_overwrite if step == 1 else write_append)(batch, table)
        rows, cols = table_size(spark, table)
        audit.append({"step": step, "year": None, "action": "overwrite" if step == 1 else "append",
                      "table_rows": rows, "table_columns": cols})
    rewrite_in_place(spark, table, dedup_by_sale_key)
    rows, cols = table_size(spark, table)
    audit.append({"step": len(audit) + 1, "year": None, "action": "dedup", "table_rows": rows,
                  "table_columns": cols})
    return audit

SALES_SUMMARIES_BUILD_SQL = """
SELECT 'mes_ano' AS summary, NULL::VARCHAR AS marca, NULL::VARCHAR AS linha, year(data_venda) AS ano,
       month(data_venda) AS mes, count(qtd_venda) AS total_vendas FROM sale_records GROUP BY 4, 5
UNION ALL SELECT 'marca_linha', marca, linha, NULL::BIGINT, NULL::BIGINT, count(qtd_venda) FROM sale_records GROUP BY 2, 3
UNION ALL SELECT 'marca_ano_mes', marca, NULL, year(data_venda), month(data_venda), count(qtd_venda)
          FROM sale_records GROUP BY 2, 4, 5
UNION ALL SELECT 'linha_ano_mes', NULL, linha, year(data_venda), month(data_venda), count(qtd_venda)
          FROM sale_records GROUP BY 3, 4, 5
"""


FILE_ARRIVAL_DELAY_SQL = f"""
SELECT file_name, min(arrived_at) AS arrived_at, count(*) FILTER (WHERE status = 'kept') AS kept,
       min(data_venda) AS first_sale, max(data_venda) AS last_sale,
       CAST(date_diff('day', max(data_venda), CAST(timezone('UTC', min(arrived_at)) AS DATE)) AS INTEGER) AS delay_days
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""


def file_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each delivered file arrived: its sale-date span and days from last sale to arrival.

    Counts kept lines; dates come from kept lines with a date. A file that
    arrives long after its last sale points at a delayed or resent delivery.
    """
    c = classify_lines(sales_lines(spark, data_dir))
    kept = F.col("status") == KEPT
    out = c.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.when(kept, 1)).alias("kept"),
        F.min("data_venda").alias("first_sale"), F.max("data_venda").alias("last_sale"))
    delay = F.datediff(utc_day("arrived_at"), F.col("last_sale")).cast("int")
    return out.withColumn("delay_days", delay)
