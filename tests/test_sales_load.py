"""Sales load and diagnostics against equivalent SQL, plus load laws."""

import pytest
from pyspark.sql import functions as F

from salespulse.plans import sales_load as L

from .conftest import assert_same, dataset, rows_of, sql_rows

CASES = [
    (L.sales_cleanse_load, L.SALES_CLEANSE_LOAD_SQL),
    (L.sales_rejected_lines, L.SALES_REJECTED_LINES_SQL),
    (L.file_quality_report, L.FILE_QUALITY_REPORT_SQL),
    (L.cross_file_duplicates, L.CROSS_FILE_DUPLICATES_SQL),
    (L.late_sales_in_files, L.LATE_SALES_IN_FILES_SQL),
    (L.sales_date_text_parsing, L.SALES_DATE_TEXT_PARSING_SQL),
    (L.sales_header_names, L.SALES_HEADER_NAMES_SQL),
    (L.sales_file_header_layouts, L.SALES_FILE_HEADER_LAYOUTS_SQL),
    (L.sales_summaries_build, L.SALES_SUMMARIES_BUILD_SQL),
    (L.file_arrival_delay, L.FILE_ARRIVAL_DELAY_SQL),
    (L.sales_file_type_detection, L.SALES_FILE_TYPE_DETECTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_matches_sql(spark, query, sql, which):
    d = dataset(which)
    assert_same(query(spark, d), d, sql)


def test_quality_law(spark, odd):
    q = L.file_quality_report(spark, odd)
    bad = q.where(F.col("lines") != 1 + F.col("kept") + F.col("rejected_fields") + F.col("rejected_integer")
                  + F.col("rejected_date") + F.col("ignored"))
    assert bad.count() == 0


def test_audit_rises_to_all_kept_lines(spark, odd):
    audit = L.sales_load_audit(spark, odd).orderBy("step").collect()
    kept = sql_rows(odd, f"SELECT count(*) FROM ({L.CLASSIFIED_LINES_SQL}) WHERE status = 'kept'")
    assert audit[0]["action"] == "overwrite" and all(a["action"] == "append" for a in audit[1:])
    assert [a["table_rows"] for a in audit] == sorted(a["table_rows"] for a in audit)
    assert audit[-1]["table_rows"] == next(iter(kept))[0]
    assert all(a["table_columns"] == 6 for a in audit)


def test_load_dedup_equals_key_dedup_of_kept_lines(spark, sf01):
    got = L.sales_load_dedup(spark, sf01)
    want = f"""
      SELECT id_marca, marca, id_linha, linha, data_venda, qtd_venda FROM (
        SELECT *, row_number() OVER (PARTITION BY id_marca, id_linha, data_venda, qtd_venda
                                     ORDER BY marca ASC NULLS LAST, linha ASC NULLS LAST) AS rn
        FROM ({L.CLASSIFIED_LINES_SQL}) WHERE status = 'kept') WHERE rn = 1"""
    assert_same(got, sf01, want)


def test_merge_adds_exactly_the_missing_records(spark, sf01):
    merged = rows_of(L.sales_staging_merge_new_files(spark, sf01))
    before = sql_rows(sf01, f"""SELECT DISTINCT id_marca, marca, id_linha, linha, data_venda, qtd_venda
        FROM ({L.CLASSIFIED_LINES_SQL}) WHERE status = 'kept' AND arrived_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'""")
    full = sql_rows(sf01, L.SALES_CLEANSE_LOAD_SQL)
    assert max(merged.values(), default=1) == 1
    assert set(merged) | set(before) == set(full)
    assert not set(merged) & set(before)


def test_summaries_build_totals(spark, sf01):
    got = L.sales_summaries_build(spark, sf01)
    totals = {r["summary"]: r["t"] for r in got.groupBy("summary").agg(F.sum("total_vendas").alias("t")).collect()}
    want = next(iter(sql_rows(sf01, "SELECT count(qtd_venda) FROM sale_records")))[0]
    assert set(totals) == {"mes_ano", "marca_linha", "marca_ano_mes", "linha_ano_mes"}
    assert all(v == want for v in totals.values())


def test_audit_counts_years_without_kept_lines(spark):
    from salespulse.operators.cleanse import classify_lines
    from salespulse.plans.sales_load import job_load_by_year
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.schemas import SALES_LINES
    header, good, bad = "ID_MARCA;MARCA;ID_LINHA;LINHA;DATA_VENDA;QTD_VENDA", "1;A;2;B;05/01/2018;3", "x;A;2;B;05/01/2018;3"
    # Made-up deliveries: every line of 2017 is rejected.
    files = {"e/vendas_2017.csv": [header, bad], "e/vendas_2018.csv": [header, good, bad]}
    for wanted, want in ((files, [0, 1]), ({"e/vendas_2017.csv": [header, bad]}, [0])):
        rows = [(f, i, body, None) for f, lines in wanted.items() for i, body in enumerate(lines, 1)]
        db, _ = fresh_namespace(spark, "audit_years")
        audit = job_load_by_year(classify_lines(spark.createDataFrame(rows, SALES_LINES)), f"{db}.staging")
        assert [a["table_rows"] for a in audit] == want


def test_the_whole_file_decides_a_column_type(spark):
    from salespulse.schemas import SALES_LINES
    # A made-up file: the last line turns one column to text, and one value each does not fit its looks.
    rows = ["a;b;c;d;e;f;g", "1; 2.5 ;5/1/2018;1;;9223372036854775807;1", "+2;3;31/12/2019;2; ;9223372036854775808;05/01/2018",
            "a;b;c;d;e;f;g", "1;2", "-3;-.5;29/2/2018;x;;1;"]
    lines = spark.createDataFrame([("f", i, r, None) for i, r in enumerate(rows[:5], 1)] + [("g", 1, "A ;B", None)], SALES_LINES)
    got = lambda df: [tuple(r)[2:] for r in L.detect_column_types(df).where("file_name = 'f'").orderBy("position").collect()]
    assert got(lines) == [("a", 2, 0, 0, 0, "bigint"), ("b", 1, 1, 0, 0, "double"), ("c", 0, 0, 2, 0, "date"),
                          ("d", 2, 0, 0, 0, "bigint"), ("e", 0, 0, 0, 0, "string"), ("f", 1, 0, 0, 1, "string"),
                          ("g", 1, 0, 1, 0, "string")]
    whole = lines.union(spark.createDataFrame([("f", 6, rows[5], None)], SALES_LINES))
    assert [r[-1] for r in got(whole)] == ["bigint", "string", "string", "string", "string", "string", "string"]
    empty = L.detect_column_types(lines).where("file_name = 'g'").orderBy("position").collect()
    assert [(r.column_name, r.detected_type) for r in empty] == [("a", "string"), ("b", "string")]


def test_counted_writes(spark):
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import table_size, write_append, write_counted, write_overwrite
    db, _ = fresh_namespace(spark, "counted")
    writes = [(write_overwrite, 7), (write_append, 0), (write_append, 5)]
    counts = [write_counted(spark.range(n).repartition(3), f"{db}.t", write) for write, n in writes]
    assert counts == [7, 0, 5] and table_size(spark, f"{db}.t") == (12, 1)
