"""Repaired lines and resent files against equivalent SQL and small made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salespulse.plans import delivery_repair as D
from salespulse.plans.sales_load import job_cleanse_load
from salespulse.plans.workspace import fresh_namespace
from salespulse.schemas import SALES_LINES

from .conftest import assert_same, dataset

CASES = [(D.sales_rejects_repaired, D.SALES_REJECTS_REPAIRED_SQL), (D.resent_files, D.RESENT_FILES_SQL)]
HEADER = "DATA_VENDA;ID_MARCA;MARCA;ID_LINHA;LINHA;QTD_VENDA"


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_mending_matches_sql(spark, query, sql, which):
    assert_same(query(spark, dataset(which)), dataset(which), sql)


def lines_of(spark, files):
    """Made-up files, the first one delivered first."""
    return spark.createDataFrame([(name, n, body, dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc))
                                  for day, (name, rows) in enumerate(files.items(), 1) for n, body in enumerate(rows, 1)], SALES_LINES)


def test_only_clear_lines_are_repaired(spark):
    good = "5/1/2018;1;2,0;3;L;4"
    bad = ["2018-1-5;1.0;2,0;3;L; 4,00 ", "2018-01-05;1,0;2,0;3;L;4", "2018-2-30;1;A;3;L;4", "5/1/2018;1,5;A;3;L;4", "5/1/2018;1,000;A;3;L;4",
           "5/1/2018;9999999999,0;A;3;L;4", "2018-1-6;1;A;3;L;", "2018-1-6;1;A;3;L", "5/1/2018;x;A;3;L;4,0"]
    lines, (db, _) = lines_of(spark, {"f": [HEADER, good, *bad]}), fresh_namespace(spark, "repairs")
    job_cleanse_load(lines, f"{db}.t", f"{db}.q")
    got = D.job_repair_rejects(lines, f"{db}.t", f"{db}.q").orderBy("line_no").collect()
    assert [(r.line_no, r.data_venda.day, r.marca, r.qtd_venda, r.is_new) for r in got] == [
        (3, 5, "2,0", 4, False), (4, 5, "2,0", 4, False), (9, 6, "A", None, True)]
    assert spark.table(f"{db}.t").count() == 2
    assert sorted(r.line_no for r in spark.table(f"{db}.q").collect()) == [5, 6, 7, 8, 10, 11]


def test_resent_files(spark):
    row = lambda n: f"{n}/1/2018;1;A;3;L;4"
    files = {"z": [HEADER, row(1), row(2), row(3)], "b": [HEADER, row(3), row(3), row(2), row(7), row(8)],
             "a": [HEADER, row(3), row(9), row(10)], "empty": [HEADER, "x"]}
    got = {tuple(r) for r in D.find_resent_files(lines_of(spark, files)).collect()}
    assert got == {("b", "z", 4, 2, 0.5)}


def test_records_are_compared_by_file_number(spark):
    # Made-up files that arrive together: the greater name counts as the later one.
    lines = lines_of(spark, {n: [HEADER, "1/1/2018;1;A;3;L;4"] for n in ("b", "a", "c")}).withColumn("arrived_at", F.lit("2019-01-01").cast("timestamp"))
    found = D.find_resent_files(lines)
    assert "arrived_at" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[:2] for r in found.collect()} == {("b", "a"), ("c", "a"), ("c", "b")}
