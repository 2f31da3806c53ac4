"""Staging upkeep against equivalent SQL, and the laws that each job keeps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salespulse.plans import staging_upkeep as U
from salespulse.plans.sales_load import SALES_CLEANSE_LOAD_SQL, STAGING, job_cleanse_load
from salespulse.plans.workspace import fresh_namespace
from salespulse.schemas import SALE_COLUMNS, SALE_RECORD
from salespulse.sinks.versions import VersionedTable
from salespulse.sources.tables import sales_lines

from .conftest import assert_same, dataset, rows_of, sql_rows

CASES = [
    (U.sales_staging_new_column, U.SALES_STAGING_NEW_COLUMN_SQL),
    (U.sales_labels_unified, U.SALES_LABELS_UNIFIED_SQL),
    (U.sales_staging_versions, U.SALES_STAGING_VERSIONS_SQL),
    (U.sales_year_withdrawn, U.SALES_YEAR_WITHDRAWN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upkeep_matches_sql(spark, query, sql, which):
    assert_same(query(spark, dataset(which)), dataset(which), sql)


def test_wider_delivery_with_nothing_old(spark, tmp_path, sf001):
    lines = sales_lines(spark, sf001)
    for name, kept in (("late", lines.where("arrived_at >= '2019-01-01'")), ("early", lines.where("arrived_at < '2019-01-01'"))):
        kept.write.parquet(f"{tmp_path}/{name}/sales_csv_lines.parquet")
        got = U.sales_staging_new_column(spark, f"{tmp_path}/{name}")
        assert got.count() > 0 and got.where(F.col("file_name").isNull() == (name == "late")).count() == 0


def test_labels_are_unified_once(spark):
    # Made-up rows: a tie, an id without labels, and labels without an id.
    rows = [(1, "b", 7, "x"), (1, "a", 7, "x"), (1, None, 7, "X"), (2, None, None, "loose"), (None, "own", 8, "ç"), (None, "own", 8, "c")]
    sales = spark.createDataFrame([(*r, None, 1) for r in rows], SALE_RECORD)
    once = U.unify_labels(sales)
    assert sorted((tuple(r)[:4] for r in once.collect()), key=str) == sorted(
        [(1, "a", 7, "x")] * 3 + [(2, None, None, "loose")] + [(None, "own", 8, "c")] * 2, key=str)
    assert rows_of(U.unify_labels(once)) == rows_of(once)


def test_versions_can_be_read_and_brought_back(spark):
    db, root = fresh_namespace(spark, "versions")
    table = VersionedTable(spark, f"{db}.t", f"{root}/t", SALE_RECORD)
    table.create()
    assert spark.table(f"{db}.t").count() == 0
    rows = spark.createDataFrame([(1, "a", 2, "b", dt.date(2018, 1, 5), n) for n in range(4)], SALE_RECORD)
    assert [table.add(rows.where("qtd_venda < 2")), table.add(rows.where("qtd_venda = 2")), table.replace(rows.limit(0))] == [1, 2, 3]
    assert [table.read(n).count() for n in range(4)] == [0, 2, 3, 0] and spark.table(f"{db}.t").count() == 0
    table.go_back(2)
    assert spark.table(f"{db}.t").schema == SALE_RECORD and spark.table(f"{db}.t").count() == 3
    assert table.add(rows.where("qtd_venda = 3")) == 4 and spark.table(f"{db}.t").count() == 4


def test_stopped_load_changes_nothing(spark, monkeypatch):
    db, root = fresh_namespace(spark, "stopped_load")
    table = VersionedTable(spark, f"{db}.t", f"{root}/t", SALE_RECORD)
    table.create()
    rows = spark.createDataFrame([(1, "a", 2, "b", None, 3)], SALE_RECORD)
    table.add(rows)
    with pytest.raises(Exception, match="made-up failure"):
        table.add(rows.withColumn("marca", F.expr("raise_error('made-up failure')")))
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(table, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        table.add(rows)
    assert (table.current(), table.read().count(), spark.table(f"{db}.t").count()) == (1, 1, 1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_compaction_report(spark, which):
    report = U.sales_staging_compaction(spark, dataset(which))
    assert_same(report.select("ano", "mes", "rows"), dataset(which), U.SALES_STAGING_COMPACTION_SQL)
    assert report.where("files_after <> 1 or files_before < files_after").count() == 0 and report.where("files_before > 1").count() > 0


def test_compaction_keeps_rows_and_later_loads(spark, sf001):
    table, lines = U._fresh_versions(spark, "compact_rows"), sales_lines(spark, sf001)
    U.load_by_arrival_month(table, lines)
    want = sql_rows(sf001, SALES_CLEANSE_LOAD_SQL)
    assert U.compact(table, rows_per_file=50) and rows_of(table.read().select(*SALE_COLUMNS)) == want
    assert table.spark.table(table.name).count() == sum(want.values())
    assert U.month_files(table).where("files > rows div 50 + 1").count() == 0
    assert U.compact(table, rows_per_file=50) == []
    U.load_by_arrival_month(table, lines)
    assert table.read().count() == sum(want.values())


def test_withdrawn_year_can_be_loaded_again(spark, odd):
    db, _ = fresh_namespace(spark, "withdraw")
    table, lines = f"{db}.{STAGING}", sales_lines(spark, odd)
    job_cleanse_load(lines, table)
    full = rows_of(spark.table(table))
    counts = []
    for _ in range(2):
        U.job_withdraw_year(lines, db, 2018)
        counts.append(spark.table(table).count())
    assert counts[0] == counts[1] < sum(full.values())
    names = [t.name for t in spark.catalog.listTables(db) if t.name.startswith("agg_")]
    assert len(names) == 4 and spark.table(f"{db}.agg_vendas_mes_ano").agg(F.sum("total_vendas")).first()[0] == \
        spark.table(table).where("qtd_venda is not null").count()
    job_cleanse_load(lines, table)
    assert rows_of(spark.table(table)) == full


def test_withdrawal_parses_the_lines_once(spark, sf001, monkeypatch):
    from salespulse.plans import sales_load
    parsed = []
    for module in (U, sales_load):
        monkeypatch.setattr(module, "classify_lines", lambda *a, own=module.classify_lines: parsed.append(a) or own(*a))
    assert U.sales_year_withdrawn(spark, sf001).count() > 0 and len(parsed) == 1


def test_loads_compare_the_lines_with_the_table_once(spark, sf001, monkeypatch):
    table, reads = U._fresh_versions(spark, "loads_once"), []
    monkeypatch.setattr(table, "read", lambda *a, own=table.read, **k: reads.append(a) or own(*a, **k))
    assert len(U.load_by_arrival_month(table, sales_lines(spark, sf001))) > 1 and len(reads) == 1
