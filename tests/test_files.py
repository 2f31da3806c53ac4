"""Delivered-file readers on hand-made sales files (BOM, CRLF, bad rows)."""

import os
from salespulse.operators.cleanse import classify_lines
from salespulse.operators.summaries import sales_by_line_month

# Made-up sales files: a byte-order mark, CRLF line ends and a stray header space.
Y2017 = ("\ufeffID_MARCA;MARCA;ID_LINHA;LINHA;DATA_VENDA;QTD_VENDA\n"
         "1;ALFA;1;CABELOS;05/01/2017;10\n1;ALFA;1;CABELOS;05/01/2017;10\n"
         "1;ALFA;2;PERFUMARIA;01/02/2017;3\n")
Y2018 = ("ID_MARCA;MARCA;ID_LINHA;LINHA;DATA_VENDA;QTD_VENDA\r\n"
         "1;ALFA;1;CABELOS;05/01/2017;10\r\n2;BETA;2;PERFUMARIA;15/06/2018;7\r\n"
         "2;Beta;2;PERFUMARIA;15/06/2018;7\r\n2;BETA;3;CORPO E BANHO;20/06/2018;\r\n")
Y2019 = ("ID_MARCA ;MARCA;ID_LINHA;LINHA;DATA_VENDA;QTD_VENDA\n"
         "1;ALFA;1;CABELOS;02/12/2019;100\n1;ALFA;2;PERFUMARIA;03/12/2019;1\n"
         "2;BETA;2;PERFUMARIA;04/12/2019;2\n1;ALFA;3;CORPO E BANHO;5/12/2019;1\n"
         "2;BETA;3;CORPO E BANHO;31/12/2019;1\n1;ALFA;1;CABELOS;;4\n"
         "x;ALFA;1;CABELOS;06/12/2019;1\n1;ALFA;1;CABELOS;31/02/2019;1\n1;ALFA;1\n")


def _write(tmp_path):
    paths = []
    for name, text in [("vendas_2017.csv", Y2017), ("vendas_2018.csv", Y2018), ("vendas_2019.csv", Y2019)]:
        p = tmp_path / name
        p.write_bytes(text.encode("utf-8"))
        paths.append(str(p))
    return paths


def test_delivered_files_load_into_a_table(spark, tmp_path):
    from salespulse.plans.sales_load import load_sales_files
    loaded = load_sales_files(spark, _write(tmp_path))
    assert loaded.count() == 11 and loaded.where("marca = 'Beta' and qtd_venda = 7").count() == 1


def test_script_load_appends_then_dedups_in_place(spark, tmp_path):
    from salespulse.plans.sales_load import job_script_load
    from salespulse.plans.workspace import fresh_namespace
    good = [Y2017, Y2018.replace("2;BETA;3;CORPO E BANHO;20/06/2018;\r\n", "")]
    paths = []
    for i, text in enumerate(good):
        p = tmp_path / f"g{i}.csv"
        p.write_bytes(text.encode("utf-8"))
        paths.append(str(p))
    db, _ = fresh_namespace(spark, "script_load")
    audit = job_script_load(spark, paths, f"{db}.staging")
    assert [a["table_rows"] for a in audit] == [3, 6, 3]
    assert all(a["table_columns"] == 6 for a in audit)
    assert spark.table(f"{db}.staging").where("marca = 'BETA'").count() == 1


def test_failed_rewrite_keeps_the_old_table(spark):
    import pytest
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import rewrite_in_place, write_overwrite
    db, _ = fresh_namespace(spark, "rewrite")
    write_overwrite(spark.createDataFrame([(1,), (2,)], "n int"), f"{db}.t")

    def broken(df):
        return df.selectExpr("if(n = 2, raise_error('made-up failure'), n) AS n")

    with pytest.raises(Exception, match="made-up failure"):
        rewrite_in_place(spark, f"{db}.t", broken)
    with pytest.raises(ValueError):
        rewrite_in_place(spark, f"{db}.t", lambda df: df.selectExpr("n", "1 AS m"))
    assert sorted(r["n"] for r in spark.table(f"{db}.t").collect()) == [1, 2]


def test_rewrite_stopped_between_steps_leaves_a_full_table(spark, monkeypatch):
    import pytest
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks import tables
    db, _ = fresh_namespace(spark, "stopped")
    tables.write_overwrite(spark.range(5).toDF("n"), f"{db}.t")

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("_register", "_point_at"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(tables, step, stop)
            tables.rewrite_in_place(spark, f"{db}.t", lambda df: df.where("n > 2"))
        assert spark.table(f"{db}.t").count() == 5
    aside = tables.rewrite_in_place(spark, f"{db}.t", lambda df: df.where("n > 2"))
    assert (spark.table(f"{db}.t").count(), spark.table(aside).count()) == (2, 5)


def test_rewritten_table_can_be_written_again(spark):
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import rewrite_in_place, write_append, write_overwrite
    db, _ = fresh_namespace(spark, "again")
    for _ in range(2):
        write_overwrite(spark.range(5).toDF("n"), f"{db}.t")
        rewrite_in_place(spark, f"{db}.t", lambda df: df.where("n > 2"))
        rewrite_in_place(spark, f"{db}.t", lambda df: df.where("n > 3"))
        write_append(spark.range(2).toDF("n"), f"{db}.t")
        assert sorted(r["n"] for r in spark.table(f"{db}.t").collect()) == [0, 1, 4]


def test_appending_a_new_column_widens_the_table(spark):
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import append_widening, write_overwrite
    db, _ = fresh_namespace(spark, "widen")
    write_overwrite(spark.createDataFrame([(1, "old")], "n int, s string"), f"{db}.t")
    append_widening(spark.createDataFrame([("x", 2)], "added string, n int"), f"{db}.t")
    append_widening(spark.createDataFrame([], "n int, other date"), f"{db}.t")
    assert sorted(map(tuple, spark.table(f"{db}.t").collect())) == [(1, "old", None, None), (2, None, "x", None)]


def test_overwrite_then_appends_audit(spark):
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import table_size, write_append, write_overwrite
    db, _ = fresh_namespace(spark, "audit")
    sizes = []
    for i, n in enumerate([3, 4, 6]):
        df = spark.range(n).toDF("n")
        (write_overwrite if i == 0 else write_append)(df, f"{db}.t")
        sizes.append(table_size(spark, f"{db}.t")[0])
    assert sizes == [3, 7, 13]


def test_script_load_keeps_labels_and_rejects_bad_lines(spark, tmp_path):
    from salespulse.plans.sales_load import job_script_load
    from salespulse.plans.workspace import fresh_namespace
    # A made-up file with a numeric label, a bad id and an impossible date.
    (tmp_path / "vendas_2018.csv").write_text("ID_MARCA;MARCA;ID_LINHA;LINHA;DATA_VENDA;QTD_VENDA\n"
                                              "1;007;2;X;05/01/2018;3\nx3;A;2;X;05/01/2018;3\n1;A;2;X;31/02/2018;3\n")
    db, _ = fresh_namespace(spark, "script_rules")
    job_script_load(spark, [str(tmp_path / "vendas_2018.csv")], f"{db}.staging")
    assert [(r["marca"], r["qtd_venda"]) for r in spark.table(f"{db}.staging").collect()] == [("007", 3)]


def test_relaxed_schema_and_recreated_table(spark):
    from pyspark.sql import types as T
    from salespulse.plans.workspace import fresh_namespace
    from salespulse.sinks.tables import recreate_typed_table, write_overwrite, write_relaxed_schema
    db, _ = fresh_namespace(spark, "relaxed")
    write_overwrite(spark.createDataFrame([(1, "old")], "n int, gone string"), f"{db}.t")
    write_relaxed_schema(spark.createDataFrame([(2, 0.5)], "n int, added double"), f"{db}.t")
    assert [r.asDict() for r in spark.table(f"{db}.t").collect()] == [{"n": 2, "added": 0.5, "gone": None}]
    recreate_typed_table(spark, f"{db}.t", T.StructType([T.StructField("day", T.DateType())]))
    assert spark.table(f"{db}.t").dtypes == [("day", "date")] and spark.table(f"{db}.t").count() == 0


def test_export_round_trips_every_kind_of_text(spark, tmp_path):
    from salespulse.sinks.tables import export_csv, read_export_csv
    texts = ["\\N", None, "", "NULL", "a,b", 'say "hi"', "line\nfeed", "lone\rreturn", "both\r\n", " edges ", "\\", '"', "é😀"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "k string, v string")
    export_csv(rows, str(tmp_path / "out"))
    back = {r["k"]: r["v"] for r in read_export_csv(spark, str(tmp_path / "out"), rows.schema).collect()}
    assert [back[str(i)] for i in range(len(texts))] == texts
