"""Laws: results do not depend on partitioning; dedups are idempotent; summaries add up."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salespulse.operators.cleanse import classify_lines, kept_records
from salespulse.operators.dedup import dedup_by_sale_key, distinct_rows
from salespulse.operators.summaries import all_summaries
from salespulse.schemas import SALE_COLUMNS

from .conftest import dataset, rows_of


def _lines(spark):
    return spark.read.parquet(os.path.join(dataset("odd"), "sales_csv_lines.parquet"))


def test_classification_ignores_partitioning(spark):
    lines = _lines(spark)
    a = rows_of(classify_lines(lines).select("file_name", "line_no", "status", "reason", *SALE_COLUMNS))
    shuffled = lines.repartition(7, F.rand(3))
    b = rows_of(classify_lines(shuffled).select("file_name", "line_no", "status", "reason", *SALE_COLUMNS))
    assert a == b


def test_dedups_are_idempotent(spark):
    sales = spark.read.parquet(os.path.join(dataset("odd"), "sale_records.parquet"))
    once = dedup_by_sale_key(sales)
    assert rows_of(dedup_by_sale_key(once)) == rows_of(once)
    d = distinct_rows(sales)
    assert rows_of(distinct_rows(d)) == rows_of(d)
    assert d.count() == sales.distinct().count()


# Made-up sales rows: small id and label pools so keys collide, nulls included.
row = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.sampled_from([None, "ALFA", "alfa", "ALFA "]),
                st.one_of(st.none(), st.integers(1, 2)), st.sampled_from([None, "CABELOS", "PERFUMARIA"]),
                st.one_of(st.none(), st.dates()), st.one_of(st.none(), st.integers(-2, 3)))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=40))
def test_summaries_add_up_and_dedup_keeps_one_per_key(spark, rows):
    df = spark.createDataFrame(rows, "id_marca long, marca string, id_linha long, linha string, "
                                     "data_venda date, qtd_venda long")
    total = sum(1 for r in rows if r[5] is not None)
    for part in all_summaries(df).values():
        assert (part.agg(F.sum("total_vendas")).first()[0] or 0) == total
    keys = {(r[0], r[2], r[4], r[5]) for r in rows}
    out = dedup_by_sale_key(df).collect()
    assert len(out) == len(keys)
    for r in out:
        same = [x for x in rows if (x[0], x[2], x[4], x[5]) == (r["id_marca"], r["id_linha"], r["data_venda"], r["qtd_venda"])]
        best = min(same, key=lambda x: (x[1] is None, x[1] or "", x[3] is None, x[3] or ""))
        assert (r["marca"], r["linha"]) == (best[1], best[3])


def test_cleanse_rerun_gives_same_rows(spark):
    lines = _lines(spark)
    a = rows_of(kept_records(classify_lines(lines)).distinct())
    b = rows_of(kept_records(classify_lines(lines)).distinct())
    assert a == b
