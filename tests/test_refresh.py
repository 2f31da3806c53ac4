"""The whole refresh: its posts equal the statement over the raw tables, and a second run changes nothing."""

import pytest

from salespulse.plans import refresh as R
from salespulse.plans.workspace import fresh_namespace
from salespulse.sources.tables import post_archive, sales_lines

from .conftest import assert_same, dataset, rows_of


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_refresh_matches_sql(spark, which):
    assert_same(R.full_refresh_files_to_posts(spark, dataset(which)), dataset(which), R.FULL_REFRESH_SQL)


def test_second_refresh_leaves_the_same_tables(spark, sf001):
    db, root = fresh_namespace(spark, "refresh_twice")
    seen = []
    for _ in range(2):
        R.job_full_refresh(sales_lines(spark, sf001), post_archive(spark, sf001), db, f"{root}/export", 2019, 12)
        seen.append({t.name: rows_of(spark.table(f"{db}.{t.name}")) for t in spark.catalog.listTables(db)})
    assert seen[0] == seen[1] and len(seen[0]) == 8
    audit = spark.table(f"{db}.{R.AUDIT}").orderBy("step").collect()
    assert [(a.table_name, a.table_rows) for a in audit] == [
        (a.table_name, sum(seen[0][a.table_name].values())) for a in audit]
    assert [a.table_columns for a in audit] == [6, 3, 3, 4, 4, 2]


def test_month_without_sales_gives_no_posts(spark, sf001):
    db, root = fresh_namespace(spark, "refresh_empty")
    R.job_full_refresh(sales_lines(spark, sf001), post_archive(spark, sf001), db, f"{root}/export", 2031, 1)
    assert spark.table(f"{db}.{R.POST_TABLE}").count() == 0
