"""Physical plans: no Python in hot paths, size-checked broadcasts, pre-shuffle limits, pushdown."""

import contextlib
import io

import pytest

from salespulse.operators.cleanse import classify_lines
from salespulse.operators.dedup import dedup_by_sale_key, latest_copy
from salespulse.plans import sales_reports as R
from salespulse.plans import social as S
from salespulse.sources.tables import post_archive, sale_records, sales_lines

from .conftest import dataset


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def d():
    return dataset("sf0.01")


def test_cleanse_broadcasts_layouts_and_stays_in_the_jvm(spark, d):
    p = plan(classify_lines(sales_lines(spark, d)))
    assert "BroadcastHashJoin" in p
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_dedups_limit_before_the_shuffle(spark, d):
    for df in (dedup_by_sale_key(sale_records(spark, d)), latest_copy(post_archive(spark, d))):
        p = plan(df)
        before, _, after = p.partition("Exchange")
        assert "WindowGroupLimit" in before and "WindowGroupLimit" in after


def test_month_filter_reaches_the_scan(spark, d):
    p = plan(R.top_line_in_month(spark, d))
    assert "GreaterThanOrEqual(data_venda,2019-12-01)" in p and "LessThan(data_venda,2020-01-01)" in p


def test_scans_read_only_needed_columns(spark, d):
    p = plan(R.sales_count_by_month(spark, d))
    assert "ReadSchema: struct<data_venda:date,qtd_venda:bigint>" in p
    p = plan(S.repost_share_by_day(spark, d))
    assert "full_text" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_post_queries_have_no_python(spark, d):
    for q in (S.post_text_cleaning, S.post_mentions_by_day, S.hashtag_counts_by_day, S.original_posts_flat):
        p = plan(q(spark, d))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, q.__name__


def test_search_finds_latest_copies_without_shuffling_texts(spark):
    from salespulse.plans.social import newest_matching_posts
    plan = newest_matching_posts(spark, dataset("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(id", 1)
    assert "full_text" in below and "full_text" not in above
