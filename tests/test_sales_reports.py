"""Sales reports against their equivalent SQL on the delivered and the odd tables."""

import pytest

from salespulse.plans import sales_reports as R

from .conftest import assert_same

CASES = [
    (R.sales_count_by_month, R.SALES_COUNT_BY_MONTH_SQL),
    (R.sales_count_by_brand_line, R.SALES_COUNT_BY_BRAND_LINE_SQL),
    (R.sales_count_by_brand_month, R.SALES_COUNT_BY_BRAND_MONTH_SQL),
    (R.sales_count_by_line_month, R.SALES_COUNT_BY_LINE_MONTH_SQL),
    (R.sales_distinct_rows, R.SALES_DISTINCT_ROWS_SQL),
    (R.sales_dedup_by_sale_key, R.SALES_DEDUP_BY_SALE_KEY_SQL),
    (R.duplicate_sale_rows, R.DUPLICATE_SALE_ROWS_SQL),
    (R.line_rank_by_month, R.LINE_RANK_BY_MONTH_SQL),
    (R.top_line_each_month, R.TOP_LINE_EACH_MONTH_SQL),
    (R.top_brand_each_month, R.TOP_BRAND_EACH_MONTH_SQL),
    (R.top_line_in_month, R.TOP_LINE_IN_MONTH_SQL),
    (R.search_terms_for_month, R.SEARCH_TERMS_FOR_MONTH_SQL),
    (R.brand_share_of_month, R.BRAND_SHARE_OF_MONTH_SQL),
    (R.line_share_of_month, R.LINE_SHARE_OF_MONTH_SQL),
    (R.line_month_over_month, R.LINE_MONTH_OVER_MONTH_SQL),
    (R.brand_year_over_year, R.BRAND_YEAR_OVER_YEAR_SQL),
    (R.brand_cumulative_by_month, R.BRAND_CUMULATIVE_BY_MONTH_SQL),
    (R.units_by_line_month, R.UNITS_BY_LINE_MONTH_SQL),
    (R.brand_line_activity_span, R.BRAND_LINE_ACTIVITY_SPAN_SQL),
    (R.line_months_without_sales, R.LINE_MONTHS_WITHOUT_SALES_SQL),
    (R.daily_sales_moving_average, R.DAILY_SALES_MOVING_AVERAGE_SQL),
    (R.sales_by_weekday, R.SALES_BY_WEEKDAY_SQL),
    (R.returns_by_brand_month, R.RETURNS_BY_BRAND_MONTH_SQL),
    (R.brand_label_variants, R.BRAND_LABEL_VARIANTS_SQL),
    (R.label_id_conflicts, R.LABEL_ID_CONFLICTS_SQL),
    (R.sales_null_profile, R.SALES_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, query, sql, which):
    from .conftest import dataset
    d = dataset(which)
    assert_same(query(spark, d), d, sql)
