"""Lagged correlations against SQL and a case worked out by hand."""

import datetime as dt

import pytest

from salespulse.plans import lead_lag as L

from .conftest import assert_same, dataset


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_mentions_before_sales_matches_sql(spark, which):
    assert_same(L.mentions_before_sales(spark, dataset(which)), dataset(which), L.MENTIONS_BEFORE_SALES_SQL)


def test_hand_worked_correlations(spark):
    first, last = dt.date(2020, 2, 27), dt.date(2020, 3, 2)  # five days over a leap day
    day = lambda n: first + dt.timedelta(n)
    # "a" sells twice its mentions two days later; "b" is named equally often every day; "c" is never named.
    named = [("a", day(0), 1), ("a", day(1), 3), ("a", day(2), 2), ("a", day(9), 99)] + [("b", day(n), 4) for n in range(5)]
    sold = [("a", day(2), 2), ("a", day(3), 6), ("a", day(4), 4), ("b", day(1), 5), ("c", day(1), 5)]
    got = L.lagged_correlation(spark.createDataFrame(named, "term string, day date, x long"),
                               spark.createDataFrame(sold, "term string, day date, y long"),
                               spark.createDataFrame([("a",), ("b",), ("c",)], "term string"), first, last, 2).collect()
    found = {(r.term, r.lag): (r.day_pairs, r.correlation) for r in got}
    assert found["a", 2] == (3, pytest.approx(1.0)) and found["a", 0] == (5, pytest.approx(-52 / 68))
    assert all(found[t, lag] == (5 - lag, None) for t in "bc" for lag in range(3))
