"""Estimates stay within their error bounds against exact DuckDB counts."""

import pytest

from salespulse.plans import sales_reports as R
from salespulse.plans import social as S

from .conftest import dataset, duck

LATEST = S.LATEST_POSTS_SQL


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_authors_within_5pct(spark, which):
    d = dataset(which)
    exact = dict(duck(d).execute(f"SELECT {S.UTC_DAY_SQL}, count(DISTINCT \"user\".id) FROM post_archive GROUP BY 1").fetchall())
    got = {r["day"]: r["authors_estimate"] for r in S.approx_distinct_authors_by_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_sale_keys_within_5pct(spark, which):
    d = dataset(which)
    exact = {(a, m): n for a, m, n in duck(d).execute("""
        SELECT year(data_venda), month(data_venda), count(*) FROM (
          SELECT DISTINCT id_marca, id_linha, data_venda, qtd_venda FROM sale_records WHERE data_venda IS NOT NULL)
        GROUP BY 1, 2""").fetchall()}
    got = {(r["ano"], r["mes"]): r["keys_estimate"] for r in R.approx_distinct_sale_keys_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below < (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantity_quantiles_rank_error(spark, which):
    d = dataset(which)
    rows = duck(d).execute("SELECT linha, qtd_venda FROM sale_records WHERE qtd_venda IS NOT NULL").fetchall()
    by_line = {}
    for linha, q in rows:
        by_line.setdefault(linha, []).append(q)
    got = R.approx_quantity_quantiles_by_line(spark, d).collect()
    assert {r["linha"] for r in got} == set(by_line)
    for r in got:
        vals = by_line[r["linha"]]
        assert r["sales"] == len(vals)
        for col, q in [("p01", 0.01), ("p50", 0.5), ("p99", 0.99)]:
            assert r[col] in vals and _rank_ok(vals, r[col], q)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_length_quantiles_rank_error(spark, which):
    d = dataset(which)
    rows = duck(d).execute(f"SELECT lang, length(full_text) FROM {LATEST}").fetchall()
    by_lang = {}
    for lang, n in rows:
        by_lang.setdefault(lang, []).append(n)
    got = S.approx_text_length_quantiles(spark, d).collect()
    assert {r["lang"] for r in got} == set(by_lang)
    for r in got:
        vals = by_lang[r["lang"]]
        assert r["posts"] == len(vals)
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert r[col] in vals and _rank_ok(vals, r[col], q)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_hashtags_bounds(spark, which):
    d = dataset(which)
    con = duck(d)
    n_posts = con.execute(f"SELECT count(*) FROM {LATEST}").fetchone()[0]
    exact = dict(con.execute(rf"""SELECT hashtag, count(*) FROM (
        SELECT DISTINCT id, unnest(list_transform(regexp_extract_all(full_text, '#([\p{{L}}\p{{M}}\p{{Nd}}_]+)', 1),
                                                  lambda t: lower(t))) AS hashtag FROM {LATEST}) GROUP BY 1""".replace("{{", "{").replace("}}", "}")).fetchall())
    got = S.approx_top_hashtags(spark, d).collect()
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for r in got:
        assert abs(r["posts_estimate"] - exact[r["hashtag"]]) <= 0.001 * n_posts
        assert exact[r["hashtag"]] >= twentieth - 0.002 * n_posts
