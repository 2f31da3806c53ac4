"""Sentiment, forecast, relevance search and upsert: accuracy, brute force and SQL."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salespulse.plans import insights as I
from salespulse.sources.tables import post_labels

from .conftest import assert_same, dataset, duck


def test_sentiment_held_out_accuracy(spark):
    d = dataset("sf0.1")
    pred = I.post_sentiment_classifier(spark, d)
    truth = post_labels(spark, d).where(F.col("id") % 2 == 1).withColumnRenamed("sentiment", "truth")
    joined = pred.join(truth.select("id", "truth"), "id")
    n = joined.count()
    assert n >= 300
    assert joined.where(F.col("sentiment") == F.col("truth")).count() / n >= 0.75


def test_sentiment_covers_every_original_once_and_is_repeatable(spark):
    d = dataset("sf0.01")
    a = {r["id"]: r["sentiment"] for r in I.post_sentiment_classifier(spark, d).collect()}
    b = {r["id"]: r["sentiment"] for r in I.post_sentiment_classifier(spark, d).collect()}
    originals = duck(d).execute("""SELECT count(*) FROM (SELECT * FROM post_archive QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1) WHERE retweeted_status IS NULL""").fetchone()[0]
    assert len(a) == originals and a == b
    assert set(a.values()) <= {"positivo", "negativo", "neutro"}


def test_sentiment_by_line_month_counts(spark):
    d = dataset("sf0.01")
    got = {(r["linha"], r["ano"], r["mes"]): (r["posts"], r["negative_posts"])
           for r in I.sentiment_by_line_month(spark, d).collect()}
    want = duck(d).execute(r"""
      WITH p AS (SELECT * FROM post_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
           t AS (SELECT DISTINCT id, created_at, unnest(list_transform(
                   regexp_extract_all(full_text, '[\p{L}\p{M}\p{Nd}_]+'), lambda x: lower(x))) AS term
                 FROM p WHERE retweeted_status IS NULL),
           l AS (SELECT DISTINCT linha, lower(replace(linha, ' ', '')) AS term FROM sale_records WHERE linha IS NOT NULL)
      SELECT linha, year(timezone('UTC', created_at)), month(timezone('UTC', created_at)), count(*)
      FROM t JOIN l USING (term) GROUP BY 1, 2, 3""").fetchall()
    assert {k: v[0] for k, v in got.items()} == {(a, b, c): n for a, b, c, n in want}
    assert all(0 <= neg <= n for n, neg in got.values())


def test_forecast_brute_force(spark):
    d = dataset("sf0.01")
    c = duck(d).execute("""SELECT linha, year(data_venda) AS ano, month(data_venda) AS mes, count(qtd_venda) AS n
        FROM sale_records WHERE data_venda IS NOT NULL GROUP BY 1, 2, 3""").df()
    last = duck(d).execute("SELECT max(data_venda) FROM sale_records").fetchone()[0]
    last_idx = last.year * 12 + last.month - 1
    c["idx"] = c["ano"] * 12 + c["mes"] - 1
    want = {}
    for linha, g in c.groupby("linha", dropna=False):
        g = g.set_index("idx").reindex(range(g["idx"].min(), last_idx + 1)).reset_index()
        g["n"], g["mes"] = g["n"].fillna(0), g["idx"] % 12 + 1
        x, y = g["idx"].astype(float), g["n"].astype(float)
        mean = y.mean()
        if len(g) > 1 and x.var() > 0:
            slope = ((x - x.mean()) * (y - mean)).sum() / ((x - x.mean()) ** 2).sum()
            intercept = mean - slope * x.mean()
        else:
            slope, intercept = None, None
        for idx in range(last_idx + 1, last_idx + 4):
            mes = idx % 12 + 1
            trend = mean if slope is None else intercept + slope * idx
            seen = g[g["mes"] == mes]["n"]
            index = (seen.mean() / mean) if (mean > 0 and len(seen)) else 1.0
            key = (None if pd.isna(linha) else linha, idx // 12, mes)
            want[key] = max(0.0, trend * index)
    got = {(r["linha"], r["ano"], r["mes"]): r["forecast_vendas"] for r in I.line_sales_forecast(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_relevance_search_matches_sql(spark, which):
    d = dataset(which)
    assert_same(I.posts_relevance_search(spark, d), d, I.POSTS_RELEVANCE_SEARCH_SQL)


def test_upsert_latest_matches_sql(spark):
    d = dataset("odd")
    assert_same(I.posts_upsert_latest(spark, d), d, I.POSTS_UPSERT_LATEST_SQL)


def test_upsert_is_order_free_and_idempotent(spark, tmp_path):
    import datetime as dt
    # Made-up deliveries: ids fetched several times, across two creation months.
    nov, dec = dt.datetime(2019, 11, 30, 23), dt.datetime(2019, 12, 1, 1)
    rows = [(1, "a", nov, 10), (1, "b", nov, 30), (2, "c", dec, 20), (1, "c", nov, 20), (3, None, dec, 5)]
    df = spark.createDataFrame(rows, "id long, txt string, created_at timestamp, fetched_at long")
    batches = [df.where(F.col("fetched_at") >= 20), df.where(F.col("fetched_at") < 20)]
    for order in (batches + batches[:1], batches[::-1]):
        root = str(tmp_path / f"t{len(order)}")
        for b in order:
            I.upsert_latest(spark, root, b)
        got = sorted((r["id"], r["txt"], r["fetched_at"]) for r in I.read_post_table(spark, root).collect())
        assert got == [(1, "b", 30), (2, "c", 20), (3, None, 5)]


def test_forecast_counts_months_without_sales(spark):
    counts = spark.createDataFrame([("X", 2018, 1, 100, 24216), ("X", 2018, 7, 100, 24222)],
                                   "linha string, ano long, mes long, total_vendas long, idx long")
    rows = I.forecast_line_counts(counts, 24227).collect()
    assert sum(r["forecast_vendas"] for r in rows) < 150


def test_relevance_of_negative_counts_and_ties(spark):
    import datetime as dt
    import math
    now = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up counts: -5 likes count as none, and the equal posts 4 and 5 go by their ids.
    posts = [(1, now, -5, 4), (2, now, -5, 0), (3, now - dt.timedelta(days=7), 0, 4), (4, now, 1, 0), (5, now, 1, 0)]
    found = spark.createDataFrame([(*p, False) for p in posts],
                                  "id long, created_at timestamp, favorite_count long, retweet_count long, is_repost boolean")
    got = [(r.id, r.relevance) for r in I.most_relevant(found, 4).collect()]
    assert [i for i, _ in got] == [1, 3, 5, 4]
    assert [r for _, r in got[:2]] == [pytest.approx(math.log(9)), pytest.approx(math.log(9) - 1)]


def test_archive_is_read_once_for_all_merges(spark, sf001, tmp_path, monkeypatch):
    spark.read.parquet(f"{sf001}/post_archive.parquet").where("fetched_at < '2019-11-07'").write.parquet(f"{tmp_path}/post_archive.parquet")
    read = []
    monkeypatch.setattr(I, "upsert_latest", lambda s, root, batch, own=I.upsert_latest: read.append(batch.inputFiles()) or own(s, root, batch))
    assert I.posts_upsert_latest(spark, str(tmp_path)).count() > 0
    assert len(read) > 1 and not any("post_archive" in f for files in read for f in files)
