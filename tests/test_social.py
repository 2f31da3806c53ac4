"""Post queries against equivalent SQL on the delivered and the odd tables."""

import pytest

from salespulse.plans import social as S

from .conftest import assert_same, dataset

CASES = [
    (S.post_text_cleaning, S.POST_TEXT_CLEANING_SQL),
    (S.original_posts_flat, S.ORIGINAL_POSTS_FLAT_SQL),
    (S.flat_posts_typed_write, S.ORIGINAL_POSTS_FLAT_SQL),
    (S.cleaned_length_histogram, S.CLEANED_LENGTH_HISTOGRAM_SQL),
    (S.post_term_matches, S.POST_TERM_MATCHES_SQL),
    (S.newest_matching_posts, S.NEWEST_MATCHING_POSTS_SQL),
    (S.social_posts_extract, S.SOCIAL_POSTS_EXTRACT_SQL),
    (S.social_posts_load, S.SOCIAL_POSTS_LOAD_SQL),
    (S.post_mentions_by_day, S.POST_MENTIONS_BY_DAY_SQL),
    (S.hashtag_counts_by_day, S.HASHTAG_COUNTS_BY_DAY_SQL),
    (S.top_posting_users, S.TOP_POSTING_USERS_SQL),
    (S.repost_share_by_day, S.REPOST_SHARE_BY_DAY_SQL),
    (S.most_reposted_originals, S.MOST_REPOSTED_ORIGINALS_SQL),
    (S.posts_by_country, S.POSTS_BY_COUNTRY_SQL),
    (S.post_lang_vs_profile_lang, S.POST_LANG_VS_PROFILE_LANG_SQL),
    (S.posts_by_client, S.POSTS_BY_CLIENT_SQL),
    (S.sales_vs_mentions_by_month, S.SALES_VS_MENTIONS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_post_query_matches_sql(spark, query, sql, which):
    d = dataset(which)
    assert_same(query(spark, d), d, sql)


def test_month_without_sales_exports_nothing(spark, tmp_path):
    from salespulse.sources.tables import post_archive, sale_records
    source = dataset("sf0.001")
    sale_records(spark, source).where("data_venda < '2019-12-01'").write.parquet(f"{tmp_path}/sale_records.parquet")
    post_archive(spark, source).write.parquet(f"{tmp_path}/post_archive.parquet")
    assert S.social_posts_extract(spark, str(tmp_path)).count() == 0
    assert S.newest_matching_posts(spark, str(tmp_path)).count() > 0
