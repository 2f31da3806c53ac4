"""Account jobs against SQL and plain Python, and the laws they keep."""

import pytest

from salespulse.plans import accounts as A
from salespulse.plans.workspace import fresh_namespace
from salespulse.sinks.tables import write_overwrite
from salespulse.sources.tables import post_archive, post_labels

from .conftest import assert_same, dataset, duck, rows_of


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_erasure_matches_sql(spark, which):
    assert_same(A.author_erasure(spark, dataset(which)), dataset(which), A.AUTHOR_ERASURE_SQL)


def test_erasing_twice_removes_nothing_more(spark, sf001):
    db, _ = fresh_namespace(spark, "erase_twice")
    posts, labels = f"{db}.posts", f"{db}.labels"
    write_overwrite(post_archive(spark, sf001), posts)
    write_overwrite(post_labels(spark, sf001), labels)
    before = spark.table(posts).count(), spark.table(labels).count()
    report = A.erase_author(spark, posts, labels, A.AUTHOR)[0].collect()
    after = spark.table(posts).count(), spark.table(labels).count()
    assert report and after == (before[0] - sum(r.copies for r in report), before[1] - sum(r.labels for r in report))
    gone = {r.id for r in report}
    assert not any(r.original in gone for r in spark.table(posts).selectExpr("retweeted_status.id AS original").collect())
    assert A.erase_author(spark, posts, labels, A.AUTHOR)[0].count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_partners_match_plain_python(spark, which):
    posts = duck(dataset(which)).execute(
        """SELECT id, "user".id, retweeted_status.id FROM post_archive
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1""").fetchall()
    writer, reach = {i: u for i, u, _ in posts}, {}
    for _, user, original in posts:
        account = writer.get(original)
        if None not in (user, account) and user != account:
            reach.setdefault(account, set()).add(user)
    want, seen = [], set()
    while reach and len(want) < A.PARTNERS:
        best = min(reach, key=lambda a: (-len(reach[a] - seen), a))
        new = reach[best] - seen
        if not new:
            break
        seen |= new
        want.append((len(want) + 1, best, len(new), len(seen)))
    assert sorted(rows_of(A.partner_accounts(spark, dataset(which)))) == want
