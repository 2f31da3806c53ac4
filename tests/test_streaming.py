"""Library streams on small made-up deliveries: restart, late side output, first copies only."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from salespulse.schemas import POST
from salespulse.streaming import posts as SP


def _post(pid, created, fetched, text, repost=False, lang="pt", name="Ana"):
    user = (1, "ana", name, None, None)
    return (pid, text, lang, created, None, 0, 0, user, None, None, (99,) if repost else None, fetched)


T0 = dt.datetime(2019, 12, 1, 10, 5, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)

# Made-up deliveries: post 1 is first fetched on time and again later, post 2 is first fetched
# 30 hours late, post 3 is a repost naming the brand, post 4 arrives only in the second file.
FIRST = [_post(1, T0, T0 + H, "adoro Orvalha"), _post(2, T0, T0 + 30 * H, "Orvalha #promo"),
         _post(3, T0 + H, T0 + 2 * H, "RT @x: Orvalha", repost=True)]
SECOND = [_post(1, T0, T0 + 40 * H, "adoro Orvalha"), _post(4, T0 + 2 * H, T0 + 3 * H, "sem marca")]


def _land(spark, landing, rows, k):
    path = f"{landing}/{k:03d}"
    spark.createDataFrame(rows, POST).coalesce(1).write.parquet(path + "_tmp")
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(path + "_tmp")
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for st in fs.listStatus(fs_path):
        if st.getPath().getName().endswith(".parquet"):
            target = jvm.org.apache.hadoop.fs.Path(f"{landing}/{k:03d}.parquet")
            fs.rename(st.getPath(), target)
            fs.setTimes(target, int(time.time() * 1000) + k * 1000, -1)


def test_hourly_mentions_with_restart_and_late_side_output(spark, tmp_path):
    landing, out, late, ckpt = (str(tmp_path / n) for n in ("landing", "out", "late", "ckpt"))
    _land(spark, landing, FIRST, 1)
    SP.run_hourly_mentions(spark, landing, out, late, ckpt, "Orvalha")
    _land(spark, landing, SECOND, 2)
    SP.run_hourly_mentions(spark, landing, out, late, ckpt, "Orvalha")
    got = {r["hour_start"].replace(tzinfo=None): (r["posts"], r["brand_posts"])
           for r in SP.hourly_mentions(spark, out).collect()}
    h10, h11, h12 = (dt.datetime(2019, 12, 1, h) for h in (10, 11, 12))
    assert got == {h10: (1, 1), h11: (1, 1), h12: (1, 0)}
    assert sorted(r["id"] for r in spark.read.parquet(late).collect()) == [2]


def test_dedup_stream_emits_each_id_once_from_its_first_copy(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(spark, landing, FIRST, 1)
    SP.run_post_dedup(spark, landing, out, ckpt)
    _land(spark, landing, SECOND, 2)
    SP.run_post_dedup(spark, landing, out, ckpt)
    rows = {r["id"]: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["fetched_at"].replace(tzinfo=None) == (T0 + H).replace(tzinfo=None)
    assert rows[3]["is_repost"] and not rows[4]["is_repost"]


def test_replayed_batch_passes_the_same_posts_on_again(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for k, rows in enumerate([FIRST, SECOND], start=1):
        _land(spark, landing, rows, k)
        SP.run_post_dedup(spark, landing, out, ckpt)
    before = sorted(map(tuple, spark.read.parquet(out).collect()))
    # Forget that the last batch was committed, as if the job had died just before.
    last = max((p for p in (tmp_path / "ckpt" / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    last.unlink()
    SP.run_post_dedup(spark, landing, out, ckpt)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == before


def test_first_copies_need_no_python(spark):
    posts = spark.createDataFrame(FIRST + SECOND, POST).select("id", "fetched_at", "full_text")
    first = SP.first_copies(posts)
    assert "Python" not in first._jdf.queryExecution().executedPlan().toString().replace("applySchemaToPythonRDD", "")
    assert sorted(r["id"] for r in first.collect()) == [1, 2, 3, 4]


def test_search_export_takes_original_matches_once(spark, tmp_path):
    from salespulse.schemas import POST_STREAM_EXPORT
    from salespulse.sinks.tables import read_export_csv
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    _land(spark, landing, FIRST, 1)
    SP.run_search_export(spark, landing, out, ckpt, "Orvalha", None, "pt")
    _land(spark, landing, SECOND, 2)
    SP.run_search_export(spark, landing, out, ckpt, "Orvalha", None, "pt")
    got = sorted((r["ID"], r["TweetText"]) for r in read_export_csv(spark, out, POST_STREAM_EXPORT).collect())
    assert got == [(1, "adoro Orvalha"), (2, "Orvalha #promo")]
