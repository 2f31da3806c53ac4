"""Archives give back every page exactly, whole or record by record."""

import glob
import hashlib
import io

import zstandard

from salespulse.llm import web_archive as W

SCHEMA = "page_id long, url string, html string, archive string, frame int"
LONG = "<p>olá</p>\r\n\r\nWARC/1.1\r\n" * 9
PAGES = [(5, "http://a/", LONG), (3, "http://b/ x\r\ny", LONG), (9, None, LONG), (1, "http://c/", "short"), (2, "http://d/", "short"),
         (4, "http://e/", None), (6, "http://f/", ""), (7, "http://g/", "x" * 100), (8, "http://g/", "x" * 100),
         (10, "http://h/", "é" * 50), (11, "http://h/", "é" * 50), (12, "http://i/", "y" * 99), (13, "http://i/", "y" * 99),
         (14, "", "z" * 3_000_000), (8, "http://g/", "x" * 100), (None, "http://j/", LONG)]


def pages(spark):
    return spark.createDataFrame([(*p, "extra", 1) for p in PAGES], SCHEMA).repartition(3)


def want():
    out = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, h in PAGES if i is not None and (h or "").encode() == data)
        refers = first if len(data) >= 100 and page_id != first else None
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    return sorted(out, key=str)


def test_every_page_comes_back(spark, tmp_path):
    pages(spark).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted(map(tuple, W.archived_pages_query(spark, str(tmp_path)).collect()), key=str) == want()


def test_texts_and_single_records(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "archives")
    index = W.write_archives(pages(spark), folder)
    texts = {p: (h or "").encode() for p, _, h in PAGES}
    records = W.read_archives(index, folder).collect()
    assert len(records) == len(PAGES)
    assert all(bytes(r.payload) == texts[r.page_id] for r in records if r.record_type == "response")
    assert {r.url for r in records if r.page_id == 3} == {"http://b/%20x%0D%0Ay"}
    some = W.fetch_records(index.where("page_id in (3, 14, 9)"), folder).collect()
    assert {(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in some} == {
        (3, None, LONG.encode()), (14, None, b"z" * 3_000_000), (9, 3, None)}


def test_archives_are_plain_zstandard(spark, tmp_path):
    folder = str(tmp_path / "archives")
    W.write_archives(pages(spark), folder)
    for name in glob.glob(f"{folder}/*.warc.zst"):
        with open(name, "rb") as f:
            whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        frames = W.ArchiveReader(folder, name.rsplit("/", 1)[1])
        assert whole == b"".join(frames.frame(k) for k in range(len(frames.sizes)))


def test_frames_end_by_size(monkeypatch):
    monkeypatch.setattr(W, "FRAME_BYTES", 10)
    writer = W.ArchiveWriter(io.BytesIO())
    assert [writer.add(b"x" * n) for n in (4, 5, 3, 20, 1)] == [(0, 0), (0, 4), (0, 9), (1, 0), (2, 0)]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert W.archived_pages_query(spark, str(tmp_path)).collect() == []
