"""Remove every string of at least ``length`` bytes that the corpus has already had earlier.

Suffixes are sorted only as far as ``length`` bytes, by a radix sort from the most significant digit
on: each pass deals suffixes out by their next digit, and those alone in their group need no further
one. Groups that are still together after ``length`` bytes are exactly the repeated strings. Digits
are compared by 64-bit hashes, as the removal needs equal groups and not their order.

A suffix's first digit is the least of the ``DIGIT``-byte hashes within its ``length`` bytes. Equal
suffixes have equal ones at the same place, and neighbours mostly share theirs, so the first pass
moves one row per run of about 25 suffixes. The second digit is everything that a run covers. Only
runs that share a first digit with a different run are taken apart into single suffixes for the
last pass. Equal suffixes of one batch are told apart before they move, so that a passage found in a
third of all documents is no hot key. Copies of whole documents don't take part.

Order is by ``doc_id``, then by position. Where ids are null or repeated, documents are numbered
first, by id with nulls last and then by text. Null texts are empty. An empty table gives no rows.
Other columns are ignored. Positions and lengths count UTF-8 bytes; a character may be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, join_small, work_dir
from .words import blocks, byte_table, mix, powers, texts_of

DIGIT = 50
# Documents whose lists of positions may be broadcast; with more, texts are shuffled to them.
MAX_BROADCAST = 1_000_000
_BYTES = byte_table(b"", lower=False)
_LOW = np.uint64((1 << 28) - 1)
_SUFFIXES = "digit long, next long, place long, start int, count int, known boolean"


def _totals(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(len(raw) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up[:-1])]), down


def suffix_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same first digit: text, start, count, first digit and second digit."""
    out = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    digit = min(DIGIT, length)
    for lo, hi in blocks(texts):
        sizes = np.array([len(t) for t in texts[lo:hi]])
        raw = np.frombuffer(b"".join(texts[lo:hi]), np.uint8)
        if len(raw) < length:
            continue
        total, down = _totals(raw)
        hashes = mix((total[digit:] - total[:-digit]) * down[:len(raw) - digit + 1])
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        width, size = length - digit + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        at = (least & _LOW).astype(np.int64)
        whole = np.ones(len(at), bool)
        ends = np.cumsum(sizes)
        for end in ends.tolist():
            whole[max(0, end - length + 1):end] = False
        changes = at[1:] != at[:-1]
        first = np.flatnonzero(whole & np.concatenate([[True], changes | ~whole[:-1]]))
        last = np.flatnonzero(whole & np.concatenate([changes | ~whole[1:], [True]]))
        text = np.searchsorted(ends, first, "right")
        covered = mix((total[last + length] - total[first]) * down[first]) + (at[first] - first).astype(np.uint64)
        for column, new in zip(out, (text + lo, first - (ends - sizes)[text], last - first + 1, hashes[at[first]], covered)):
            column.append(new)
    return tuple(map(np.concatenate, out))


def _rows(digit, after, place, start, count) -> pa.RecordBatch:
    """Rows for a pass. All but the first of equal ones are known to be repeated, and dealt out at random."""
    order = np.lexsort([start, place, after, digit])
    digit, after, place, start, count = (x[order] for x in (digit, after, place, start, count))
    known = np.zeros(len(digit), bool)
    known[1:] = (digit[1:] == digit[:-1]) & (after[1:] == after[:-1])
    digit = np.where(known, mix(place.astype(np.uint64) * np.uint64(1 << 28) + start.astype(np.uint64)), digit)
    return pa.RecordBatch.from_arrays(
        [pa.array(digit.view(np.int64)), pa.array(after.view(np.int64)), pa.array(place), pa.array(start.astype(np.int32)),
         pa.array(count.astype(np.int32)), pa.array(known)], ["digit", "next", "place", "start", "count", "known"])


def _run_pass(docs: DataFrame, length: int) -> DataFrame:
    """One row per run: whether it is repeated, or may share single suffixes with another (``open``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, count, digit, covered = suffix_runs(texts_of(batch.column(1)), length)
            yield _rows(digit, covered, batch.column(0).to_numpy()[text], start, count)

    group = Window.partitionBy("digit")
    earlier = F.lag("next").over(group.orderBy("next", "place", "start"))
    runs = docs.select("place", "text").mapInArrow(run, _SUFFIXES)
    return (runs.withColumn("known", F.col("known") | F.coalesce(earlier == F.col("next"), F.lit(False)))
            .withColumn("open", ~F.col("known") & (F.min("next").over(group) != F.max("next").over(group)))
            .where("known or open").select("place", "start", "count", "known"))


def _suffix_pass(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The repeated ones among the single suffixes of ``runs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, t)] for t in (np.uint64, np.int64, np.int64)]
            for place, text, own in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2)):
                first, count = (own.values.field(k).to_numpy().astype(np.int64) for k in ("start", "count"))
                start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
                total, down = _totals(np.frombuffer(text, np.uint8))
                for column, new in zip(found, (mix((total[start + length] - total[start]) * down[start]),
                                               np.full(len(start), place), start)):
                    column.append(new)
            digit, place, start = map(np.concatenate, found)
            yield _rows(digit, np.zeros(len(digit), np.uint64), place, start, np.ones(len(digit), np.int64))

    lists = cut_lineage(runs.groupBy("place").agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    rows = join_small(docs.select("place", "text"), lists, "place", max_rows=MAX_BROADCAST).mapInArrow(run, _SUFFIXES)
    number = F.row_number().over(Window.partitionBy("digit").orderBy("place", "start"))
    return rows.withColumn("number", number).where("known or number > 1").select("place", "start", "count")


def _merged(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a document as one, in one list per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, start, end = (batch.column(k).to_numpy() for k in range(3))
            if not len(place):
                continue
            number = np.concatenate([[0], np.cumsum(np.diff(place) != 0)]) << 32
            reached = np.maximum.accumulate(number + end)
            first = np.flatnonzero(np.concatenate([[True], (number + start)[1:] > reached[:-1]]))
            last = np.append(first[1:], len(place)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(place[first]), pa.array(start[first]),
                                              pa.array((reached - number)[last])], ["place", "start", "end"])

    merged = (spans.repartition("place").sortWithinPartitions("place", "start")
              .mapInArrow(run, "place long, start long, end long"))
    return merged.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a number by which documents are ordered: the id itself if it can be."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if dict(docs.dtypes)["doc_id"] in ("bigint", "int") and not (
            texts.groupBy("doc_id").count().where("doc_id is null or count > 1").limit(1).count()):
        return texts.withColumn("place", F.col("doc_id").cast("long"))
    path = work_dir(docs.sparkSession, "numbered-documents")
    ordered = texts.orderBy(F.col("doc_id").isNull(), "doc_id", "text")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_bytes``, the removed ``spans`` (start, end) and what is ``kept``."""
    texts = numbered(docs)
    hashed = texts.select("place", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
                          F.octet_length("text").alias("end")).where(F.col("end") >= length)
    firsts = hashed.groupBy("a", "b").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = cut_lineage(join_small(hashed, cut_lineage(firsts), ["a", "b"]).where("place > first").select("place", "end"))
    distinct = join_small(texts, copies.select("place"), "place", "left_anti", max_rows=MAX_BROADCAST)

    runs = cut_lineage(_run_pass(distinct, length))
    single = _suffix_pass(distinct, runs.where("not known"), length)
    start = F.col("start").cast("long").alias("start")
    spans = (runs.where("known").select("place", "start", "count").union(single)
             .select("place", start, (start + F.col("count") - 1 + length).alias("end"))
             .union(copies.select("place", F.lit(0).cast("long"), F.col("end").cast("long"))))
    removed = cut_lineage(_merged(spans))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, kept = texts_of(batch.column(1)), [], []
            for text, own in zip(texts, batch.column(2).to_pylist()):
                merged: list[dict] = []
                for s in own or []:  # a document's spans may have come in several batches
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
                found.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (join_small(texts, removed, "place", "left", max_rows=MAX_BROADCAST).select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def repeated_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
