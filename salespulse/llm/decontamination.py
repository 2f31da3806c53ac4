"""Find benchmark passages in training documents with suffix arrays, and drop what holds them.

Each task treats the documents of an Arrow batch as one shard. It builds a suffix array over
the shard's words, ordered by the first ``window`` words, and binary-searches every suffix of
every benchmark item in it. Only suffixes whose opening words also open a benchmark suffix
enter the array: no other can match. Matching neighbours join into the longest verbatim matches.

Items come in blocks of a bounded size, one broadcast and one search each, so a benchmark of
any length works. The documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
of fewer than ``window`` words is one shorter window. Null or wordless texts and items match
nothing. Repeated rows each get the same result. Matches of an item without an id count as hits,
with a null ``item_id``. Other columns are ignored or carried along, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, in_parts, texts_of, window_hashes, word_hashes

# Benchmark text broadcast at a time.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = np.uint64(24)
_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_SCHEMA = "n_words long, n_hit long, matches array<struct<item_id: string, start: long, length: long>>"


class TestSuffixes:
    """Every window of a block of benchmark items, as rows of word hashes."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[bytes], window: int):
        words, first = word_hashes(texts, ALPHANUMERIC)
        size = np.minimum(np.diff(first), window)
        count = np.where(size > 0, np.diff(first) - size + 1, 0)
        self.ids, self.window = ids, window
        self.item = np.repeat(np.arange(len(ids)), count)
        self.at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.size = size[self.item]
        grid = (first[self.item] + self.at)[:, None] + np.arange(window)
        padded = np.concatenate([words, np.zeros(window, np.uint64)])
        self.rows = np.where(np.arange(window) < self.size[:, None], padded[grid], np.uint64(0))
        self.opening = int(min(3, self.size.min())) if len(self.size) else 0
        self.known = np.zeros(1 << int(_FILTER_BITS), bool)
        if self.opening:
            flat = self.rows[:, :self.opening].reshape(-1)
            self.known[window_hashes(flat, self.opening)[::self.opening] >> (np.uint64(64) - _FILTER_BITS)] = True


def suffix_array(words: np.ndarray, first: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the suffixes that may match, in order of their first words, and those words."""
    end = np.repeat(first[1:], np.diff(first))
    opens = tests.known[window_hashes(words, tests.opening) >> (np.uint64(64) - _FILTER_BITS)]
    at = np.flatnonzero(opens)
    at = at[at + tests.opening <= end[at]]
    grid = at[:, None] + np.arange(tests.window)
    padded = np.concatenate([words, np.zeros(tests.window, np.uint64)])
    rows = np.where(grid < end[at][:, None], padded[grid], np.uint64(0))
    order = np.lexsort(rows.T[::-1])
    return at[order], rows[order]


def binary_search(rows: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """For each test suffix, the first row not before it (``after``: the first row beyond its matches)."""
    low, high = np.zeros(len(tests.rows), np.int64), np.full(len(tests.rows), len(rows), np.int64)
    inside = np.arange(tests.window) < tests.size[:, None]
    each = np.arange(len(tests.rows))
    for _ in range(len(rows).bit_length()):
        middle = np.minimum((low + high) // 2, len(rows) - 1)
        found = rows[middle]
        differs = (found != tests.rows) & inside
        k = differs.argmax(1)
        less = np.where(differs[each, k], found[each, k] < tests.rows[each, k], after)
        open_ = low < high
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def find_matches(texts: list[bytes], tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """First-word index of each text, and the longest matches as rows (item, start, length), by start."""
    words, first = word_hashes(texts, ALPHANUMERIC)
    none = np.zeros((0, 3), np.int64)
    if not tests.opening or len(words) < tests.opening:
        return first, none
    at, rows = suffix_array(words, first, tests)
    if not len(at):
        return first, none
    low, high = binary_search(rows, tests, False), binary_search(rows, tests, True)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    if not len(which):
        return first, none
    start = at[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    item, shift, size = tests.item[which], start - tests.at[which], tests.size[which]
    order = np.lexsort([start, shift, item])
    item, shift, start, size = (x[order] for x in (item, shift, start, size))
    text = np.searchsorted(first, start, "right")
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(start) != 1) | (np.diff(text) != 0)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(new)) - 1
    found = np.stack([item[begin], start[begin], start[last] + size[last] - start[begin]], 1)
    return first, found[np.argsort(found[:, 1], kind="stable")]


def _search(tests: TestSuffixes, texts: list[bytes]) -> list[list[dict]]:
    first, found = find_matches(texts, tests)
    out: list[list[dict]] = [[] for _ in texts]
    owner = np.searchsorted(first, found[:, 1], "right") - 1
    for text, (item, start, length) in zip(owner.tolist(), found.tolist()):
        out[text].append({"item_id": tests.ids[item], "start": start - int(first[text]), "length": length})
    return out


def _covered(matches: list[dict]) -> int:
    total = reached = 0
    for m in sorted(matches, key=lambda m: m["start"]):
        end = m["start"] + m["length"]
        total += max(0, end - max(reached, m["start"]))
        reached = max(reached, end)
    return total


def _test_blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcasts that together hold every item; each block's text is about ``BLOCK_BYTES`` long."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    parts = (items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect() for k in range(n))
    return [spark.sparkContext.broadcast(TestSuffixes([r[0] for r in p], [r[1].encode() for r in p], window))
            for p in parts]


def _mapper(tests: list, text_at: int, emit: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text_at):
            texts = texts_of(batch.column(text_at))
            matches: list[list[dict]] = [[] for _ in texts]
            for block in tests:
                for own, more in zip(matches, _search(block.value, texts)):
                    own.extend(more)
            yield emit(batch, texts, matches)
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document row: ``doc_id``, its words, the words inside matches, and the longest matches.

    A match has the benchmark's ``item_id``, the first matching word and the number of words.
    """
    def emit(batch, texts, matches):
        _, first = word_hashes(texts, ALPHANUMERIC)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), pa.array(map(_covered, matches), pa.int64()),
             pa.array(matches, pa.list_(_MATCH))], ["doc_id", "n_words", "n_hit", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _mapper(_test_blocks(benchmark, window), 1, emit), f"doc_id {kind}, {_SCHEMA}")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark match, with all their columns."""
    def emit(batch, texts, matches):
        return batch.filter(pa.array([not m for m in matches], pa.bool_()))

    return docs.mapInArrow(_mapper(_test_blocks(benchmark, window), docs.columns.index("text"), emit), docs.schema)


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_max("matches.length").alias("longest_match"))
