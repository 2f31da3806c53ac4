"""Find passages of ``length`` or more words that documents share, word for word or nearly so.

Tokens are hashes of five words. Under each of ``HASHES`` hash functions, a compact window is the widest
stretch of a document in which one token is the least: all subsequences around that token within it
have the same min-hash. The windows are read off a Cartesian tree over the tokens that are least in
some stretch as long as a passage. Windows with the same least token are joined with the first of
them, and also with the first that has the same surroundings: an unrelated document that holds the
phrase earlier hides no other. A passage in a third of all documents makes as many links as documents,
not pairs. Where the surroundings are equal word for word, or the windows of enough hash functions
overlap on both sides, the words of both documents are compared. Added or left-out words shift what
follows, so windows whose shifts differ by up to ``DRIFT`` words count together.

Words lie between white space, A-Z lower-cased. Null and short texts have no passages. Documents are
ordered by ``doc_id``; where ids are null or repeated, nulls come last and texts break ties. Repeated
rows are documents that share all their text. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, join_small
from .repeated_strings import MAX_BROADCAST, numbered
from .words import SPACED, blocks, mix, powers, texts_of, window_hashes, word_hashes

TOKEN = 5
HASHES = 4
# Text whose windows are found together.
BLOCK_BYTES = 1 << 20
# Hash functions whose windows must overlap.
ENOUGH = 2
# Stretches of words around a least token, a fifth of a passage apart, one of which every passage holds whole.
STEPS = 5
# Words that may be added or left out at one place, and the widest range of shifts compared together.
DRIFT = 5
BAND = 64
# Bytes that a hash of surroundings keeps. Every window carries several, and most of what is shuffled are these.
NEAR_BYTES = 3
_LOW = np.uint64((1 << 28) - 1)


def cartesian_bounds(values: list[int], at: list[int], start: int, end: int) -> tuple[list[int], list[int]]:
    """For each position, the first and last that its value is the least up to, by a stack of the tree's right edge."""
    first, last, stack = [0] * len(at), [end - 1] * len(at), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            last[stack.pop()] = at[i] - 1
        first[i] = at[stack[-1]] + 1 if stack else start
        stack.append(i)
    return first, last


def surroundings(words: np.ndarray, tokens: np.ndarray, length: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function that describes what stands around tokens, given their texts' first and end word.

    Its columns are 24-bit hashes of ``STEPS`` stretches of words, and the least token of half a passage before
    and after, which small edits seldom change. 0 stands for a stretch that the text does not hold whole.
    """
    width, step = length - TOKEN + 1, max(1, length // STEPS)
    up, down = powers(len(words) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    half = max(1, width // 2)
    short = lambda h: np.maximum(h >> np.uint64(64 - 8 * NEAR_BYTES), np.uint64(1))
    least = np.lib.stride_tricks.sliding_window_view(mix(tokens), half).min(1) if len(tokens) >= half else np.zeros(1, np.uint64)

    def around(at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        columns = []
        for before in range(0, step * STEPS, step):
            start, stop = at - before, at - before + length - step + 1
            inside = (start >= begin) & (stop <= end)
            start, stop = np.where(inside, start, 0), np.where(inside, stop, 0)
            columns.append(np.where(inside, short(mix((total[stop] - total[start]) * down[start])), 0))
        for start in (at - half, at + 1):
            inside = (start >= begin) & (start + half + TOKEN - 1 <= end)
            columns.append(np.where(inside, short(least[np.where(inside, start, 0)]), 0))
        each = np.stack(columns, 1).astype("<u4").view(np.uint8)
        return each.reshape(len(at), len(columns), 4)[:, :, :NEAR_BYTES].reshape(len(at), -1)

    return around


def compact_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Columns of all windows as long as a passage: text, key, first, least and last token, and surroundings."""
    words, begin = word_hashes(texts, SPACED)
    tokens, width = window_hashes(words, TOKEN), length - TOKEN + 1
    out = [*([np.zeros(0, np.int64)] for _ in range(5)), [np.zeros((0, NEAR_BYTES * (STEPS + 2)), np.uint8)]]
    count = np.maximum(0, np.diff(begin) - TOKEN + 1)
    whole = np.zeros(max(0, len(tokens) - width + 1), bool)
    for a, n in zip(begin[:-1].tolist(), count.tolist()):
        if n >= width:
            whole[a:a + n - width + 1] = True
    around = surroundings(words, tokens, length) if whole.any() else None
    for k in range(HASHES if whole.any() else 0):
        hashes = mix(tokens ^ mix(np.array([k + 1], np.uint64)))
        least, size = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        at = np.unique((least[whole] & _LOW).astype(np.int64))
        text = np.searchsorted(begin, at, "right") - 1
        cuts = np.flatnonzero(np.diff(text)) + 1
        values = (hashes[at] >> np.uint64(28)).tolist()
        first, last = [], []
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            a = int(begin[text[lo]])
            f, t = cartesian_bounds(values[lo:hi], at[lo:hi].tolist(), a, a + int(count[text[lo]]))
            first += f
            last += t
        key = (hashes[at] & ~np.uint64(HASHES - 1) | np.uint64(k)).view(np.int64)
        offset = begin[text]
        near = around(at, offset, begin[text + 1])
        for column, new in zip(out, (text, key, np.array(first) - offset, at - offset, np.array(last) - offset, near)):
            column.append(new)
    return [np.concatenate(c) for c in out]


def bands(shifts: list[int]) -> Iterator[list[int]]:
    """Runs of ascending shifts with small gaps. Long runs are split, but any two close shifts share a part."""
    start = 0
    for i in range(1, len(shifts) + 1):
        if i == len(shifts) or shifts[i] - shifts[i - 1] > DRIFT:
            yield shifts[start:i]
            start = i
        elif shifts[i] - shifts[start] > BAND:
            yield shifts[start:i]
            while shifts[i] - shifts[start] > DRIFT:
                start += 1


def overlaps(windows: Iterable[tuple[int, int, int, int]], width: int) -> list[tuple[int, int, int, int]]:
    """Stretches of two documents that enough hash functions' windows cover, or one with equal words.

    Windows are shift, hash function, first and last token; stretches the least and greatest shift, first and last token.
    """
    shifts: dict[int, list[tuple[int, int, int]]] = {}
    for shift, k, first, last in windows:
        shifts.setdefault(shift, []).extend([(first, -1, k), (last + 1, 1, k)])
    out = []
    for band in bands(sorted(shifts)):
        covered, since = [0] * (HASHES + 1), None
        for at, change, k in sorted(e for s in band for e in shifts[s]):
            covered[k] -= change
            enough = covered[HASHES] > 0 or sum(c > 0 for c in covered) >= ENOUGH
            if enough and since is None:
                since = at
            elif not enough and since is not None:
                if at - since >= width:
                    out.append((band[0], band[-1], since, at - 1))
                since = None
    return out


def aligned(own: np.ndarray, other: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``own`` words stand in ``other`` too, and where, at most ``DRIFT`` words off the shifts ``low`` to ``high``.

    Runs of ``TOKEN`` equal words fix the shift; single words between two runs count at the shift of either.
    """
    at, n, most = np.arange(len(own)), len(own), high + DRIFT
    shifts = np.arange(most, low - DRIFT - 1, -1)
    if n < TOKEN:
        return np.zeros(n, bool), at
    # Row i holds what stands opposite word i at each shift.
    opposite = np.full(n + len(shifts) - 1, -1, np.int64)
    lo, hi = max(0, -most), min(len(other), len(opposite) - most)
    if lo < hi:
        opposite[lo + most:hi + most] = other[lo:hi]
    equal = np.lib.stride_tricks.sliding_window_view(opposite, len(shifts)) == own[:, None]
    run = np.logical_and.reduce([equal[j:n - TOKEN + 1 + j] for j in range(TOKEN)])
    in_run = np.zeros_like(equal)
    for j in range(TOKEN):
        in_run[j:n - TOKEN + 1 + j] |= run
    nearest = np.argsort(np.maximum(low - shifts, shifts - high).clip(0), kind="stable")
    run_shift = np.where(in_run.any(1), nearest[in_run[:, nearest].argmax(1)], -1)
    fixed = np.flatnonzero(run_shift >= 0)
    if not len(fixed):
        return np.zeros(n, bool), at
    after = np.searchsorted(fixed, at)
    same, where = np.zeros(n, bool), at.copy()
    for near in (np.minimum(after, len(fixed) - 1), np.maximum(after - 1, 0)):
        place = at - shifts[run_shift[fixed[near]]]
        equal = (place >= 0) & (place < len(other)) & ~same
        equal[equal] = own[equal] == other[place[equal]]
        same |= equal
        where[equal] = place[equal]
    return same, where


def matching_stretch(own: np.ndarray, other: np.ndarray, low: int, high: int, length: int,
                     similarity: float) -> list[tuple[int, int, int, float]]:
    """Where two word sequences agree: start in both, length and share of equal words of each long stretch."""
    same, where = aligned(own, other, low, high)
    same = np.flatnonzero(same)
    if len(same) < length * similarity:
        return []
    # A stretch ends where more than a few words in a row differ.
    cuts = np.flatnonzero(np.diff(same) > TOKEN) + 1
    found = []
    for part in np.split(same, cuts):
        size = int(part[-1] - part[0]) + 1
        if size >= length and len(part) >= similarity * size:
            found.append((int(part[0]), int(where[part[0]]), size, len(part) / size))
    return found


def shared_passages(docs: DataFrame, length: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per passage that a document shares with an earlier one.

    Columns: ``doc_id``, ``start`` and ``n_words`` of the passage in words, ``first_doc_id`` and
    ``first_start`` where it came before, and ``similarity``, the share of equal words.
    """
    texts, width = numbered(docs), length - TOKEN + 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = texts_of(batch.column(1)), batch.column(0).to_numpy()
            for lo, hi in blocks(texts, BLOCK_BYTES):
                text, key, first, at, last, near = compact_windows(texts[lo:hi], length)
                near = pa.Array.from_buffers(pa.binary(near.shape[1]), len(near), [None, pa.py_buffer(near.tobytes())])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (place[lo:hi][text], key, first << 32 | at, last)), near.cast(pa.binary())],
                                                 ["place", "key", "first_at", "last", "near"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, places, rows = batch.column(1), batch.column(0).to_pylist(), []
            of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            order = np.lexsort((lists.flatten().field(0).to_numpy(), of))
            of, (other, moved, stretch) = of[order], [c.to_numpy()[order] for c in lists.flatten().flatten()]
            columns = moved >> 3, moved & 7, stretch >> 32, stretch & 0xFFFFFFFF
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(of) != 0) | (np.diff(other) != 0)]))
            # Most pairs of documents share a phrase only, under one hash function.
            seen = np.bitwise_or.reduceat(1 << columns[1], starts)
            enough = (seen >> HASHES > 0) | (np.bitwise_count(seen) >= ENOUGH)
            for a, b in zip(starts[enough].tolist(), np.append(starts[1:], len(of))[enough].tolist()):
                rows += [(places[of[a]], int(other[a]), *found) for found in overlaps(zip(*(c[a:b].tolist() for c in columns)), width)]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "other", "low", "high", "first", "last"])

    # Numbers below 2**32 share a column, as every column of a shuffled row takes eight bytes.
    # Each window looks for the first with its least token, and for the first with each part of its surroundings too.
    part = lambda i: F.struct(F.lit(i).alias("part"), F.substring("near", NEAR_BYTES * i + 1, NEAR_BYTES).alias("is"))
    parts = F.array(F.struct(F.lit(-1).alias("part"), F.lit(b"").alias("is")), *map(part, range(STEPS + 2)))
    parts = F.filter(parts, lambda p: p["is"] != F.lit(bytes(NEAR_BYTES)))
    earliest = F.min(F.struct("place", "at", "first", "last")).over(Window.partitionBy("key", "part", "is"))
    by = F.when(F.col("part").between(0, STEPS - 1), HASHES).otherwise(F.pmod("key", F.lit(HASHES)))
    left = F.least(F.col("at") - F.col("first"), F.col("e.at") - F.col("e.first"))
    right = F.least(F.col("last") - F.col("at"), F.col("e.last") - F.col("e.at"))
    joined = (texts.select("place", "text").mapInArrow(windows, "place long, key long, first_at long, last long, near binary")
              .withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("holders > 1")
              .select("place", "key", F.shiftright("first_at", 32).alias("first"),
                      F.col("first_at").bitwiseAND(0xFFFFFFFF).alias("at"), "last", F.inline(parts))
              .withColumn("e", earliest).where("place != e.place")
              .select("place", F.struct(F.col("e.place").alias("other"), (F.shiftleft(F.col("at") - F.col("e.at"), 3) + by).alias("moved"),
                                        (F.shiftleft(F.col("at") - left, 32) + F.col("at") + right).alias("stretch")).alias("w")))
    found = cut_lineage(joined.groupBy("place").agg(F.collect_set("w").alias("windows"))
                        .mapInArrow(stretches, "place long, other long, low long, high long, first long, last long"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, begin = word_hashes(texts_of(batch.column(1)), SPACED)
            short, lists = words.astype(np.uint32), batch.column(2)
            count = np.diff(lists.offsets.to_numpy())
            of = np.repeat(np.arange(len(count)), count)
            other, low, high, first, last = (lists.flatten().field(k) for k in range(5))
            own = [short[b + f:b + t + TOKEN].tobytes() for b, f, t in zip(begin[of], first.to_numpy(), last.to_numpy())]
            yield pa.RecordBatch.from_arrays([other, low, high, first, pa.array(own, pa.binary()), batch.column(3).take(pa.array(of))],
                                             ["other", "low", "high", "first", "words", "doc_id"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, begin = word_hashes(texts_of(batch.column(1)), SPACED)
            each = [w.tobytes() for w in np.split(words.astype(np.uint32), begin[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(each, pa.binary()), batch.column(2)],
                                             ["other", "other_words", "first_doc_id"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [[] for _ in range(4)], []
            for i, (low, high, first, own, begin, other) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(1, 7)))):
                own, other, moved = np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32), begin - first
                for start, there, size, share in matching_stretch(own, other, low + moved, high + moved, length, similarity):
                    at.append(i)
                    for column, value in zip(rows, (first + start, size, begin + there, share)):
                        column.append(value)
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), batch.column(7).take(at),
                 pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.float64())],
                ["doc_id", "start", "n_words", "first_doc_id", "first_start", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # One row per document, however many passages it has, so that each text is sent once.
    lists = cut_lineage(found.groupBy("place").agg(F.collect_list(F.struct("other", "low", "high", "first", "last")).alias("found")))
    own = (join_small(texts.select("place", "text", "doc_id"), lists, "place", max_rows=MAX_BROADCAST)
           .select("place", "text", "found", "doc_id")
           .mapInArrow(slices, f"other long, low long, high long, first long, words binary, doc_id {kind}"))
    others = (join_small(texts.withColumnRenamed("place", "other"), cut_lineage(found.select("other").distinct()), "other",
                         max_rows=MAX_BROADCAST)
              .select("other", "text", "doc_id").mapInArrow(whole, f"other long, other_words binary, first_doc_id {kind}"))
    # Only the stretch opposite the passage goes on, four bytes a word.
    begin = F.greatest(F.col("first") - F.col("high") - DRIFT, F.lit(0))
    size = F.length("words") + (F.col("first") - F.col("low") + DRIFT - F.col("begin")) * 4
    opposite = F.substring("other_words", (F.col("begin") * 4 + 1).cast("int"), size.cast("int"))
    return (own.join(others, "other").withColumn("begin", begin)
            .select("doc_id", "low", "high", "first", "words", "begin", opposite.alias("other_words"), "first_doc_id")
            .mapInArrow(verify, f"doc_id {kind}, start long, n_words long, first_doc_id {kind}, first_start long, similarity double"))


def shared_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 or more words that a document shares with an earlier one."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
