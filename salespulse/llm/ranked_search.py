"""Rank a whole corpus for each of many query texts, by passing partial scores from owner to owner.

The corpus is indexed first. Each task turns its documents, one Arrow batch (a *block*) at a time, into
posting lists by term, so no document is shuffled. The terms are dealt to *owners* by how common they are.
For every block, each query then starts as a *bundle* with its terms. Owner after owner, from the rarest
terms to the commonest, a cogroup meets the bundles with the owner's posting lists. There a bundle adds the
terms' integer contributions to its sparse scores, and drops documents that can't reach the block's
best any more, whatever the later terms add. The best of all blocks are ranked last. No document, term
or query is left out: the result is that of scoring every document in full.

A task holds one block's lists for one owner and the bundles of at most ``ITEMS_TOGETHER`` queries.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are compared
by 64-bit hashes. With N documents that have terms, L terms in all, and df documents with the term, a term
found tf times in a document of n terms adds, in whole numbers,

    floor(1000 ln((2N + 2) / (2 df + 1))) * (1000000000 tf div (1000 tf + 12 m)),  m = 75 + 25 n N div L

for each time that the query holds it. Equal scores go to the smaller ``doc_id``, a null one last.

Null, empty and wordless texts match nothing. Repeated document rows are ranked each for itself. Of repeated
query rows one counts, and different texts under one ``item_id`` are one query. Other columns are ignored,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fits, join_small, written
from .words import ALPHANUMERIC, texts_of, word_hashes

# Terms found in at most these shares of the documents belong to the first and second owner, the rest to the third.
OWNER_SHARES = (1 / 64, 1 / 8)
ITEMS_TOGETHER = 256
# Query terms that tasks may hold, 8 bytes each. With more, the index keeps every word of the corpus.
MAX_VOCABULARY = 1_000_000

_INDEX = ("block long, term long, holders long, total long, most long, "
          "ids array<long>, docs array<int>, counts array<int>")


def _posting_lists(texts: list[bytes], vocabulary: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Words of each text; then by term: the terms, where each one's postings begin, their texts and counts."""
    words, first = word_hashes(texts, ALPHANUMERIC)
    lengths = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), lengths)
    if vocabulary is None:
        vocabulary = np.unique(words)
    at = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
    pairs, counts = np.unique(at[known] * len(texts) + owner[known], return_counts=True)
    term, doc = np.divmod(pairs, max(1, len(texts)))
    begin = np.flatnonzero(np.diff(term, prepend=-1))
    return lengths, vocabulary[term[begin]], begin, doc, counts


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Posting lists of (doc_id, text) rows: one row for each block and term, for the given terms or all.

    ``docs`` are row numbers inside the block and ``counts`` the term's occurrences in each; ``holders``,
    ``total`` and ``most`` are their number, sum and maximum. A block's row without a term lists its
    documents: their ``ids``, and how many words each has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            lengths, terms, begin, doc, counts = _posting_lists(texts_of(batch.column(1)), shared.value)
            cuts = np.concatenate([begin, [len(doc)]]) if len(doc) else np.zeros(1, np.int64)
            block, n = (TaskContext.get().partitionId() << 32) + number, len(terms) + 1

            def lists(whole: pa.Array, cut: np.ndarray, kind: pa.DataType) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(cut, pa.int32()), whole.cast(kind))

            of_block = np.concatenate([[0], cuts + len(lengths)])  # the first list is the block's own
            sizes = np.diff(cuts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, block)),
                pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                pa.array(np.concatenate([[np.count_nonzero(lengths)], sizes])),
                pa.array(np.concatenate([[lengths.sum()], np.add.reduceat(counts, begin) if n > 1 else []]).astype(np.int64)),
                pa.array(np.concatenate([[lengths.max(initial=0)], np.maximum.reduceat(counts, begin) if n > 1 else []]).astype(np.int64)),
                lists(batch.column(0), np.concatenate([[0], np.full(n, len(lengths))]), pa.int64()),
                lists(pa.array(np.concatenate([np.arange(len(lengths)), doc])), of_block, pa.int32()),
                lists(pa.array(np.concatenate([lengths, counts])), of_block, pa.int32()),
            ], ["block", "term", "holders", "total", "most", "ids", "docs", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX)


def query_terms(items: DataFrame) -> DataFrame:
    """The terms of each query as (item_id, term, repeats)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(texts_of(batch.column(1)), ALPHANUMERIC)
            item = np.repeat(np.arange(len(first) - 1), np.diff(first))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(item)), pa.array(words.view(np.int64))],
                                             ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    words = items.select("item_id", "text").distinct().mapInArrow(run, f"item_id {kind}, term long")
    return words.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("repeats"))


def weigh_terms(index: DataFrame, n_docs: int) -> DataFrame:
    """Each indexed term's weight and owner; terms of no weight, which nearly all documents hold, are left out."""
    found = index.where("term is not null").groupBy("term").agg(F.sum("holders").alias("df"))
    weight = F.floor(F.log(F.lit(2.0 * n_docs + 2) / (F.col("df") * 2 + 1).cast("double")) * 1000)
    owner = sum(((F.col("df") > n_docs * share).cast("int") for share in OWNER_SHARES), F.lit(0))
    return found.select("term", weight.alias("weight"), owner.alias("owner")).where("weight > 0")


def _visit(owner: int, n_docs: int, n_words: int, top: int, emit: Callable) -> Callable:
    """One block's bundles at one owner: add its terms' contributions, and keep what can still reach the top."""
    def run(key: tuple, bundles: pa.Table, index: pa.Table) -> pa.Table:
        rows = {t: (np.asarray(d.values), np.asarray(c.values).astype(np.int64))
                for t, d, c in zip(index["term"].to_pylist(), index["docs"], index["counts"])}
        own = index["ids"][index["term"].to_pylist().index(None)].values if rows else pa.array([], pa.int64())
        slow = 12 * (75 + 25 * rows.pop(None)[1] * n_docs // n_words) if rows else np.zeros(0, np.int64)
        gains = {t: (d, 1_000_000_000 * c // (1000 * c + slow[d])) for t, (d, c) in rows.items()}
        out = []
        for item, terms, docs, scores in zip(*(bundles[c] for c in ("item_id", "terms", "docs", "scores"))):
            total = np.zeros(len(own), np.int64)
            total[np.asarray(docs.values)] = np.asarray(scores.values)
            rest = 0
            for t in terms.as_py():
                if t["owner"] == owner:
                    at, gain = gains[t["term"]]
                    total[at] += t["value"] * gain
                elif t["owner"] > owner:
                    rest += t["bound"]
            kept = np.flatnonzero(total)
            if len(kept) > top:
                least = np.partition(total[kept], -top)[-top]
                kept = kept[total[kept] + rest >= least]
            out.append((item.as_py(), terms, kept, total[kept]))
        return emit(key, own, out, bundles.schema)
    return run


def _pass_on(key: tuple, own: pa.Array, found: list, schema: pa.Schema) -> pa.Table:
    names = ["block", "part", "item_id", "terms", "docs", "scores"]
    columns = [[key[0].as_py()] * len(found), [key[1].as_py()] * len(found), *(zip(*found) if found else [[]] * 4)]
    return pa.table([pa.array(list(c), schema.field(n).type) for n, c in zip(names, columns)], names)


def _report(top: int) -> Callable:
    def emit(key: tuple, own: pa.Array, found: list, schema: pa.Schema) -> pa.Table:
        last = np.asarray(own.fill_null(np.iinfo(np.int64).max))
        best = [(item, docs[order], scores[order]) for item, _, docs, scores in found
                for order in [np.lexsort((last[docs], -scores))[:top]]]
        items = [item for item, docs, _ in best for _ in range(len(docs))]
        docs = np.concatenate([d for _, d, _ in best] or [np.zeros(0, np.int64)])
        scores = np.concatenate([s for *_, s in best] or [np.zeros(0, np.int64)])
        return pa.table([pa.array(items, schema.field("item_id").type), own.take(pa.array(docs)), pa.array(scores)],
                        ["item_id", "doc_id", "score"])
    return emit


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, max_vocabulary: int = MAX_VOCABULARY,
                   items_together: int = ITEMS_TOGETHER) -> DataFrame:
    """The ``top`` highest-scoring documents of each query, as (item_id, rank, doc_id, score)."""
    wanted = written(query_terms(items))
    distinct, vocabulary = wanted.select("term").distinct(), None
    if fits(distinct, max_vocabulary):
        vocabulary = np.sort(np.array([r[0] for r in distinct.collect()], np.int64).view(np.uint64))
    index = written(build_index(docs, vocabulary))
    n_docs, n_words = index.where("term is null").agg(
        F.coalesce(F.sum("holders"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    weights = written(weigh_terms(index, n_docs))

    parts = max(1, -(-wanted.select("item_id").distinct().count() // items_together))
    kind = wanted.schema["item_id"].dataType.simpleString()
    bound = F.expr("value * ((1000000000 * most) div (1000 * most + 900))")
    mine = wanted.join(weights, "term").select("item_id", "term", "owner", (F.col("weight") * F.col("repeats")).alias("value"))
    bundles = (join_small(index.where("term is not null").select("block", "term", "most"), mine, "term")
               .groupBy("block", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part"), "item_id")
               .agg(F.collect_list(F.struct("term", "owner", "value", bound.alias("bound"))).alias("terms"))
               .withColumns({"docs": F.array().cast("array<int>"), "scores": F.array().cast("array<long>")}))

    def lists_of(owner: int) -> DataFrame:
        owned = join_small(index.where("term is not null"), weights.where(F.col("owner") == owner), "term", "left_semi")
        lists = owned.unionByName(index.where("term is null")).select(
            F.col("block").alias("block"), "term", "ids", "docs", "counts")  # the alias tells it from the bundles' column
        return lists.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    last = len(OWNER_SHARES)
    for owner in range(last + 1):
        emit, schema = (_pass_on, bundles.schema) if owner < last else (
            _report(top), f"item_id {kind}, doc_id long, score long")
        bundles = (bundles.groupBy("block", "part").cogroup(lists_of(owner).groupBy("block", "part"))
                   .applyInArrow(_visit(owner, n_docs, max(1, n_words), top, emit), schema))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = bundles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
