"""Join documents whose word n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

The join is a blocked product of the sparse document-by-n-gram matrix with its transpose, which
counts the n-grams that documents share:

1. Documents with equal sets are one row of the matrix.
2. Rows that agree in a band of min-hashes may be similar. Rows linked by such bands form a block.
   Two sets at exactly 0.8 agree in none of the 40 bands of 4 with a probability below 1e-9.
3. Each block's product is accumulated row by row. Pairs whose overlap is below the bound that
   follows from their sizes are discarded. Blocks of over ``tile`` rows are cut into tiles, and
   every pair of tiles is a task of its own.
4. Links make connected components, the groups of near-duplicates.

Only links that join rows not joined before leave a task, so a large group never writes all its
pairs. Words lie between white space, A-Z lower-cased. A text of fewer words than ``size`` has its
whole sequence as its one n-gram; null and wordless texts have none and link with nothing. Repeated
rows are documents with equal sets. Null ids never name a group of documents that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import cut_lineage, join_small
from .words import SPACED, in_parts, mix, texts_of, window_hashes, word_hashes

BANDS, BAND_ROWS = 40, 4
_MULTIPLIERS = np.random.default_rng(0).integers(1 << 63, size=BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words, first = word_hashes(texts, SPACED)
    windows = window_hashes(words, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(windows[a:b - size + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0])
    return out


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def band_keys(grams: np.ndarray) -> np.ndarray:
    """A key for each band of min-hashes: equal if all of the band's min-hashes are."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(grams), 256):
        np.minimum(least, (grams[lo:lo + 256, None] * _MULTIPLIERS).min(0), out=least)
    return window_hashes(least, BAND_ROWS)[::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)


def overlap_links(sets: list[np.ndarray], weights: np.ndarray, percent: int,
                  side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block's product: the first row each row is connected to, and the weight of its links.

    Given a ``side`` for each row, only rows of different sides are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    new = np.concatenate([[True], np.diff(flat[order]) != 0])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(flat)))
    column = np.empty(len(flat), np.int64)
    column[order] = np.cumsum(new) - 1
    rows_of_column, first = owner[order], np.concatenate([[0], np.cumsum(sizes)])
    parent, links = np.arange(n), np.zeros(n, np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        own = column[first[i]:first[i + 1]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        lengths = count[own]
        at = np.repeat(start[own] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(rows_of_column[at], minlength=n)
        similar = shared * 100 >= percent * (sizes + sizes[i] - shared)
        similar[i] = False
        if side is not None:
            similar &= side != side[i]
        found = np.flatnonzero(similar)
        links[i] = weights[found].sum()
        for j in found[found > i].tolist():
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(n)]), links


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document its row key, set key, set size and band keys (none for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 2):
            sets = ngram_sets(texts_of(batch.column(2)), size)
            bands = [band_keys(s).view(np.int64) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(set_key, sets), pa.int64()),
                 pa.array(map(len, sets), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "set_key", "n", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, row_key long, set_key long, n long, bands array<long>")


def _products(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """For each pair of tiles of a block, the links between its rows."""
    def run(table: pa.Table) -> pa.Table:
        # Repeated rows have one row key; their set is needed once.
        table = table.take(np.unique(table["set_key"].to_numpy(), return_index=True)[1])
        side = None if table["low"][0] == table["high"][0] else table["own"].to_numpy()
        found, links = overlap_links(ngram_sets(texts_of(table["text"].combine_chunks()), size),
                                     table["members"].to_numpy(), percent, side)
        keys = table["set_key"].to_numpy()
        return pa.table({"set_key": keys, "linked": keys[found], "links": links})

    return rows.groupBy("block", "low", "high").applyInArrow(run, "set_key long, linked long, links long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, tile: int = 4096) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its set's size, its number of links and its group.

    Columns: ``doc_id``, ``row_key`` (a hash of id and text), ``n_shingles``, ``n_links`` (documents that
    it is similar to) and ``component_id``, the smallest id that links lead to, its own included.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sketch = cut_lineage(_sketch(texts, size))
    each = sketch.drop("bands")
    sets = each.where("n > 0").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("members"))

    bands = sketch.select("set_key", F.explode("bands").alias("band")).distinct()
    ends = bands.groupBy("band").agg(F.min("set_key").alias("dst"), F.max("set_key").alias("last")).where("dst < last")
    near = cut_lineage(bands.join(ends, "band").where("set_key != dst").select(F.col("set_key").alias("src"), "dst").distinct())
    members = near.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    blocks = cut_lineage(connected_components(members, near).toDF("set_key", "block").join(sets, "set_key"))

    tiles = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int")
    chosen = (blocks.join(tiles, "block").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("row_key", "set_key", "block", "members", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    rows = join_small(texts.select("row_key", "text"), cut_lineage(chosen), "row_key")
    links = cut_lineage(_products(rows, size, percent))

    groups = connected_components(sets.select(F.col("set_key").alias("node")), links.selectExpr("set_key src", "linked dst"))
    named = (groups.toDF("set_key", "component").join(sets, "set_key")
             .join(links.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "set_key", "component_id", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = F.col("n") == 0
    return (each.join(cut_lineage(named), "set_key", "left")
            .select("doc_id", "row_key", F.col("n").alias("n_shingles"), F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, **options: int) -> DataFrame:
    """The documents without near-duplicates of one with a smaller id, with all their columns.

    Of rows that repeat an id, one stays. Documents without words all stay.
    """
    groups = cut_lineage(similar_documents(docs, **options).where("n_shingles > 0 and (n_links > 0 or doc_id is null)"))
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("k"),
                                               F.count(F.lit(1)).alias("rows"))
    kept = first.where("component_id is not null").select(F.col("k.row_key").alias("row_key"))
    known = groups.where("component_id is not null")
    again = known.groupBy("row_key").count().join(kept.withColumn("kept", F.lit(True)), "row_key", "left")
    fate = cut_lineage(again.where("kept is null or count > 1").select("row_key", F.coalesce("kept", F.lit(False)).alias("kept")))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    marked = join_small(keyed, fate, "row_key", "left")
    once = marked.where("kept is null").select("row.*")
    return once.unionByName(marked.where("kept").dropDuplicates(["row_key"]).select("row.*"))


def similar_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_shingles", "component_id", "n_links")
