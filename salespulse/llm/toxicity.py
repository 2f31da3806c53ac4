"""Score texts for toxicity by weak supervision.

Voters are words and word beginnings that toxic labelled documents have far more often than others.
A generative model of their votes estimates how often each fires on toxic and on clean documents,
and how the voters correlate, so that ten endings of one word don't count as ten witnesses. Voters
that don't fire abstain; that none fires at all is a vote of its own. The model's posterior labels
train a linear classifier over the same patterns, which then scores whole texts where they are;
nothing is shuffled.

The models learn on the driver from at most ``sample`` labelled documents of each class. Null and
empty texts get the score of a text without any pattern. Without labels of both classes every score
is 0. Repeated rows each get the same result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .holdout import held_out
from .words import ALPHANUMERIC, blocks, mix, texts_of, word_hashes

# Word beginnings by their length in bytes; None for whole words.
PATTERNS = (4, 5, 6, 8, None)
MAX_VOTERS = 1500
_FILTER = np.uint64(64 - 20)
# Documents whose votes the label model looks at together.
_TOGETHER = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def pattern_hits(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct patterns as (text, pattern hash) columns; only ``wanted`` (sorted) ones if given."""
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if wanted is not None:
        known = np.zeros(1 << 20, bool)
        known[wanted >> _FILTER] = True
    for number, prefix in enumerate(PATTERNS):
        hashes, first = word_hashes(texts, ALPHANUMERIC, prefix)
        hashes = hashes ^ mix(np.array([number + 1], np.uint64))
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        if wanted is not None:
            hit = np.flatnonzero(known[hashes >> _FILTER])
            hashes, owner = hashes[hit], owner[hit]
        found.append(hashes)
        owners.append(owner)
    pattern, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort([pattern, owner])
    pattern, owner = pattern[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(pattern) != 0)
    if wanted is not None and len(order):
        new &= wanted[np.minimum(np.searchsorted(wanted, pattern), len(wanted) - 1)] == pattern
    return owner[new], pattern[new]


def hits_in_parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``pattern_hits`` of many texts, a block at a time, so that repeated words never pile up in memory."""
    owners, patterns = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for lo, hi in blocks(texts):
        owner, pattern = pattern_hits(texts[lo:hi])
        owners.append((owner + lo).astype(np.int32))
        patterns.append(pattern)
    return np.concatenate(owners), np.concatenate(patterns)


def choose_voters(owner: np.ndarray, pattern: np.ndarray, toxic: np.ndarray, min_odds: float = 30.0) -> np.ndarray:
    """Sorted patterns at least ``min_odds`` times as frequent in toxic documents, the most telling first chosen."""
    found, part = [], (pattern >> np.uint64(60)).astype(np.uint8)
    for k in range(16):  # equal patterns share their first bits
        at = np.flatnonzero(part == k)
        names, which = np.unique(pattern[at], return_inverse=True)
        marked = toxic[owner[at]]
        hits, misses = np.bincount(which, marked, len(names)), np.bincount(which, 1 - marked, len(names))
        odds = (hits + 0.5) / toxic.sum() / ((misses + 0.5) / (len(toxic) - toxic.sum()))
        good = (odds >= min_odds) & (hits >= 4)
        found.append((names[good], hits[good] * np.log(odds[good])))
    names, telling = map(np.concatenate, zip(*found))
    return np.sort(names[np.argsort(-telling, kind="stable")[:MAX_VOTERS]])


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability that each document is toxic, from all votes, by expectation maximisation."""
    votes = np.concatenate([votes, votes.sum(1, keepdims=True) == 0], 1)
    posterior, prior = np.clip(toxic, 0.05, 0.95), np.log(toxic.mean() / (1 - toxic.mean()))
    for _ in range(rounds):
        rates = []
        for weight in (posterior, 1 - posterior):
            rates.append((weight @ votes + 0.1) / (weight.sum() + 1.0))
        on, off = rates
        # A voter counts for less, the more the others repeat its mistakes.
        shared = np.zeros((len(on), len(on)))
        for k in range(0, len(votes), _TOGETHER):
            toxicity = posterior[k:k + _TOGETHER]
            rest = votes[k:k + _TOGETHER] - np.outer(toxicity, on) - np.outer(1 - toxicity, off)
            shared += rest.T @ rest
        norm = np.sqrt(np.diag(shared)) + 1e-9
        shared /= norm
        shared /= norm[:, None]
        share = 1 / np.maximum(1, np.abs(shared, out=shared).clip(0.2, None, out=shared).sum(0) - 0.2 * (len(on) - 1))
        posterior = _sigmoid(np.clip(prior + votes @ (share * np.log(on / off)), -12, 12))
    return posterior


def train_linear(votes: np.ndarray, target: np.ndarray, steps: int = 800, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels, with Adam; the last weight is the bias."""
    x = np.concatenate([votes, np.ones((len(votes), 1))], 1, dtype=np.float64)
    weights, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        grad = x.T @ (_sigmoid(x @ weights) - target) / len(x) + decay * weights
        m += 0.1 * (grad - m)
        v += 0.01 * (grad * grad - v)
        weights -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 2500) -> tuple[np.ndarray, np.ndarray] | None:
    """Patterns and their weights, learned from ``labels(doc_id, toxic)`` and the texts they belong to."""
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("place", place).where(F.col("place") <= sample).select("doc_id", "toxic"))
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").select("text", "toxic").toArrow())
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return None
    texts = [text for chunk in rows["text"].chunks for text in texts_of(chunk)]
    del rows
    owner, pattern = hits_in_parts(texts)
    voters = choose_voters(owner, pattern, toxic)
    if not len(voters):
        return None
    at = np.minimum(np.searchsorted(voters, pattern), len(voters) - 1)
    fired = voters[at] == pattern
    votes = np.zeros((len(toxic), len(voters)), np.float32)
    votes[owner[fired], at[fired]] = 1
    return voters, train_linear(votes, label_model(votes, toxic))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            if model is not None:
                voters, weights = model
                owner, pattern = pattern_hits(texts_of(batch.column(1)), voters)
                score = _sigmoid(np.bincount(owner, weights[np.searchsorted(voters, pattern)], batch.num_rows) + weights[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))
