"""Score texts by the masked pseudo-likelihood of a small neural language model.

A window network predicts every byte from the ``REACH`` bytes on either side of it. The sum of the
logarithms of these conditional probabilities is the document's score. The model is trained on the
whole corpus: in each pass every partition masks a share of the bytes of all its documents, trains
its own copy on them, and Spark averages the copies weighted by the bytes they have seen. The passes
together mask every byte once. Only weights are shuffled.

Every byte value is a symbol of its own. Its upper four bits are predicted first, then its lower four
given the upper ones, so that a byte costs two choices among 16 and not one among 256.
Null and empty texts score 0 with 0 tokens. Repeated rows each get the same result. An empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import blocks, texts_of

REACH = 4
SYMBOLS = 256
HALF = 16
HIDDEN = 16
_OFFSETS = [*range(-REACH, 0), *range(1, REACH + 1)]
_SIZES = [(len(_OFFSETS), SYMBOLS + 1, HIDDEN), (HALF, HIDDEN), (2, HIDDEN, HALF), (2, HALF)]
# Positions that go through the network together.
_TOGETHER = 2048
# Masked positions in one step of training.
_STEP = 2048
# The first row of each neighbour's weights when all stand in one table.
_TABLES = np.arange(len(_OFFSETS), dtype=np.uint16) * np.uint16(SYMBOLS + 1)


class WindowNetwork:
    """Weights for each neighbour's symbol (the last stands for the text's edge), for the upper half, for both outputs, and biases."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(0).standard_normal(sum(map(np.prod, _SIZES))) * 0.1
        parts = np.split(np.asarray(weights, np.float32), np.cumsum([np.prod(s) for s in _SIZES])[:-1])
        self.parts = [p.reshape(s).copy() for p, s in zip(parts, _SIZES)]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    def pairs(self) -> list[np.ndarray]:
        """The summed weights of two neighbours at a time, so that scoring looks up half as often."""
        near = self.parts[0]
        return [(near[k][:, None] + near[k + 1][None]).reshape(-1, HIDDEN) for k in range(0, len(_OFFSETS), 2)]

    def log_probabilities(self, padded: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """Of each symbol given its neighbours; ``padded`` has ``REACH`` more symbols on both sides."""
        n, (_, upper, out, bias) = len(padded) - 2 * REACH, self.parts
        double = padded[:-1] * (SYMBOLS + 1) + padded[1:]
        found = np.zeros(n, np.float32)
        for lo in range(0, n, _TOGETHER):
            hi = min(n, lo + _TOGETHER)
            hidden = sum(table.take(double[lo + REACH + k:hi + REACH + k], 0) for table, k in zip(pairs, _OFFSETS[::2]))
            # The text's edge is not a symbol to predict; the caller leaves it out.
            own = np.minimum(padded[lo + REACH:hi + REACH], SYMBOLS - 1)
            # From here on a column is a position, because numpy is fastest along long rows.
            hidden, halves, each = hidden.T.copy(), (own // HALF, own % HALF), np.arange(hi - lo)
            for k, state in enumerate((hidden, hidden + upper.T @ _one_of(halves[0]))):
                scores = out[k].T @ np.tanh(state, out=state)
                scores += bias[k][:, None]
                found[lo:hi] += scores[halves[k], each]
                found[lo:hi] -= np.log(np.exp(scores, out=scores).sum(0))
        return found

    def train(self, padded: np.ndarray, at: np.ndarray, moments: list[np.ndarray], rate: float) -> None:
        """One step of gradient descent, scaled by the root mean square of past gradients, on masked positions."""
        _, upper, out, bias = self.parts
        # Their order does not matter to the sums, and memory is read faster in sequence.
        at = np.sort(at)
        near, own = self.parts[0].reshape(-1, HIDDEN), padded.take(at)
        # The rows of ``near`` that the positions see, a line for each neighbour.
        seen = (padded.take(at[:, None] + _OFFSETS) + _TABLES).T.copy()
        hidden, term = near.take(seen[0], 0), np.empty((len(at), HIDDEN), np.float32)
        for rows in seen[1:]:
            hidden += near.take(rows, 0, out=term, mode="clip")
        # As in scoring, a column is a position from here on.
        hidden, right = hidden.T.copy(), [_one_of(own // HALF), _one_of(own % HALF)]
        back, grads = np.zeros_like(hidden), [np.zeros_like(p) for p in self.parts]
        for k, state in enumerate((hidden, hidden + upper.T @ right[0])):
            scores = out[k].T @ np.tanh(state, out=state)
            scores += bias[k][:, None]
            np.exp(scores, out=scores)
            scores /= scores.sum(0)
            scores -= right[k]
            grads[2][k], grads[3][k] = state @ scores.T, scores.sum(1)
            slope = out[k] @ scores
            state *= state
            state *= slope
            slope -= state
            back += slope
        # Only the lower half's prediction saw the upper half.
        grads[1][:] = right[0] @ slope.T
        held, sums = sums_by_number(seen, back.T.copy())
        grads[0].reshape(-1, HIDDEN)[held] = sums
        for weight, grad, past in zip(self.parts, grads, moments):
            grad /= len(at)
            past += 0.05 * (grad * grad - past)
            weight -= rate * grad / (np.sqrt(past) + 1e-4)


def _one_of(halves: np.ndarray) -> np.ndarray:
    """A column for each half symbol, with 1 in the row of its value and 0 elsewhere."""
    return (halves == np.arange(HALF, dtype=halves.dtype)[:, None]).astype(np.float32)


def sums_by_number(lines: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in ``lines``, ascending, and for each the sum of the rows of ``values`` at its places in its line.

    A line's numbers are all greater than those of the line before.
    """
    counts = np.bincount(lines.ravel())
    held = np.flatnonzero(counts)
    # Where each number starts in its own line, once that is sorted.
    first = (np.cumsum(counts) - counts)[held] % lines.shape[1]
    starts = np.split(first, np.flatnonzero(first == 0)[1:])
    # Read as complex numbers, two columns are added at a time.
    sums = [np.add.reduceat(values.take(order, 0).view(np.complex64), start, 0)
            for order, start in zip(np.argsort(lines, 1, "stable"), starts)]
    return held, np.concatenate(sums).view(np.float32)


def _padded(texts: list[bytes]) -> np.ndarray:
    """All texts' symbols in one array, with ``REACH`` edge symbols around each text."""
    edge = np.full(REACH, SYMBOLS, np.int64)
    return np.concatenate([edge, *(x for t in texts for x in (np.frombuffer(t, np.uint8), edge))])


def masked_positions(texts: list[bytes], number: int, passes: int) -> np.ndarray:
    """Where ``_padded(texts)`` has the bytes that pass ``number`` masks: every ``passes``-th of each text."""
    first = np.cumsum([REACH, *(len(t) + REACH for t in texts)])
    return np.concatenate([np.arange(a + number, a + len(t), passes) for a, t in zip(first.tolist(), texts)])


def train_network(docs: DataFrame, passes: int = 2, rate: float = 0.01) -> WindowNetwork:
    """Train on every byte of every document, each in one of the passes."""
    network = WindowNetwork()
    for number in range(passes):
        start, step = network.flat(), rate / (1 + number)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, rng = WindowNetwork(start), 0, np.random.default_rng(number)
            moments = [np.full(p.shape, 1e-4, np.float32) for p in own.parts]
            for batch in batches:
                for lo, hi in blocks(texts := texts_of(batch.column(0))):
                    # Short numbers are sorted faster.
                    padded = _padded(texts[lo:hi]).astype(np.uint16)
                    at = rng.permutation(masked_positions(texts[lo:hi], number, passes))
                    for k in range(0, len(at), _STEP):
                        own.train(padded, at[k:k + _STEP], moments, step)
                    seen += len(at)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(start)), pa.int64()), pa.array(own.flat().astype(float)),
                                                  pa.array(np.full(len(start), seen))], ["at", "weight", "seen"])

        trained = docs.select("text").mapInArrow(run, "at long, weight double, seen long")
        mean = trained.groupBy("at").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight"))
        rows = sorted(cut_lineage(mean).collect())
        network = WindowNetwork(np.array([r.weight for r in rows])) if rows else network
    return network


def score_documents(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_prob`` (the sum) and ``mean_log_prob`` for each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pairs()
        for batch in batches:
            texts, sums = texts_of(batch.column(1)), [np.zeros(0)]
            sizes = np.array([len(t) for t in texts], np.int64)
            for lo, hi in blocks(texts):
                found = network.log_probabilities(_padded(texts[lo:hi]), pairs)
                first = np.cumsum(sizes[lo:hi] + REACH) - sizes[lo:hi] - REACH
                total = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
                sums.append(total[first + sizes[lo:hi]] - total[first])
            total = np.concatenate(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(total), pa.array(total / np.maximum(sizes, 1))],
                ["doc_id", "n_tokens", "log_prob", "mean_log_prob"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, log_prob double, mean_log_prob double")


def document_likelihood_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a model of the whole corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, train_network(docs))
