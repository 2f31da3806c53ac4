"""Identify the language of whole texts with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in segments, from both ends, and gives every byte a probability
for each language. A document's probabilities are the means over all its bytes. It is trained with
numpy on the driver, by backpropagation through time, on at most ``per_language`` labelled
documents of each language, and then applied where the documents are: nothing is shuffled.

Texts that are null or have no letter are ``und`` with score 0, as is every text when no labelled
document exists. Repeated rows each get the same result. Other columns are ignored or carried along.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .holdout import held_out
from .words import in_parts, texts_of

UNKNOWN = "und"
SEGMENT = 64
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
# Segments that go through the network together.
_TOGETHER = 2048


class Direction:
    """One gated recurrent layer. Gates come in the order update, reset, candidate."""

    def __init__(self, rng: np.random.Generator, hidden: int, classes: int):
        scale = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = {"byte": scale(256, 3 * hidden), "state": scale(hidden, 3 * hidden), "out": scale(hidden, classes)}

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = h.shape[1]
        seen, past = self.weights["byte"].take(x, 0), h @ self.weights["state"]
        gates = seen[:, :2 * n] + past[:, :2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(seen[:, 2 * n:] + reset * past[:, 2 * n:])
        return new + update * (h - new), update, reset, new, past[:, 2 * n:]

    def logits(self, steps: list[np.ndarray], out: np.ndarray, order: range) -> None:
        """Add this direction's part of the scores of every position."""
        h = np.zeros((len(steps[0]), len(self.weights["state"])), np.float32)
        for t in order:
            h = self.step(steps[t], h)[0]
            out[t] += h @ self.weights["out"]

    def gradients(self, steps: list[np.ndarray], order: range, kept: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time, given the error of every position's scores."""
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        w, n = self.weights, len(self.weights["state"])
        back = np.zeros((len(steps[0]), n), np.float32)
        for t, (before, (h, update, reset, new, past)) in zip(reversed(order), reversed(kept)):
            grad["out"] += h.T @ error[t]
            back += error[t] @ w["out"].T
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (before - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            d_state = np.concatenate([d_update, d_reset, d_new * reset], 1)
            np.add.at(grad["byte"], steps[t], np.concatenate([d_update, d_reset, d_new], 1))
            grad["state"] += before.T @ d_state
            back = back * update + d_state @ w["state"].T
        return grad


class LanguageModel:
    """A bidirectional network with one output for each of ``languages``."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.sides = [Direction(rng, hidden, len(languages)) for _ in range(2)]

    def orders(self, length: int) -> list[tuple[Direction, range]]:
        return list(zip(self.sides, (range(length), range(length - 1, -1, -1))))

    @staticmethod
    def probabilities(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def fit(self, texts: dict[str, bytes], steps: int = 300, batch: int = 256, length: int = 48, rate: float = 0.02) -> None:
        """Train on random segments, as many of each language, with Adam."""
        rng = np.random.default_rng(1)
        pools = [np.frombuffer(texts[name].ljust(length + 1), np.uint8) for name in self.languages]
        moments = [{k: [np.zeros_like(w), np.zeros_like(w)] for k, w in s.weights.items()} for s in self.sides]
        for step in range(1, steps + 1):
            truth = rng.integers(len(pools), size=batch)
            at = (rng.random(batch) * [len(pools[k]) - length for k in truth]).astype(int)
            x = list(np.stack([pools[k][a:a + length] for k, a in zip(truth, at)], 1).astype(np.intp))
            scores = np.zeros((length, batch, len(pools)), np.float32)
            kept: list[list] = [[], []]
            for own, (side, order) in zip(kept, self.orders(length)):
                h = np.zeros((batch, len(side.weights["state"])), np.float32)
                for t in order:
                    own.append((h, out := side.step(x[t], h)))
                    h = out[0]
                    scores[t] += h @ side.weights["out"]
            error = self.probabilities(scores)
            error[:, np.arange(batch), truth] -= 1
            error /= batch * length
            for own, moment, (side, order) in zip(kept, moments, self.orders(length)):
                for k, g in side.gradients(x, order, own, error).items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    side.weights[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text (0 for empty texts)."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // SEGMENT)
        total = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), counts)
        data = np.frombuffer(b"".join(t.ljust(n * SEGMENT) for t, n in zip(texts, counts.tolist())), np.uint8)
        data = data.reshape(-1, SEGMENT)
        filled = np.minimum(SEGMENT, sizes[owner] - (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * SEGMENT)
        for lo in range(0, len(data), _TOGETHER):
            part = slice(lo, lo + _TOGETHER)
            steps = list(data[part].T.astype(np.intp))
            scores = np.zeros((SEGMENT, len(steps[0]), len(self.languages)), np.float32)
            for side, order in self.orders(SEGMENT):
                side.logits(steps, scores, order)
            found = self.probabilities(scores)
            found *= (np.arange(SEGMENT)[:, None] < filled[part])[..., None]
            np.add.at(total, owner[part], found.sum(0))
        return total / np.maximum(sizes, 1)[:, None]


def train_language_model(labelled: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """Fit a model on ``labelled(doc_id, text, lang)``; None without any labelled text."""
    usable = labelled.where("lang is not null and length(text) > 0").withColumn("draw", F.xxhash64("doc_id", "text"))
    # Only the draws are ranked; the texts are fetched by each language's last draw.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    last = (usable.select("lang", "draw").withColumn("place", rank).where(F.col("place") <= per_language)
            .groupBy("lang").agg(F.max("draw").alias("last")))
    rows = usable.join(F.broadcast(last), "lang").where("draw <= last").select("lang", "text", "draw").collect()
    if not rows:
        return None
    texts: dict[str, list[bytes]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.draw)):
        texts.setdefault(r.lang, []).append(r.text.encode())
    model = LanguageModel(sorted(texts))
    model.fit({k: b"\n".join(v) for k, v in texts.items()})
    return model


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as a raised two are not."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def classify(model: LanguageModel | None, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    lettered = np.array([has_letter(t.decode("utf-8", "replace")) for t in texts], bool)
    if model is None or not lettered.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    found = model.predict([t if ok else b"" for t, ok in zip(texts, lettered)])
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(found.argmax(1), lettered)]
    return names, np.where(lettered, np.clip(found.max(1), 0, 1), 0.0)


def _mapper(model: LanguageModel | None, text_at: int, emit: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, text_at):
            yield emit(batch, *classify(model, texts_of(batch.column(text_at))))
    return run


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs(doc_id, text)``."""
    def emit(batch, names, scores):
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                          ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _mapper(model, 1, emit), f"doc_id {kind}, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.4) -> DataFrame:
    """The documents that have letters and a language of at least ``min_score``, with all their columns."""
    def emit(batch, names, scores):
        return batch.filter(pa.array([n != UNKNOWN and s >= min_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(_mapper(model, docs.columns.index("text"), emit), docs.schema)


def document_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
