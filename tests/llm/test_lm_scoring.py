"""Language-model scores: a plain computation, odd rows, and text against its shuffled self."""

import random

import numpy as np

from salespulse.llm.lm_scoring import (HALF, REACH, SYMBOLS, WindowNetwork, _padded, document_likelihood_query,
                                       masked_positions, score_documents, sums_by_number, train_network)


def test_scores_equal_a_plain_sum(spark):
    texts = ["Hello there", "é ü", "", None, "x" * 9000, "Hello there"]
    docs = spark.createDataFrame([(i % 5, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    network = WindowNetwork()
    near, upper, out, bias = network.parts
    for r in score_documents(docs, network).collect():
        data = (texts[r.doc_id] or "").encode()
        symbols = [SYMBOLS] * REACH + list(data) + [SYMBOLS] * REACH
        total = 0.0
        for i in range(REACH, len(data) + REACH):
            around = symbols[i - REACH:i] + symbols[i + 1:i + REACH + 1]
            hidden, (high, low) = sum(near[k][s] for k, s in enumerate(around)), divmod(symbols[i], HALF)
            for k, (state, right) in enumerate([(hidden, high), (hidden + upper[high], low)]):
                scores = np.tanh(state) @ out[k] + bias[k]
                total += scores[right] - np.log(np.exp(scores).sum())
        assert r.n_tokens == len(data) and abs(r.log_prob - total) < 1e-3 * max(1, len(data))
    assert score_documents(docs.limit(0), train_network(docs.limit(0))).count() == 0


def test_every_byte_has_its_own_probability(spark):
    letters = [chr(c) for c in range(33, 127) if not chr(c).isdigit()]
    docs = spark.createDataFrame([(0, " ".join(letters * 20))] + [(d, str(d)) for d in range(1, 10)], "doc_id long, text string")
    network = train_network(docs)
    edge = np.full(REACH, SYMBOLS)
    each = [network.log_probabilities(np.concatenate([edge, [b], edge]), network.pairs())[0] for b in range(256)]
    assert abs(np.exp(each).sum() - 1) < 1e-3
    scores = [r.log_prob for r in score_documents(docs.where("doc_id > 0"), network).collect()]
    assert len(set(scores)) == 9


def test_text_is_likelier_than_its_shuffled_self(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    network = train_network(docs)
    texts = [r.text for r in docs.where("doc_id < 100").collect()]
    mixed = ["".join(random.Random(1).sample(t, len(t))) for t in texts]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts + mixed)], "doc_id long, text string")
    mean = {r.doc_id: r.mean_log_prob for r in score_documents(frame, network).collect()}
    assert np.mean([mean[i] > mean[i + len(texts)] + 0.3 for i in range(len(texts))]) > 0.95


def test_query_over_tables(spark, sf001):
    rows = document_likelihood_query(spark, sf001).collect()
    assert len(rows) == 200 and all(r.log_prob <= 0 for r in rows)


def test_passes_mask_every_byte_once():
    texts = [b"", b"a", b"Hello there", b"", b"xyz" * 50]
    masked = np.concatenate([masked_positions(texts, k, 3) for k in range(3)])
    assert sorted(masked.tolist()) == np.flatnonzero(_padded(texts) != SYMBOLS).tolist()


def test_sums_by_number_equal_plain_sums():
    rng = np.random.default_rng(0)
    lines = (rng.integers(0, 5, (3, 40)) + np.arange(3)[:, None] * 7).astype(np.uint16)
    values = rng.standard_normal((40, 4)).astype(np.float32)
    held, sums = sums_by_number(lines, values)
    assert held.tolist() == sorted(set(lines.ravel().tolist()))
    for number, total in zip(held, sums):
        assert np.allclose(total, values[(lines == number).any(0)].sum(0), atol=1e-5)


def test_training_follows_the_slope_of_the_likelihood():
    padded = _padded([b"Hello there", "é ü".encode(), b"a"])
    at = np.random.default_rng(0).permutation(np.flatnonzero(padded != SYMBOLS))
    start = np.random.default_rng(1).standard_normal(WindowNetwork().flat().size) * 0.5
    network = WindowNetwork(start)
    network.train(padded, at, [np.full(p.shape, 1e6, np.float32) for p in network.parts], 1000.0)
    # With such large past gradients, all weights move by nearly the same multiple of their slope.
    moved = (network.flat() - start) * np.sqrt(0.95e6) / 1000

    def likelihood(weights):
        other = WindowNetwork(weights)
        return other.log_probabilities(padded, other.pairs())[at - REACH].mean(dtype=float)

    for part in np.split(np.arange(len(start)), np.cumsum([p.size for p in network.parts])[:-1]):
        for i in part[np.argsort(-abs(moved[part]))[:5]]:
            step = np.zeros(len(start))
            step[i] = 0.02
            slope = (likelihood(start + step) - likelihood(start - step)) / 0.04
            assert abs(slope - moved[i]) < 1e-3
