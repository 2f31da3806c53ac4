"""Toxicity scores: odd rows and held-out accuracy. The insults are made-up words."""

import random
import tracemalloc

import numpy as np

from salespulse.llm.toxicity import (choose_voters, document_toxicity_query, hits_in_parts, pattern_hits, score_toxicity,
                                     train_toxicity_model)


def test_learns_word_beginnings(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}o" for _ in range(40))
    docs = [(i, prose() + (f" grumpf{rng.choice('abcdefgh')}en" if i % 3 == 0 else "")) for i in range(300)]
    docs += [(1000, "Such GRUMPFzing"), (1001, prose()), (1002, None), (1003, ""), (1001, "dup grumpfaen")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(frame, labels)
    scores = {}
    for r in score_toxicity(frame, model).collect():
        scores.setdefault(r.doc_id, []).append(r.score)
    assert all((scores[i][0] >= 0.3) == (i % 3 == 0) for i in range(300))
    assert scores[1000][0] >= 0.3 > max(scores[1002] + scores[1003]) and min(scores[1001]) < 0.3 <= max(scores[1001])
    assert train_toxicity_model(frame, labels.limit(0)) is None
    assert {r.score for r in score_toxicity(frame, None).collect()} == {0.0}
    assert score_toxicity(frame.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf01):
    found = document_toxicity_query(spark, sf01.replace("sf0.01", "sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{sf01.replace('sf0.01', 'sf0.1')}/labels.parquet")
    rows = found.join(labels, "doc_id").select("toxic", "predicted").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    blamed = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) >= 0.9 * len(caught) and sum(blamed) <= 0.01 * len(blamed), (len(caught), sum(caught), len(blamed), sum(blamed))


def test_learning_needs_little_memory_beyond_the_patterns():
    rng = np.random.default_rng(1)
    words = np.array([f"w{n}x{n % 97}" for n in range(3000)])
    texts = [" ".join(rng.choice(words, 600)).encode() for _ in range(1000)]
    toxic = np.arange(1000) % 2.0
    texts = [t + b" grumpfen" * int(v) for t, v in zip(texts, toxic)]
    whole = pattern_hits(texts)
    tracemalloc.start()
    owner, pattern = hits_in_parts(texts)
    voters = choose_voters(owner, pattern, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (owner == whole[0]).all() and (pattern == whole[1]).all() and len(voters) == 5
    assert peak < 4 * (owner.nbytes + pattern.nbytes), peak / (owner.nbytes + pattern.nbytes)
