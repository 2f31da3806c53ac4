"""Shared passages in small made-up documents."""

import random

from salespulse.llm.repeated_passages import cartesian_bounds, shared_passages, shared_passages_query


def test_cartesian_bounds():
    rng = random.Random(1)
    values = rng.sample(range(1000), 60)
    first, last = cartesian_bounds(values, list(range(60)), 0, 60)
    for i, v in enumerate(values):
        assert min(values[first[i]:last[i] + 1]) == v
        assert first[i] == 0 or values[first[i] - 1] < v
        assert last[i] == 59 or values[last[i] + 1] < v


def test_finds_planted_passages_and_no_others(spark):
    rng = random.Random(2)
    prose = lambda n: rng.choices([f"w{i}" for i in range(3000)], k=n)
    exact, edited = prose(60), prose(90)
    docs = {i: prose(rng.randrange(20, 300)) for i in range(60)}
    for i in (3, 9, 27):
        docs[i] = prose(70) + exact + prose(i)
    for i in (5, 40):
        copy = list(edited)
        copy[i] = f"changed{i}"
        docs[i] = prose(30) + copy + prose(50)
    rows = [(i, " ".join(w), "x") for i, w in docs.items()] + [(100, None, None), (101, "", None), (102, " ".join(docs[7] * 40), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, first string")
    found = shared_passages(frame).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} - {(102, 7)} == {(9, 3), (27, 3), (40, 5)}
    for r in found:
        assert docs.get(r.doc_id) is None or r.n_words >= 50 and r.similarity >= 0.8
    assert next((r.start, r.n_words, r.first_start) for r in found if r.doc_id == 9) == (70, 60, 70)
    again = shared_passages(spark.createDataFrame([*rows[:10], rows[3], (None, rows[9][1], "")], frame.schema)).collect()
    assert {(3, 3), (None, 9)} <= {(r.doc_id, r.first_doc_id) for r in again}
    assert shared_passages(frame.limit(0)).count() == 0


def test_earlier_holders_of_its_phrases_do_not_hide_a_passage(spark):
    rng = random.Random(3)
    prose = lambda n: rng.choices([f"w{i}" for i in range(3000)], k=n)
    passage, other = prose(60), prose(60)
    # Every phrase of one passage, and long parts of the other, stand in earlier documents.
    phrases = [w for i in range(56) for w in passage[i:i + 5] + prose(30)]
    parts = prose(20) + other[:38] + prose(20) + other[11:49] + prose(20) + other[22:] + prose(20)
    texts = [phrases, parts] + [prose(40) + p + prose(40) for p in (passage, other, passage, other)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.n_words, r.first_doc_id) for r in shared_passages(docs).collect()}
    assert found == {(4, 40, 60, 2), (5, 40, 60, 3)}


def test_added_and_missing_words_do_not_split_a_passage(spark):
    rng = random.Random(4)
    prose = lambda n: rng.choices([f"w{i}" for i in range(3000)], k=n)
    texts, want = [], set()
    for i in range(0, 40, 2):
        passage = prose(90)
        edited = passage[:45] + (["added"] + passage[45:] if i % 4 else passage[47:])
        texts += [prose(30) + passage + prose(30), prose(50) + edited + prose(30)]
        want.add((i + 1, 50, len(edited), i, 30))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.n_words, r.first_doc_id, r.first_start) for r in shared_passages(docs).collect()}
    assert found == want


def test_query_over_tables(spark, sf001):
    assert shared_passages_query(spark, sf001).count() > 0
