"""Removal of repeated strings against a plain search, on small made-up texts."""

import random

import pytest

from salespulse.llm.repeated_strings import remove_repeated_strings, repeated_strings_query


def brute(docs, length):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def made_up_documents(rng):
    passages = ["".join(rng.choices("abcdé ", k=rng.randrange(10, 200))) for _ in range(12)]
    docs = [(i, "".join(rng.choices([*passages, "x", "yz", "".join(rng.choices("abcdef", k=40))], k=rng.randrange(8))))
            for i in range(70)]
    return [*docs, (100, docs[5][1]), (101, docs[5][1]), (102, "ab" * 400), (103, "q" * 3000), (104, None), (105, "")]


@pytest.mark.parametrize("length", [100, 30])
def test_equals_plain_search(spark, length):
    docs = made_up_documents(random.Random(length))
    random.Random(1).shuffle(docs)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string").repartition(3)
    found = {r.doc_id: (r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeated_strings(frame, length).collect()}
    assert [found[d] for d in sorted(found)] == brute(docs, length)


def test_repeated_and_null_ids(spark):
    docs = made_up_documents(random.Random(9))[:20]
    docs += [(3, docs[8][1]), (3, docs[3][1]), (None, docs[4][1] + "new"), (None, None)]
    found = remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string"), 40)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found.collect()), key=key) == sorted(brute(docs, 40), key=key)
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_over_tables(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = {r.doc_id: r.n_removed for r in repeated_strings_query(spark, sf001).collect()}
    assert found == {d: n - len(kept) for d, n, kept in brute(docs, 100)}
