"""Ranks equal those of scoring every document in full, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from salespulse.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string, term int", "item_id long, text string, block int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top):
    terms = [(i, Counter(words(t))) for i, t in docs]
    filled = [c for _, c in terms if c]
    n_docs, n_words = len(filled), sum(sum(c.values()) for c in filled)
    df, out = Counter(t for c in filled for t in c), []
    for item, text in items:
        scores = []
        for doc, c in terms:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in words(text) if c[t])
            scores += [(-score, doc is None, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def made_up(rng, n):
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(80)] + ["É", "Zed", "the", "THE", "x1", "日本"]
    text = lambda k: rng.choice([" ", ", ", "-\n"]).join(["the"] * (k % 3) + rng.choices(vocabulary, k=k))
    docs = [(i, text(rng.randrange(40))) for i in range(n)]
    docs += [(n, None), (n + 1, ""), (n + 2, "..."), docs[5], (n + 3, docs[5][1]), (None, docs[5][1]), (n + 4, text(30_000))]
    return docs, [(1, text(12)), (2, text(30)), (3, "the"), (4, None), (5, "--"), (6, "unknown"), (7, docs[5][1])]


@pytest.mark.parametrize("options", [{}, {"max_vocabulary": 3, "items_together": 2}], ids=["known terms", "all terms"])
def test_ranks_equal_full_scoring(spark, options):
    docs, items = made_up(random.Random(8), 300)
    frame = spark.createDataFrame([(*d, "extra", 1) for d in docs], DOCS).repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items + items[:1]], ITEMS)
    assert sorted(map(tuple, rank_documents(frame, queries, 6, **options).collect())) == brute(docs, items, 6)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 1)], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
