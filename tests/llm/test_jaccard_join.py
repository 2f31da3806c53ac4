"""The n-gram Jaccard join against all pairs, on small made-up texts."""

import random
import re

import pytest

from salespulse.llm.jaccard_join import keep_one_per_group, similar_documents, similar_documents_query


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    links = [0] * len(docs)
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 80 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, (doc, _) in zip(group, docs):
        smallest[g] = min(smallest.get(g, doc), doc)
    return sorted((doc, len(s), n, smallest[g]) for (doc, _), s, n, g in zip(docs, sets, links, group))


def made_up_documents():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    common = rng.choices(words, k=30)
    docs = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 150])) + common * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(rng.choice([" ", "\n", " \t"]).join(copy).title())
    docs += ["", None, " \n", "one", "ONE", "a b c d e f", "a b c d e g", docs[0], docs[0]]
    rng.shuffle(docs)
    return list(enumerate(docs, 10))


@pytest.mark.parametrize("tile", [4096, 3])
def test_groups_equal_all_pairs(spark, tile):
    docs = made_up_documents()
    docs.append(docs[0])
    found = similar_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, block string"), tile=tile)
    rows = sorted((r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in found.collect())
    assert rows == brute(docs)


def test_one_of_each_group_stays(spark):
    docs = made_up_documents()
    docs += [docs[0], docs[5], docs[5]]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, kept int")
    kept = keep_one_per_group(frame)
    assert kept.columns == frame.columns
    want = sorted({d for d, n, _, c in brute(docs) if n and d == c} | {d for d, n, _, _ in brute(docs) if not n})
    assert sorted(r.doc_id for r in kept.collect()) == want
    assert keep_one_per_group(frame.limit(0)).count() == 0


def test_query_over_tables(spark, sf001):
    out = similar_documents_query(spark, sf001)
    assert out.count() == out.select("doc_id").distinct().count() > out.select("component_id").distinct().count()
