"""Benchmark matching against a brute-force search, on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from salespulse.llm.decontamination import benchmark_matches, contaminated_documents_query, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        grams = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if size and tuple(doc[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(doc), len(hit), found


def test_matches_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "x1", "Zed"]
    text = lambda n: rng.choice([" ", ", ", "-\n"]).join(rng.choices(vocabulary, k=n))
    items = [("i1", text(30)), ("i2", text(12)), ("i3", "b b É a"), ("i4", ""), ("i5", None), ("i2", text(11))]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(90, None), (91, ""), (92, "..."), (93, items[0][1]), (93, items[0][1]), (None, "w " * 30 + items[1][1])]
    got = benchmark_matches(spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, matches string"),
                            spark.createDataFrame(items, "item_id string, text string"))
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:3])
    rows = sorted(((r.doc_id, r.n_words, r.n_hit, frozenset(m.item_id for m in r.matches)) for r in got.collect()), key=key)
    want = sorted(((i, *brute(t, items)[:2], frozenset(brute(t, items)[2])) for i, t in docs), key=key)
    assert rows == want


def test_longest_match_and_removal(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "x y " + item + " z", "s"), (2, "clean text", "s"), (3, None, None)],
                                 "doc_id long, text string, source string")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    match = benchmark_matches(docs, tests).where("doc_id = 1").first().matches
    assert [tuple(m) for m in match] == [("7", 2, 40)]
    kept = remove_contaminated(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    assert remove_contaminated(docs.limit(0), tests.limit(0)).count() == 0
    assert benchmark_matches(docs, tests.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_query_over_tables(spark, sf001):
    out = contaminated_documents_query(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0 < out.where("contaminated").count() < out.count()
