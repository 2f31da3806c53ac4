"""Quality measures against plain Python, and the guarantee of the cutoffs, on made-up texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from salespulse.llm.quality_rules import (RULES, at_most_probability, document_quality_query, judge_quality, proven_cutoffs,
                                          text_measures)


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in often for k in range(3)}))


def test_measures_equal_plain_python(spark):
    rng = random.Random(1)
    parts = ["a", "b", "cé", " ", " ", " ", "\n", "\t", "#", "&x", "\u000b", " ", "\u0085", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 120))) for _ in range(400)]
    texts += [None, "", " \n", "x y z x y z", "a b " * 30_000, " ".join(map(str, range(20_000)))]
    rows = text_measures(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"),
                         "lang").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])


def test_binomial_probability(spark):
    cases = [(0, 10), (3, 40), (17, 2000), (40, 900)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", at_most_probability(F.col("k"), F.col("n"), 0.02).alias("p"))
    for r in rows.collect():
        exact = sum(math.comb(r.n, i) * 0.02**i * 0.98**(r.n - i) for i in range(r.k + 1))
        assert math.isclose(math.exp(r.p), exact, rel_tol=1e-9)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    rng = random.Random(2)
    text = lambda extra: " ".join(f"w{rng.randrange(10**6)}" + extra for _ in range(60))
    docs = [(i, text("#" if i % 10 == 0 else ""), "en", 1) for i in range(3000)] + [(5000, text("#"), None, 1), (5001, None, "en", 1)]
    frame = spark.createDataFrame([*docs, docs[1]], "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(3000)], "doc_id long, quality int")
    rows = judge_quality(frame, labels).collect()
    assert len(rows) == 3003
    assert {r.doc_id for r in rows if not r.kept} == {*range(0, 3000, 10), 5001}
    assert all(r.kept != r.base_failed for r in judge_quality(frame, labels.limit(0)).collect())
    assert judge_quality(frame.limit(0), labels).count() == 0


def test_query_over_tables(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = document_quality_query(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *others = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *others)
        assert r.base_failed == (n < 50 or 100 * others[-1] > 50 * n) and not (r.kept and r.base_failed)


def test_cutoffs_equal_plain_python(spark):
    rng = random.Random(3)
    columns = ["n_symbols", "n_dup_lines", "n_repeat_words", "word_chars", "n_words", "n_lines"]
    rows = [(rng.choice("ab"), rng.choice([0] * 60 + [1, 4]), 0, rng.choice([0] * 300 + [12, 18]), rng.choice([200, 290]), 40, 10)
            for _ in range(2500)]
    found = proven_cutoffs(spark.createDataFrame(rows, "stratum string, " + ", ".join(f"{c} long" for c in columns)), 0.2, 0.05)
    parts = {"symbol_share": (1, 5), "dup_line_share": (2, 6), "repeat_share": (3, 5), "word_length": (4, 5)}
    tests, want = 2 * sum(map(len, RULES.values())), {}
    for stratum in "ab":
        own = [r for r in rows if r[0] == stratum]
        for rule, (part, whole) in parts.items():
            for cutoff in sorted(RULES[rule], reverse=True):
                k = sum(r[part] / r[whole] > cutoff for r in own)
                ways = lambda i: math.lgamma(len(own) + 1) - math.lgamma(i + 1) - math.lgamma(len(own) - i + 1)
                chance = sum(math.exp(ways(i) + i * math.log(0.05) + (len(own) - i) * math.log(0.95)) for i in range(k + 1))
                if chance <= 0.05 / tests:
                    want[stratum, rule] = cutoff
    assert {(r.stratum, r.rule): r.cutoff for r in found.collect()} == want and len(set(want.values())) == 3
