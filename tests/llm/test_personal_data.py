"""Personal data against plain Python patterns. All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from salespulse.llm.personal_data import (disclosing_terms, find_personal_data, personal_data_query,
                                          remove_personal_data)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and odd % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return sorted(found)


def test_patterns_match_plain_python(spark):
    rng = random.Random(5)
    parts = ["a.b", "@", "x-1", ".", "co", "_", "%", "+", "12", "255", "256", ".7", "4111 1111 1111 1111", "é", "😀", " ",
             "-", "(", ")", "+49 30", "\n", "5500-0000-0000-0004", "1.2.3.4", "ann@mail.example.org"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500)]
    texts += [None, "", "9" * 50_000, "a" * 3000, "1 " * 50_000, "a@b.c" * 300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    rows = find_personal_data(docs, min_contexts=10**6).select("doc_id", "personal_data.base").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.base] == plain(texts[r.doc_id]), texts[r.doc_id][:200]


def test_disclosing_terms_are_removed_and_others_stay(spark):
    filler = [f"word{i}" for i in range(50)]
    rng = random.Random(6)
    texts = [f"{' '.join(rng.sample(filler, 8))} Quillfeather wrote from qf@example.com {' '.join(rng.sample(filler, 8))}"
             for _ in range(6)]
    texts += [f"{' '.join(rng.sample(filler, 8))} wrote from p{i}@example.com today" for i in range(2000)]
    texts += ["Quillfeather alone", None, texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row_key int")
    assert {r.term for r in disclosing_terms(docs).collect()} == {"Quillfeather"}
    clean = remove_personal_data(docs)
    assert clean.columns == docs.columns
    clean = {r.doc_id: r.text for r in clean.collect()}
    assert clean[2006] == " alone" and clean[2007] is None
    assert clean[0] == texts[0].replace("Quillfeather", "").replace("qf@example.com", "[EMAIL]")
    assert remove_personal_data(docs.limit(0)).count() == 0


def test_every_occurrence_of_a_term_counts_once(spark):
    rng = random.Random(7)
    filler = lambda: " ".join(rng.sample([f"word{i}" for i in range(300)], 12))
    # Made-up names: one always stands twice beside its address, one between two copies of it but as often alone.
    texts = [f"{filler()} Quillfeather, Quillfeather qf@example.com {filler()}" for _ in range(6)]
    texts += [f"{filler()} mb@example.com Marrowby mb@example.com {filler()}" for _ in range(6)]
    texts += [f"{filler()} Marrowby {filler()}" for _ in range(6)]
    texts += [f"{filler()} zt@example.com Zanterell" for _ in range(6)]
    texts += [f"{filler()} from p{i}@example.com {filler()}" for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.term for r in disclosing_terms(docs).collect()} == {"Quillfeather", "Zanterell"}


def test_query_over_tables(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in personal_data_query(spark, odd).collect():
        want = ",".join(f"{list(PATTERNS)[k]}:{a}:{b}" for a, k, b in plain(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
