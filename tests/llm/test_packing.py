"""Packing: an exact round trip of every document's ids, and no padding."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from salespulse.llm.packing import fill_gaps, first_fit_decreasing, pack_documents, packed_documents_query
from salespulse.llm.tokens import PieceTokenizer
from salespulse.llm.words import in_parts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_piecewise_ids_equal_the_tokenizers():
    rng = random.Random(1)
    alphabet = [" ", "  ", "\n", "\t ", "a", "the", "é", "ß", "'s", "'", "12", ".", "...", " ", " ", "’",
                "日本", "😀", "<|endoftext|>", "\u0085", "\x1c", "\r\n", "Ab"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)] + ["", " ", "a ", " a", "x" * 50_000]
    tokenizer = PieceTokenizer(FILE)
    for _ in range(2):
        assert [i.tolist() for i in tokenizer.encode([t.encode() for t in texts])] == reference_ids(texts)


def test_first_fit_decreasing_matches_a_plain_scan():
    rng = random.Random(2)
    pieces = [(i, 0, rng.randrange(1, 64)) for i in range(300)]
    plain = []
    for p in sorted(pieces, key=lambda p: (-p[2], p[0])):
        home = next((s for s in plain if sum(q[2] for q in s) + p[2] <= 64), None)
        home.append(p) if home else plain.append([p])
    packed = first_fit_decreasing(pieces, 64)
    assert packed == plain
    sizes = [sum(p[2] for p in s) for s in fill_gaps(packed, 64)]
    assert sum(sizes) == sum(p[2] for p in pieces) and all(s & (s - 1) == 0 and 0 < s <= 64 for s in sizes)


def test_round_trip(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["alpha", "beta,", "gamma\n", "ñu"], k=rng.randrange(300))), "x") for i in range(80)]
    docs += [(200, None, None), (201, "", None), (202, "long " * 9000, None), (None, "no id", None)]
    packed = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, start string"), FILE,
                            length=256, group_bytes=20_000).collect()
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for (key, text, _), ids in zip(docs, reference_ids([t or "" for _, t, _ in docs])):
        pieces = sorted(by_doc[key])
        assert [i for p in pieces for i in p[1]] == [*ids, 1] and pieces[0][2] == len(ids) + 1
    for pieces in by_sequence.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total & (total - 1) == 0 and total <= 256


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same")], "doc_id long, text string")
    assert pack_documents(docs, FILE).count() >= 2
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_query_over_tables(spark, sf001):
    out = packed_documents_query(spark, sf001)
    assert out.select("doc_id").distinct().count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_parts_keep_every_row():
    import pyarrow as pa
    texts = ["a" * n for n in (3, 9, 0, 1, 25, 2)] + [None, "b"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], ["n", "text"])
    parts = list(in_parts(iter([batch, batch.slice(0, 0)]), 1, 10))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict() and len(parts) > 3
