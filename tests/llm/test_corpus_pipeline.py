"""The corpus pipeline over small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, tmp_path):
    prose = "the river bends where the old mill stands and number {} watches the water go by all day long"
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = [(i, (prose.format(i) + f" word{i} ") * (i % 3 + 1), "en", "s", 90) for i in range(30)]
    docs += [(50, docs[7][1], "en", "s", 90), (51, f"see {item} here", "en", "s", 60), (52, None, None, None, None),
             (53, "", "en", None, 0), (54, "12 34", "en", "s", 5), (55, "write to ann@mail.example.org today please", "en", "s", 40)]
    frame = spark.createDataFrame(docs, SCHEMA)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == frame.columns, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {*range(30), 55}
    assert rows[55].text == "write to [EMAIL] today please" and rows[55].n_chars == 29
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
