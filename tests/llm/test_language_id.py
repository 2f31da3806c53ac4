"""Language identification: gradients, odd rows and held-out accuracy."""

import numpy as np

from salespulse.llm.language_id import (LanguageModel, document_languages_query, has_letter, identify_languages,
                                        keep_known_languages, train_language_model)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = LanguageModel(["a", "b"], hidden=3)
    for side in model.sides:
        side.weights = {k: w.astype(np.float64) for k, w in side.weights.items()}
    x, truth = list(rng.integers(97, 101, (5, 4))), np.array([0, 1, 1, 0])

    def forward(keep=None):
        scores = np.zeros((5, 4, 2))
        for i, (side, order) in enumerate(model.orders(5)):
            h = np.zeros((4, 3))
            for t in order:
                out = side.step(x[t], h)
                if keep is not None:
                    keep[i].append((h, out))
                h = out[0]
                scores[t] += h @ side.weights["out"]
        return model.probabilities(scores)

    loss = lambda: -np.log(forward()[:, np.arange(4), truth]).sum()
    kept = [[], []]
    error = forward(kept)
    error[:, np.arange(4), truth] -= 1
    for own, (side, order) in zip(kept, model.orders(5)):
        for name, grad in side.gradients(x, order, own, error).items():
            w = side.weights[name]
            for at in [tuple(rng.integers(s) for s in w.shape) if name != "byte" else (98, k) for k in range(6)]:
                old = w[at]
                w[at] = old + 1e-4
                up = loss()
                w[at] = old - 1e-4
                down = loss()
                w[at] = old
                assert abs((up - down) / 2e-4 - grad[at]) < 2e-2 * max(1, abs(grad[at]))


def test_odd_rows_and_filter(spark):
    texts = {"x": "abba abab baba ", "y": "zyxz yxzy xyzz "}
    labelled = spark.createDataFrame([(i, texts[k] * 20, k) for i, k in enumerate("xyxyxy")],
                                     "doc_id long, text string, lang string")
    model = train_language_model(labelled)
    docs = spark.createDataFrame([(1, "baba abba", 1), (2, "xyzz zyxz " * 9000, 2), (3, None, None), (4, "", 4), (5, "12 !_", 5),
                                  (1, "baba abba", 1)], "doc_id long, text string, score int")
    rows = {(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()}
    assert rows == {(1, "x"), (2, "y"), (3, "und"), (4, "und"), (5, "und")}
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2]
    assert train_language_model(labelled.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0


def test_letters():
    assert [has_letter(t) for t in ("²½①", "12 _-", "½a", "ª", "日", "")] == [False, False, True, True, True, False]


def test_held_out_accuracy(spark, sf01):
    found = document_languages_query(spark, sf01).where("held_out")
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    hits = [r.lang == r.lang_pred for r in found.join(truth, "doc_id").collect()]
    assert len(hits) > 100 and np.mean(hits) >= 0.95, np.mean(hits)
