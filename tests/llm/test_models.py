"""Trained operators: gradients, held-out accuracy, and odd documents."""

from __future__ import annotations

import os

import numpy as np

from clickpath.llm import language, queries, toxicity

ODD = [None, "", "12 34 !", "x", "word " * 50_000]


def test_gradients_match_finite_differences():
    model = language.LanguageModel(["a", "b", "c"], units=3)
    rng = np.random.default_rng(0)
    symbols, wanted = rng.integers(0, 256, (7, 5)).astype("u1"), rng.integers(0, 3, 5)
    for part in (*model.layers, model.output):
        for name in part:
            part[name] = part[name].astype(float)

    def loss():
        chances, _ = model.positions(symbols)
        return -np.log(chances[:, np.arange(5), wanted]).sum()

    kept = ([], [])
    slope, _ = model.positions(symbols, kept)
    slope[:, np.arange(5), wanted] -= 1
    to_states = slope @ model.output["weights"].T
    found = language.back_through_time(model.layers[0], symbols, kept[0], to_states[:, :, :3])
    for name, at in (("gates", (1, 2)), ("gates", (0, 5)), ("state", (2, 1)), ("state_bytes", (symbols[3, 2], 1))):
        weight = model.layers[0][name]
        keep = weight[at]
        weight[at] = keep + 1e-2
        above = loss()
        weight[at] = keep - 1e-2
        below = loss()
        weight[at] = keep
        assert abs((above - below) / 2e-2 - found[name][at]) < 1e-2


def test_language_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert len(found) > 100
    assert (found["lang"] == found["lang_pred"]).mean() >= 0.98
    assert found["score"].between(0, 1).all()


def test_language_of_odd_documents(spark, documents):
    rows = [(f"the quick brown fox number {i}", "en", "a") for i in range(20)]
    rows += [(f"der schnelle braune Fuchs Nummer {i}", "de", "a") for i in range(20)]
    docs = documents([*rows, *[(t, None, None) for t in ODD]])
    model = language.fit_language_model(docs)
    found = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert [found[41 + i].lang_pred == "und" for i in range(5)] == [True, True, True, False, False]
    assert found[41].score == 0
    none = language.fit_language_model(docs.limit(0))
    assert none is None
    assert {r.lang_pred for r in language.with_language(docs, none).collect()} == {"und"}


def test_toxicity_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic, flagged = found["toxic"] == 1, found["predicted"] == 1
    assert toxic.sum() > 20
    assert (toxic & flagged).sum() >= 0.9 * toxic.sum()
    assert (~toxic & flagged).sum() <= 0.01 * (~toxic).sum()


def test_toxicity_of_odd_documents(spark, documents):
    # Both kinds of text are made up for this test.
    docs = documents([f"a fine day number {i}" for i in range(60)] + [f"you awful brute {i}" for i in range(20)] + ODD)
    labels = docs.where("doc_id <= 80").selectExpr("doc_id", "int(doc_id > 60) AS toxic")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i > 60) for i in range(1, 81))
    assert all(scores[i] < 0.5 for i in range(81, 86))
    nothing = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert max(r.score for r in toxicity.toxicity_scores(docs, nothing).collect()) < 0.5
