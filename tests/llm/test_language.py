"""Language identification: held-out accuracy, odd rows, and scores that do not depend on neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd

from loginlens.llm import language


def test_held_out_accuracy(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    found = language.languages_of_documents(spark, tables_dir)
    right = found.where("held_out").join(docs, "doc_id").selectExpr("avg(CAST(lang = lang_pred AS int))").first()[0]
    assert found.count() == docs.count()
    assert right > 0.97


def test_odd_rows(odd_docs, no_docs, odd_dir, spark):
    rows = {r.doc_id: r for r in language.identify(odd_docs).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.identify(no_docs).collect() == []
    assert language.drop_unidentified(no_docs).collect() == []
    unlabelled = odd_docs.withColumn("lang", odd_docs["lang"].substr(5, 0)).where("lang != ''")
    assert language.identify(unlabelled).collect() == []
    kept = language.drop_unidentified(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert "n_chars" in kept.columns and kept.where("text IS NULL").count() == 0


def test_neighbours_change_nothing_and_parts_next_to_nothing(monkeypatch):
    weights = np.random.default_rng(1).normal(size=(2, language.BUCKETS + 1))
    weights[:, -1] = 0
    model = language.Model(["a", "b"], np.zeros(2), weights)
    texts = ["Some words, 12 of them", "x", "Ünd", "汉字 🙂 more"]
    alone = [model.predict(pd.Series([t]))[1][0] for t in texts]
    assert np.allclose(model.predict(pd.Series(texts))[1], alone)
    monkeypatch.setattr(language, "PART_CHARS", 50)
    whole = language.trigram_buckets(["some words of a text " * 50])[0]
    parts = [language.trigram_buckets(p)[0] for _, p in language._parts(["some words of a text " * 50])]
    counts = [np.bincount(np.concatenate(b), minlength=language.BUCKETS + 1)[:-1] for b in ([whole], parts)]
    # Each part's end adds two trigrams that reach into the padding.
    assert len(parts) == 21 and 0 <= (counts[1] - counts[0]).sum() <= 2 * 21 and (counts[1] >= counts[0]).all()
