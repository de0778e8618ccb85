"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import corpus_pipeline
from fleet_exposure.llm import queries
from tests.llm.test_text_filters import labelled_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    texts = labelled_texts(400, 8)
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, (t, _) in enumerate(texts)]
    long_text = texts[1][0] + " and more words" * 20
    rows += [(1000 + k, long_text, "en", "copies", 1) for k in range(30)] + [(2000, None, None, None, None), (None, "no id", "en", "s1", 5)]
    rows += [(1000, long_text, "en", "copies", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, toxic) for k, (_, toxic) in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = queries.read(spark, folder, "documents")
    clean = corpus_pipeline.without_toxic(spark, docs, folder)
    assert clean.columns == docs.columns
    ids = {r["doc_id"] for r in clean.collect()}
    wrong = sum((k in ids) == bool(toxic) for k, (_, toxic) in enumerate(texts))
    assert wrong < 0.03 * len(texts) and {2000, None} <= ids

    single = corpus_pipeline.without_near_duplicates(spark, docs, folder).collect()
    assert sum(r["source"] == "copies" for r in single) == 1
    assert sum(r["doc_id"] is None for r in single) == 1

    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "source", "ids", "decoded"] and out.count() > 100
    given = {(i, text or "") for i, text, *_ in rows}
    assert all((r["doc_id"], r["decoded"]) in given and bool(r["ids"]) == bool(r["decoded"]) for r in out.collect())


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
