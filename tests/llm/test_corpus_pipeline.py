"""All stages in a row, on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of these rivers carries the most water into the northern sea each spring"


def store(spark, folder, docs, labels, benchmark):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture()
def seen(monkeypatch):
    """The ids that each stage was given."""
    ids = {}

    def watched(name, stage):
        def run(spark, docs, folder):
            ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched(n, s)) for n, s in corpus_pipeline.STAGES])
    return ids


def test_no_documents(spark, tmp_path):
    store(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
