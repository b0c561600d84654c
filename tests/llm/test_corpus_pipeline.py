"""All stages in order over a small folder with odd rows."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        folder = tempfile.mkdtemp(prefix="run-")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(5, 1), (None, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("a", "one two")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        current = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, folder)
            assert current.columns == docs.columns
        tokens = corpus_pipeline.run(spark, folder)
        assert (tokens.count() > 0) == (docs.count() > 0)
