"""All stages on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def test_stages_keep_clean_documents(spark, scratch_dir):
    passage = prose(500, 12)
    rows = [(i, f"{prose(i, 60)}\nShared menu line", "en", "a") for i in range(20)]
    rows += [(30, rows[0][1], "en", "a"), (31, f"{prose(31, 40)} {passage}", "en", "b"), (32, "1234 -- 5678", "en", "b"), (33, None, None, None)]
    docs = documents(spark, rows).selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as bigint) n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in got} == set(range(20))
    assert all(r.restored and "Shared menu line" not in r.text and len(r.text) == r.n_chars for r in got)
