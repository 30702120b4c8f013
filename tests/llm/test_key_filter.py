"""Rows that match keys go, all others stay, also with few bits and odd column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.llm import key_filter


@pytest.mark.parametrize("bits", [1 << 26, 128])
def test_only_matching_rows_go(spark, monkeypatch, bits):
    monkeypatch.setattr(key_filter, "BITS", bits)  # with 128 bits most rows match by chance
    rows = spark.createDataFrame([(i if i % 10 else None, f"t{i % 7}", i) for i in range(200)], "id long, text string, word long")
    keys = spark.createDataFrame([(i, f"t{i % 7}") for i in range(1, 100)] + [(None, "t0")], "id long, text string")
    got = key_filter.without_matches(rows, {"id": F.col("id"), "text": F.col("text")}, keys)
    gone = {(r.id, r.text) for r in keys.collect()}
    assert got.columns == rows.columns
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in rows.collect() if (r.id, r.text) not in gone)
    assert key_filter.without_matches(rows, {"id": F.col("id")}, keys.where("false")).count() == 200
