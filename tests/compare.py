"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def rows_of(records, columns, digits):
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 6, drop=()):
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    expected = duck_con.sql(sql).df()
    columns = [c for c in expected.columns if c not in drop]
    got_df = spark_df.select(*columns)
    got = rows_of([r.asDict() for r in got_df.collect()], columns, digits)
    want = rows_of(expected.astype(object).where(expected.notna(), None).to_dict("records"),
                   columns, digits)
    if got != want:
        missing = list((want - got).items())[:8]
        extra = list((got - want).items())[:8]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"missing: {missing}\nextra: {extra}")
    assert [c for c in spark_df.columns if c in columns] == columns, "columns are in another order"
