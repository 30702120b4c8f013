"""Latest-record-wins reduction, the core of every current-state table.

It is a plain aggregate, so it also runs as a stream, whose state then holds one record
per key. Applying it twice, or to old results and new rows together, gives the same
result, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order``."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_first")).select(
        *[c if c in keys else F.col(f"_first.{c}") for c in df.columns])


def nulls_last(value: Column) -> Column:
    """A part of an order in which null comes last."""
    return F.struct(value.isNull(), value)
