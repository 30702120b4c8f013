"""Key tests: repeated and null values of a key column, reported as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["model", "column_name", "test", "key_value", "failures"]


def check_unique(df: DataFrame, column: str, model: str) -> DataFrame:
    """One row per non-null value that occurs more than once, with its row count."""
    return (df.select(F.col(column).cast("string").alias("key_value"))
            .filter(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count("*").alias("failures"))
            .filter(F.col("failures") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("test"), "key_value", "failures"))


def check_not_null(df: DataFrame, column: str, model: str) -> DataFrame:
    """One row when the column has nulls, with the number of null rows."""
    return (df.filter(F.col(column).isNull()).groupBy().agg(F.count("*").alias("failures"))
            .filter(F.col("failures") > 0)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.lit("not_null").alias("test"),
                    F.lit(None).cast("string").alias("key_value"), "failures"))


def key_tests(df: DataFrame, column: str, model: str) -> DataFrame:
    return check_unique(df, column, model).unionByName(check_not_null(df, column, model))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, rows, nulls, distinct_values``, all found in one pass.

    ``distinct_values`` comes from a sketch of 16 KB at most, with a standard error below 1 %.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), 14))
    measured = df.agg(F.count("*").alias("rows"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("held"),
                 F.coalesce(distinct(c), F.lit(0)).alias("distinct_values")).alias(f"_{i}") for i, c in enumerate(df.columns)])
    return measured.select("rows", F.inline(F.array(*[f"_{i}" for i in range(len(df.columns))]))).select(
        "column_name", "rows", (F.col("rows") - F.col("held")).alias("nulls"), "distinct_values")
