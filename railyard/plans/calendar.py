"""Date dimension: one row per day over a fixed span (1970-01-01 for 29,220 days)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.calendar import calendar_columns

CALENDAR_START = date(1970, 1, 1)
CALENDAR_DAYS = 29220


def date_spine(spark: SparkSession, start: date = CALENDAR_START,
               days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``: a generated range, split across tasks."""
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def dim_calendar(spark: SparkSession, start: date = CALENDAR_START,
                 days: int = CALENDAR_DAYS) -> DataFrame:
    """The date dimension with its 29 attributes, ordered by date key."""
    return (date_spine(spark, start, days).select(*calendar_columns(F.col("d")))
            .orderBy(F.asc_nulls_last("id")))
