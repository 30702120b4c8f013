"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railyard.session import run_folder


#: Parquet checks how much it holds only every hundred rows or more, by default.
_EACH_ROW = {f"parquet.{part}.size.row.check.{end}": "1" for part in ("page", "block") for end in ("min", "max")}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read the files, so work that feeds several of them runs once and
    a lost executor costs no more than a read. With ``large_rows``, for rows of a
    megabyte or so, a task holds no more than 8 MB of them before it writes.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.options(**(_EACH_ROW | {"parquet.block.size": str(8 << 20)} if large_rows else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
