"""CSV exports and database sinks: seed loading, overwrite, append and per-line writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.schemas import TABLES
from railyard.sources.tables import lower_names, union_all_by_name

# Raw tables the warehouse loads from CSV exports.
SEED_TABLES = ["feed_lines", "line_stops", "line_clusters", "cities", "gtfs_stops",
               "stop_times", "trips", "calendar_dates"]

#: Tables of ids, clocks and numbers only. No value spans lines, so their files can be read in pieces.
ONE_LINE_TABLES = {"stop_times", "calendar_dates"}

# Blanks are part of a text. An unquoted empty field is null, a quoted one is empty text.
_CSV = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for empty text between the CSV reader, which would make it null, and the result.
_EMPTY = "\ue000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headered UTF-8 CSV folder (one part file per task)."""
    df.write.mode(mode).options(**_CSV).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append a batch as new part files; headers are never repeated inside a file."""
    write_csv(df, path, mode="append")


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema; a header that disagrees fails the read.

    With ``multi_line`` texts may hold line breaks, and each file is one task.
    """
    held = (spark.read.options(**_CSV).option("multiLine", str(multi_line).lower()).option("emptyValue", _EMPTY)
            .option("enforceSchema", "false").option("mode", "FAILFAST").schema(schema).csv(path))
    return held.select(*[
        F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) if kind == "string" else F.col(c)
        for c, kind in held.dtypes])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append to a database table, creating it when absent; no index column is added."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def write_partitioned(df: DataFrame, path: str, column: str = "line") -> None:
    """Overwrite only the partitions present in ``df``: a rerun for one line replaces that line.

    Rows of a partition are brought together first (a very large one is split), so that
    few files are written.
    """
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def seed_load(spark: SparkSession, folder: str, out_dir: str,
              tables: list[str] | None = None) -> DataFrame:
    """Load ``<folder>/<table>.csv`` exports with declared types into raw Parquet tables.

    Column names are lower-cased, ids stay text, and each raw table is fully
    replaced.  Returns one row per table with its loaded row count.
    """
    counts = []
    for name in tables or SEED_TABLES:
        raw = lower_names(read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", TABLES[name],
                                   multi_line=name not in ONE_LINE_TABLES))
        target = f"{out_dir.rstrip('/')}/{name}"
        raw.write.mode("overwrite").parquet(target)
        counts.append(spark.read.parquet(target).groupBy()
                      .agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return union_all_by_name(counts)
