"""Scans of the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.schemas import TABLES

#: Spark allows no more buckets unless told otherwise.
MOST_BUCKETS = 100_000


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name, as the warehouse reads raw tables."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Columns are selected by name and cast to the declared type, so a file that
    stores a narrower or wider numeric type still yields the declared one;
    Parquet column pruning and filter pushdown apply as usual.
    """
    schema = TABLES[name]
    df = lower_names(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).stop_times``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_or_fetch(spark: SparkSession, path: str, fetch) -> DataFrame:
    """Reuse the table saved at ``path``; otherwise build it with ``fetch()``, save it, read it."""
    if not table_exists(spark, path):
        fetch().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None,
                bucket_by: str | None = None) -> DataFrame:
    """Publish a model as a catalog table (full refresh) or as a temporary view.

    ``name`` may carry a schema, which is created if it is missing. Later jobs that join
    or group by the column ``bucket_by`` read the table without a shuffle. Partition
    ``df`` by that column before, so that each bucket is written as one file.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if "." in name:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name.split('.')[0]}`")
        writer = df.write.mode("overwrite").format("parquet")
        if path:
            writer = writer.option("path", path)
        if bucket_by:
            writer = writer.bucketBy(min(MOST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))), bucket_by)
        writer.saveAsTable(name)
    else:
        raise ValueError(f"unknown materialization {kind!r}")
    return spark.table(name)


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and null-filling missing columns."""
    if not frames:
        raise ValueError("nothing to union")
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
