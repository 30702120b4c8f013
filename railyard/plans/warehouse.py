"""Whole-warehouse jobs: survey ingestion and the full star-schema build."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railyard.functions.distance import register_distance_function
from railyard.functions.ids import file_stem
from railyard.operators.quality import column_profile, key_tests
from railyard.plans import calendar, network, services, surveys, trips
from railyard.sources.csv_io import write_partitioned
from railyard.sources.schemas import SURVEY_CELLS
from railyard.sources.tables import Tables, materialize, path_exists, union_all_by_name
from railyard.sources.workbooks import read_workbooks


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_all_by_name(frames)


def read_survey(spark: SparkSession, out_dir: str, kind: str, schema: StructType) -> DataFrame:
    """One of the written passenger tables; ``line`` stays text."""
    return (spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{kind}")
            .where(F.col("passengers_count").isNotNull()))


def _emptied_lines(spark: SparkSession, df: DataFrame, lines: DataFrame, out_dir: str, kind: str) -> DataFrame:
    """Lines that had rows of this kind and now have none.

    One row of nulls takes the place of a line's old rows; ``read_survey`` leaves it out.
    """
    old = read_survey(spark, out_dir, kind, df.schema).select("line").distinct()
    return lines.join(old, "line", "left_semi").join(df.select("line").distinct(), "line", "left_anti")


def survey_ingest(spark: SparkSession, cells: DataFrame, out_dir: str) -> DataFrame:
    """Write the three passenger tables partitioned by line; summarise per line and kind.

    Ingesting a line's workbook again replaces that line's rows of every kind and no
    other line's. A listed sheet missing from its workbook raises.
    """
    catalogue = surveys.sheet_catalogue(cells)
    tables = {"od": surveys.survey_od(cells, catalogue),
              "line_transfers": surveys.survey_line_transfers(cells, catalogue),
              "mode_transfers": surveys.survey_mode_transfers(cells, catalogue)}
    lines = cells.select(file_stem(F.col("file")).alias("line")).distinct()
    counts = []
    for kind, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{kind}"
        if path_exists(spark, path):
            # A few names at most; read before the write replaces what they are found in.
            emptied = [r.line for r in _emptied_lines(spark, df, lines, out_dir, kind).collect()]
            df = df.unionByName(spark.createDataFrame([(line,) for line in emptied], "line string"),
                                allowMissingColumns=True)
        write_partitioned(df, path, "line")
        if path_exists(spark, path):
            counts.append(read_survey(spark, out_dir, kind, df.schema).groupBy("line").agg(
                F.count("*").alias("rows"), F.sum("passengers_count").alias("passengers"))
                .select("line", F.lit(kind).alias("kind"), "rows", "passengers"))
    return _union(counts)


def survey_ingest_workbooks(spark: SparkSession, folder: str, out_dir: str, lines: list[str] | None = None) -> DataFrame:
    """``survey_ingest`` from the workbooks in ``folder``; one that is missing for a line of ``lines`` raises.

    The decoded cells are written once, since every sheet is read several times.
    """
    path = f"{out_dir.rstrip('/')}/cells"
    read_workbooks(spark, folder, lines).write.mode("overwrite").parquet(path)
    return survey_ingest(spark, spark.read.schema(SURVEY_CELLS).parquet(path), out_dir)


WAREHOUSE_MODELS = ["stg_stop_hierarchy", "stg_trip_indic", "dim_stop", "dim_cluster", "dim_line",
                    "dim_time", "dim_calendar", "fact_relation_stop_line", "fact_services",
                    "fact_stop_flow"]


def schema_of(model: str) -> str:
    """The catalog schema in which a model is published."""
    return "staging" if model.startswith("stg_") else "core"


def published(spark: SparkSession, model: str) -> DataFrame:
    """A model as it was last published, by name."""
    return spark.table(f"{schema_of(model)}.{model}")


def publish_warehouse(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime | None = None) -> None:
    """Build staging, dimensions and facts from scratch, then run the key tests.

    Raw tables load with declared schemas and lower-cased names. Every model is published
    by name with a full refresh, in the schema ``staging`` or ``core``, with its files
    under ``<out_dir>/<schema>/<model>``. The next layer reads the published tables, so
    each layer's lineage starts at a stored table. Visit measures are bucketed by trip,
    and the services fact groups them without another shuffle. Key-test violations are
    stored, never fatal.
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    as_of = as_of or datetime.now()

    def save(df: DataFrame, name: str, bucket_by: str | None = None) -> DataFrame:
        schema = schema_of(name)
        return materialize(df, f"{schema}.{name}", path=f"{out}/{schema}/{name}", bucket_by=bucket_by)

    hierarchy = save(network.stg_stop_hierarchy(t.line_stops, t.gtfs_stops, t.line_clusters, t.cities, as_of),
                     "stg_stop_hierarchy")
    indic = save(trips.stg_trip_indic(t.stop_times), "stg_trip_indic", bucket_by="trip_id")
    stops = save(network.dim_stop(hierarchy), "dim_stop")
    save(network.dim_cluster(hierarchy, as_of), "dim_cluster")
    lines = save(network.dim_line(t.feed_lines, as_of), "dim_line")
    cells = t.survey_cells
    catalogue = surveys.sheet_catalogue(cells)
    save(surveys.dim_time(surveys.survey_mode_transfers(cells, catalogue)), "dim_time")
    dates = save(calendar.dim_calendar(spark), "dim_calendar")
    save(network.fact_relation_stop_line(t.line_stops, lines, stops), "fact_relation_stop_line")
    save(services.fact_services_from_indic(indic, t.trips, t.calendar_dates, t.feed_lines,
                                           t.line_stops, stops, lines, dates), "fact_services")
    save(surveys.fact_stop_flow(surveys.survey_od(cells, catalogue)), "fact_stop_flow")
    (key_tests(lines, "line_id", "dim_line").unionByName(key_tests(stops, "stop_id", "dim_stop"))
     .write.mode("overwrite").parquet(f"{out}/tests/warehouse_tests"))
    register_distance_function(spark)


def warehouse_build(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Publish the whole warehouse and return the row count of each model."""
    publish_warehouse(spark, data_dir, out_dir, as_of)
    return _union([published(spark, m).agg(F.count("*").alias("rows")).select(F.lit(m).alias("model"), "rows")
                   for m in WAREHOUSE_MODELS])


def warehouse_profile(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Publish the whole warehouse and profile every column of each model: rows, nulls and distinct values."""
    publish_warehouse(spark, data_dir, out_dir, as_of)
    return _union([column_profile(published(spark, m)).select(
        F.lit(schema_of(m)).alias("schema_name"), F.lit(m).alias("model"), "*") for m in WAREHOUSE_MODELS])
