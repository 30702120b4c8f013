"""Structured Streaming jobs over landed live stop-time responses.

Landed responses are read as a file stream with their declared schema. A response can
land twice, in different batches, and counts once however late its copy lands. The
history keeps the ids landed so far in a table by poll date, and a batch looks up only
the dates it holds. The current state and the delay windows are aggregates whose state
Spark keeps; a batch writes only the keys that it changed.

Every sink is written per micro-batch under that batch's id, so a batch replayed after
a restart overwrites its own output: no row is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.payloads import array_items
from railyard.operators.latest import first_per_key
from railyard.plans import realtime
from railyard.sources.schemas import STOPTIME_RECORD, STOPTIME_RESPONSES, STOPTIME_TIME
from railyard.sources.tables import path_exists


def read_responses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Landed responses under ``path`` (a folder or file glob) as a stream."""
    reader = spark.readStream.schema(STOPTIME_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_IDS = "response_id long, poll_date date, batch_id long"


def first_landed(batch: DataFrame, batch_id: int, ids_path: str) -> DataFrame:
    """Rows of the batch whose response no earlier batch held, each response once.

    The ids are noted under this batch, and only those of earlier batches are looked up,
    so that a replay gives the same rows.
    """
    spark = batch.sparkSession
    dated = batch.dropDuplicates(["response_id"]).withColumn(
        "poll_date", F.coalesce(F.to_date("call_timestamp"), F.lit("1970-01-01").cast("date")))
    folders = [f"{ids_path.rstrip('/')}/poll_date={r.poll_date}" for r in dated.select("poll_date").distinct().collect()]
    folders = [f for f in folders if path_exists(spark, f)]
    if folders:
        earlier = (spark.read.schema(_IDS).option("basePath", ids_path).parquet(*folders)
                   .where(F.col("batch_id") < batch_id).select("response_id"))
        dated = dated.join(earlier, "response_id", "left_anti")
    (dated.select("response_id", "poll_date", F.lit(batch_id).cast("long").alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("poll_date", "batch_id").parquet(ids_path))
    return dated.select(*batch.columns)


def _refuse_foreign_output(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Raise if a new checkpoint would start over existing output.

    Its batch numbers restart, so it would replace some rows of the old run and miss others.
    """
    if path_exists(spark, path) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} holds the output of another run's checkpoint; start {checkpoint} over a new path")


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of an append sink as one table."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")


def start_poll_stream(responses: DataFrame, history_path: str, errors_path: str,
                      checkpoint: str, jdbc_url: str | None = None,
                      jdbc_table: str = "stops_realtime", jdbc_properties: dict | None = None,
                      trigger: dict | None = None):
    """Flatten landed responses into the predictions history as they arrive.

    Side output: failed requests go to ``errors_path``.  When ``jdbc_url`` is
    given, each batch is also appended to a database table.
    """
    _refuse_foreign_output(responses.sparkSession, history_path, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = first_landed(batch, batch_id, f"{history_path.rstrip('/')}-ids").persist()
        realtime.flatten_predictions(batch).write.mode("overwrite").parquet(
            _batch_path(history_path, batch_id))
        realtime.realtime_fetch_errors(batch).write.mode("overwrite").parquet(
            _batch_path(errors_path, batch_id))
        if jdbc_url:
            (realtime.flatten_predictions(batch).write
             .jdbc(jdbc_url, jdbc_table, mode="append", properties=jdbc_properties or {}))
        batch.unpersist()

    return (responses.writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


PREDICTIONS_SCHEMA = T.StructType([
    T.StructField(c, t, True) for c, t in [
        ("call_timestamp", T.TimestampNTZType()), ("cluster_id", T.StringType()),
        ("pattern_id", T.StringType()), ("pattern_desc", T.StringType()),
        ("pattern_dir", T.IntegerType()), ("pattern_last_stop", T.StringType()),
        ("stop_id", T.StringType()), ("scheduled_arrival", T.IntegerType()),
        ("scheduled_departure", T.IntegerType()), ("realtime_arrival", T.IntegerType()),
        ("realtime_departure", T.IntegerType()), ("arrival_delay", T.IntegerType()),
        ("departure_delay", T.IntegerType()), ("timepoint", T.BooleanType()),
        ("realtime", T.BooleanType()), ("realtime_state", T.StringType()),
        ("service_day", T.LongType()), ("trip_id", T.StringType()), ("headsign", T.StringType())]])

ERRORS_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("call_timestamp", T.TimestampNTZType()),
    T.StructField("cluster_id", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType())])

CURRENT_STATE_SCHEMA = T.StructType([f for f in PREDICTIONS_SCHEMA.fields
                                     if f.name in realtime.CURRENT_STATE_COLUMNS])
CURRENT_STATE_SCHEMA = T.StructType(sorted(
    CURRENT_STATE_SCHEMA.fields, key=lambda f: realtime.CURRENT_STATE_COLUMNS.index(f.name)))


def _write_changes(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None):
    """Run an aggregate as a stream; each batch writes the keys it changed."""
    _refuse_foreign_output(changes.sparkSession, path, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return (changes.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_current_state_stream(responses: DataFrame, state_path: str, checkpoint: str,
                               trigger: dict | None = None):
    """Keep the latest prediction per (trip, stop, service day) as responses land.

    Copies of a response need no deduplication here: the latest row wins however often it comes.
    """
    return _write_changes(realtime.realtime_current_state(realtime.flatten_predictions(responses)),
                          state_path, checkpoint, trigger)


def read_current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current state that the batches below ``state_path`` add up to."""
    return realtime.realtime_current_state(read_batches(spark, state_path, CURRENT_STATE_SCHEMA))


def half_hour_start(ts: Column) -> Column:
    """Start of the half hour holding a wall-clock timestamp (no time zone involved)."""
    hour = F.date_trunc("hour", ts).cast("timestamp_ntz")
    return F.when(F.minute(ts) >= 30, hour + F.expr("INTERVAL 30 MINUTES")).otherwise(hour)


WINDOWS_SCHEMA = ("cluster_id string, window_start timestamp_ntz, window_end timestamp_ntz, predictions long, "
                  "delayed long, avg_arrival_delay double, max_arrival_delay int")


def response_delays(responses: DataFrame) -> DataFrame:
    """One small row per usable response with predictions: its cluster, half hour, and delays summed up."""
    record = lambda item: F.coalesce(F.from_json(item, STOPTIME_RECORD)["times"], F.array().cast("array<string>"))
    calls = F.flatten(F.transform(array_items(F.col("body")), record))
    delays = F.transform(calls, lambda call: F.from_json(call, STOPTIME_TIME)["arrivalDelay"])
    known = F.filter("delays", lambda d: d.isNotNull())
    return (responses.where(realtime.usable(responses))
            .select("response_id", "cluster_id", half_hour_start(F.col("call_timestamp")).alias("window_start"), delays.alias("delays"))
            .where(F.size("delays") > 0)
            .select("response_id", "cluster_id", "window_start", F.size("delays").alias("n"),
                    F.size(F.filter("delays", lambda d: d > 60)).alias("late"), F.size(known).alias("known"),
                    F.aggregate(known, F.lit(0).cast("long"), lambda a, d: a + d).alias("total"),
                    F.array_max("delays").alias("most")))


def delay_windows(responses: DataFrame) -> DataFrame:
    """Half-hour delay summary per cluster; a null cluster is one group of its own.

    Only the small rows are shuffled, first by response to drop copies, then by window.
    """
    return (response_delays(responses).dropDuplicates(["response_id"]).groupBy("cluster_id", "window_start")
            .agg(F.sum("n").alias("predictions"), F.sum("late").alias("delayed"),
                 F.try_divide(F.sum("total"), F.sum("known")).cast("double").alias("avg_arrival_delay"),
                 F.max("most").alias("max_arrival_delay"))
            .select("cluster_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 30 MINUTES")).alias("window_end"),
                    "predictions", "delayed", "avg_arrival_delay", "max_arrival_delay"))


def start_delay_windows_stream(responses: DataFrame, windows_path: str, checkpoint: str,
                               trigger: dict | None = None):
    """``delay_windows``, updated as responses land, late ones included."""
    return _write_changes(delay_windows(responses), windows_path, checkpoint, trigger)


def read_delay_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    """Each window as the last batch that changed it left it."""
    schema = T.StructType.fromDDL(f"{WINDOWS_SCHEMA}, batch_id long")
    return first_per_key(read_batches(spark, windows_path, schema), ["cluster_id", "window_start"],
                         -F.col("batch_id")).drop("batch_id")


# Reference SQL (DuckDB dialect) of the final window table, used by the tests.
REALTIME_DELAY_WINDOWS_SQL = f"""
WITH p AS ({realtime.INGEST_REALTIME_SQL}),
w AS (SELECT *, date_trunc('hour', call_timestamp)
               + CASE WHEN minute(call_timestamp) >= 30 THEN INTERVAL 30 MINUTE
                      ELSE INTERVAL 0 MINUTE END AS window_start FROM p)
SELECT cluster_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS predictions, count(*) FILTER (WHERE arrival_delay > 60) AS delayed,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM w GROUP BY cluster_id, window_start
"""
