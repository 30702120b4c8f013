"""The live poll as a stream that makes its own requests, round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans import realtime
from railyard.plans.live_poll import land_polls
from railyard.plans.publish import append_poll
from railyard.sources.feeds import Feed
from railyard.sources.schemas import POLL_RESPONSES
from railyard.sources.tables import table_exists

ROUNDS_SCHEMA = "poll_id long, requests long, failed long, predictions long, trips long, delayed long"


def round_report(landed: DataFrame) -> DataFrame:
    """One row per round: requests asked and failed, predictions added, their trips, and how many run over a minute late."""
    asked = landed.groupBy("poll_id").agg(
        F.count("*").alias("requests"), F.count(realtime.fetch_error()).alias("failed"))
    added = realtime.flatten_predictions(landed, ("poll_id",)).groupBy("poll_id").agg(
        F.count("*").alias("predictions"), F.count_distinct("trip_id").alias("trips"),
        F.count_if(F.col("arrival_delay") > 60).alias("delayed"))
    return asked.join(added, "poll_id", "left").fillna(0, ["predictions", "trips", "delayed"])


def start_live_polls(spark: SparkSession, feed: Feed, line_clusters: DataFrame, rounds: DataFrame, out_dir: str,
                     checkpoint: str, trigger: dict | None = None):
    """Ask for every cluster in each round of the stream ``rounds``, and keep what comes back.

    Below ``out_dir``: the raw replies in ``landed``, predictions in ``history``, failed
    requests in ``errors`` and a report per round in ``rounds``. A failed request never
    stops the stream. After a restart, replies already landed are not asked for again.
    """
    out = out_dir.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/landed/batch={batch_id}"
        if table_exists(spark, path):
            landed = spark.read.schema(POLL_RESPONSES).parquet(path)
        else:
            landed = land_polls(spark, feed, line_clusters, batch, path)
        append_poll(landed, f"{out}/history", f"{out}/errors", str(batch_id))
        round_report(landed).write.mode("overwrite").parquet(f"{out}/rounds/batch={batch_id}")

    return (rounds.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_rounds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports of all rounds so far."""
    return spark.read.schema(ROUNDS_SCHEMA).parquet(f"{out_dir.rstrip('/')}/rounds/batch=*")
