"""The live poll from end to end: choose clusters, ask for each, land the replies, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans import realtime
from railyard.plans.publish import append_poll
from railyard.sources.feeds import Feed
from railyard.sources.schemas import POLL_RESPONSES


def land_polls(spark: SparkSession, feed: Feed, line_clusters: DataFrame, polls: DataFrame, path: str) -> DataFrame:
    """Ask once per poll for every cluster of the network and write the replies to ``path``.

    ``polls`` has ``poll_id``, usually one row. The result has the columns of landed
    responses; ``call_timestamp`` is the moment of the request.
    """
    # A poll has one row, and a backfill one per half hour: their product with the clusters is the work itself.
    requests = realtime.poll_cluster_keys(line_clusters).withColumnRenamed("cluster_code", "key").join(
        polls.select("poll_id").distinct())
    replies = feed.fetch(spark, "stoptimes", requests)
    replies.select(
        F.xxhash64("poll_id", F.coalesce("key", F.lit("")), F.col("key").isNull()).alias("response_id"), "poll_id",
        "call_timestamp", F.col("key").alias("cluster_id"), "status", "body").write.mode("overwrite").parquet(path)
    return spark.read.schema(POLL_RESPONSES).parquet(path)


def live_poll(spark: SparkSession, feed: Feed, line_clusters: DataFrame, polls: DataFrame, out_dir: str,
              batch: str) -> DataFrame:
    """Run the polls, append their predictions to the history and their failures to the error table.

    ``batch`` labels this run's rows, so that a rerun replaces them. Returns one row per
    poll and cluster: ``status``, ``error`` (null if usable) and how many ``predictions`` it added.
    """
    out = out_dir.rstrip("/")
    landed = land_polls(spark, feed, line_clusters, polls, f"{out}/landed/batch={batch}")
    append_poll(landed, f"{out}/history", f"{out}/errors", batch)
    added = realtime.flatten_predictions(landed, ("response_id",)).groupBy("response_id").agg(
        F.count("*").alias("predictions"))
    return landed.select("response_id", "poll_id", F.col("cluster_id").alias("cluster_code"), "status",
                         realtime.fetch_error().alias("error")).join(added, "response_id", "left").select(
        "poll_id", "cluster_code", "status", "error", F.coalesce("predictions", F.lit(0)).alias("predictions"))
