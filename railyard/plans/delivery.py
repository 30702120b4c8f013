"""Live predictions against the timetable and against what came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.plans.realtime import flatten_predictions, landed_once
from railyard.plans.services import daily_trip_counts, running_dates

CALL = ["trip_id", "service_day", "stop_id", "scheduled_arrival"]


def service_delivery(trips: DataFrame, calendar_dates: DataFrame, current_state: DataFrame) -> DataFrame:
    """Scheduled trips per route and day, how many were seen live and how many were cancelled."""
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("service_day") / 86400).cast("int"))
    live = current_state.groupBy("trip_id", date.alias("service_date")).agg(
        F.min(F.coalesce(F.col("realtime_state") == "CANCELED", F.lit(False))).alias("cancelled"))
    seen = (live.join(trips.select("trip_id", "route_id", "service_id").distinct(), "trip_id")
            .join(running_dates(calendar_dates), ["service_id", "service_date"])
            .groupBy("service_date", "route_id").agg(
                F.count("*").alias("seen"), F.count(F.when(F.col("cancelled"), True)).alias("cancelled")))
    return (daily_trip_counts(trips, calendar_dates).join(live.select("service_date").distinct(), "service_date", "left_semi")
            .join(seen, ["service_date", "route_id"], "left")
            .select("service_date", "route_id", F.col("trips").alias("scheduled"),
                    F.coalesce("seen", F.lit(0)).alias("seen"), F.coalesce("cancelled", F.lit(0)).alias("cancelled"),
                    (F.coalesce("seen", F.lit(0)) / F.col("trips")).alias("seen_share")))


def trip_delay_propagation(responses: DataFrame) -> DataFrame:
    """Change of predicted delay from stop to stop of each trip within one poll."""
    key = ["poll_id", *CALL]
    calls = (flatten_predictions(landed_once(responses, "poll_id"), ("poll_id",))
             .dropna(subset=[*CALL, "arrival_delay"]).groupBy(*key)
             .agg(F.max(F.struct("call_timestamp", "arrival_delay"))["arrival_delay"].alias("arrival_delay")))
    along = Window.partitionBy("poll_id", "trip_id", "service_day").orderBy("scheduled_arrival", "stop_id")
    return calls.select(*key, "arrival_delay", F.lag("stop_id").over(along).alias("previous_stop_id"),
                        (F.col("arrival_delay") - F.lag("arrival_delay").over(along)).alias("delay_change"))


def prediction_accuracy(responses: DataFrame, step_minutes: int = 5) -> DataFrame:
    """How far predictions lie from the last known arrival, by minutes ahead of it."""
    known = flatten_predictions(landed_once(responses)).where("realtime").dropna(subset=[*CALL, "realtime_arrival"])
    # A call is predicted once per poll that sees it coming.
    last = F.max(F.struct("call_timestamp", "realtime_arrival")).over(Window.partitionBy(*CALL))
    judged = known.withColumn("last", last).where(F.col("call_timestamp") < F.col("last.call_timestamp"))
    asked = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', call_timestamp)") / 1e6
    lead = F.col("service_day") + F.col("last.realtime_arrival") - asked
    error = F.col("realtime_arrival") - F.col("last.realtime_arrival")
    return (judged.select((F.floor(lead / (60 * step_minutes)) * step_minutes).cast("int").alias("lead_minutes"), error.alias("error"))
            .groupBy("lead_minutes").agg(F.count("*").alias("predictions"), F.avg("error").alias("mean_error"),
                                         F.avg(F.abs("error")).alias("mean_abs_error")))
