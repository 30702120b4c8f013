"""Scheduled supply: departures by survey time band, beside demand, and reach from the central station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clocks import clock_seconds
from railyard.functions.lookups import band_at, line_capacity
from railyard.plans.services import running_dates
from railyard.plans.surveys import ALL
from railyard.plans.trips import trip_durations_seconds
from railyard.session import ensure_checkpoint_dir

DAY = 24 * 3600


def _running_days(calendar_dates: DataFrame) -> DataFrame:
    return running_dates(calendar_dates).groupBy("service_id").agg(F.count("*").alias("days"))


def stop_departures_by_band(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Scheduled departures per timetable stop and survey time band, in all and per day.

    Visits are counted per stop, service and band before they meet the number of days
    that the service runs, so no visit is multiplied by the calendar.
    """
    visits = (stop_times.where("departure_time is not null").groupBy("trip_id", "stop_sequence", "stop_id")
              .agg(F.min(clock_seconds(F.col("departure_time"))).alias("seconds"))
              .withColumn("timelaps", band_at(F.col("seconds") % DAY)))
    counted = (visits.join(trips.select("trip_id", "service_id").distinct(), "trip_id")
               .groupBy("stop_id", "service_id", "timelaps").agg(F.count("*").alias("visits")))
    dates = running_dates(calendar_dates).agg(F.count_distinct("service_date").alias("dates"))
    return (counted.join(_running_days(calendar_dates), "service_id").groupBy("stop_id", "timelaps")
            .agg(F.sum(F.col("visits") * F.col("days")).alias("departures"))
            .join(F.broadcast(dates))  # one row
            .select("stop_id", "timelaps", "departures", (F.col("departures") / F.col("dates")).alias("departures_per_day")))


def line_supply_demand(trips: DataFrame, stop_times: DataFrame, calendar_dates: DataFrame, feed_lines: DataFrame,
                       od: DataFrame) -> DataFrame:
    """Places offered on an average running day beside surveyed passengers, per line and time band."""
    demand = (od.where((F.col("goal") == ALL) & (F.col("line_direction") != ALL) & (F.col("timelaps") != ALL))
              .groupBy("line", "timelaps").agg(F.sum("passengers_count").alias("passengers")))
    services = trips.select("trip_id", F.col("route_id").alias("line"), "service_id").distinct()
    starts = (trip_durations_seconds(stop_times).where("departure_seconds is not null")
              .select("trip_id", band_at(F.col("departure_seconds") % DAY).alias("timelaps")))
    offered = (services.join(starts, "trip_id").groupBy("line", "service_id", "timelaps").agg(F.count("*").alias("trips"))
               .join(_running_days(calendar_dates), "service_id")
               .groupBy("line", "timelaps").agg(F.sum(F.col("trips") * F.col("days")).alias("trips")))
    dates = (services.select("line", "service_id").distinct().join(running_dates(calendar_dates), "service_id")
             .groupBy("line").agg(F.count_distinct("service_date").alias("dates")))
    lines = feed_lines.select(F.col("id").alias("line_id"), F.col("shortname").alias("line"),
                              line_capacity(F.col("type")).alias("capacity"))
    per_day = F.coalesce(F.try_divide("trips", "dates"), F.lit(0.0))
    return (lines.join(demand, "line").join(offered, ["line", "timelaps"], "left").join(dates, "line", "left")
            .withColumn("trips_per_day", per_day)
            .withColumn("places_per_day", F.col("trips_per_day") * F.col("capacity"))
            .select("line_id", "line", "timelaps", "passengers", "trips_per_day", "places_per_day",
                    F.try_divide("passengers", "places_per_day").alias("load")))


def earliest_arrivals(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, service_date: str,
                      origin: str, start_seconds: int) -> DataFrame:
    """Earliest arrival at every stop that can be reached from ``origin``, changing at stops as needed.

    Each round boards every trip at the stops reached so far and keeps the best arrival
    per stop. It ends when no arrival improves, after as many rounds as the longest
    useful chain of trips. Trips are the groups of the window, and a trip is short.
    """
    ensure_checkpoint_dir(stop_times.sparkSession)
    running = trips.join(running_dates(calendar_dates).where(F.col("service_date") == F.lit(service_date).cast("date")),
                         "service_id", "left_semi").select("trip_id")
    visits = stop_times.join(running, "trip_id", "left_semi").select(
        "trip_id", "stop_id", "stop_sequence", clock_seconds(F.col("arrival_time")).alias("arrives"),
        clock_seconds(F.col("departure_time")).alias("departs")).distinct().checkpoint()
    earlier = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    # Of the boardings before a stop the earliest departure bars the fewest arrivals.
    boarded = F.min(F.when(F.col("departs") >= F.col("arrival_seconds"), F.col("departs"))).over(earlier)
    reached = stop_times.sparkSession.createDataFrame([(origin, start_seconds)], "stop_id string, arrival_seconds int")
    while True:
        left = (visits.join(reached, "stop_id", "left").withColumn("boarded", boarded)
                .where(F.col("arrives") >= F.col("boarded"))
                .groupBy("stop_id").agg(F.min("arrives").alias("arrival_seconds")))
        best = reached.unionByName(left).groupBy("stop_id").agg(F.min("arrival_seconds").alias("arrival_seconds")).checkpoint()
        if best.exceptAll(reached).isEmpty():
            return best
        reached = best
