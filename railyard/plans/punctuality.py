"""What live delays mean for passengers: delays by dimension, missed connections and uneven service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.lookups import band_at
from railyard.plans.realtime import flatten_predictions, landed_once
from railyard.plans.surveys import ALL, survey_cluster_load

DAY = 86_400
CALL = ["cluster_id", "pattern_id", "trip_id", "service_day", "stop_id", "scheduled_arrival", "scheduled_departure"]


def line_of(pattern: Column) -> Column:
    """The line of a route pattern: ``SEM:A`` of ``SEM:A:0:01``."""
    return F.substring_index(pattern, ":", 2)


def _band(scheduled: Column) -> Column:
    return band_at(F.pmod(scheduled, F.lit(DAY)))


def keyed_delays(current_state: DataFrame, stops: DataFrame, lines: DataFrame, bands: DataFrame,
                 dates: DataFrame) -> DataFrame:
    """The last predicted delay of each trip at each stop, with the keys of its dimensions.

    ``known`` says whether date, stop, line and band are all in their dimensions. Repeated
    dimension keys never multiply rows.
    """
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("service_day") / DAY).cast("int"))
    rows = current_state.select(
        (F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)).alias("service_date_id"), "stop_id",
        line_of(F.col("pattern_id")).alias("line_id"), _band(F.col("scheduled_arrival")).alias("timelaps_label"),
        "trip_id", "service_day", "realtime_state", "scheduled_arrival", "arrival_delay", "departure_delay")
    keys = {"service_date_id": dates.select(F.col("id").alias("service_date_id")), "stop_id": stops.select("stop_id"),
            "line_id": lines.select("line_id")}
    for name, dimension in keys.items():
        rows = rows.join(dimension.distinct().withColumn(f"has_{name}", F.lit(True)), name, "left")
    rows = rows.join(bands.groupBy("timelaps_label").agg(F.min("timelaps_id").alias("timelaps_id")), "timelaps_label", "left")
    known = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in [*(f"has_{n}" for n in keys), "timelaps_id"]], F.lit(True))
    return rows.select("service_date_id", "stop_id", "line_id", "timelaps_id", "trip_id", "service_day", "realtime_state",
                       "scheduled_arrival", "arrival_delay", "departure_delay", known.alias("known"))


def passenger_delay(od: DataFrame, current_state: DataFrame, feed_lines: DataFrame, line_clusters: DataFrame) -> DataFrame:
    """Passenger minutes lost to late arrivals per line, cluster and time band.

    Surveyed alightings meet live delays through the clusters' names. Delays and
    passengers are both added up before they meet, so a busy cluster is one row per band.
    """
    name = lambda c: F.lower(F.trim(c)).alias("name")
    alighting = (survey_cluster_load(od)
                 .where((F.col("goal") == ALL) & (F.col("line_direction") != ALL) & (F.col("timelaps") != ALL))
                 .groupBy(F.col("line").alias("shortname"), name("cluster_name"), "timelaps")
                 .agg(F.sum("alightings").alias("passengers")))
    clusters = (line_clusters.select("line_id", F.col("code").alias("cluster_code"), name("name")).dropna().distinct()
                .join(feed_lines.select(F.col("id").alias("line_id"), "shortname"), "line_id"))
    passengers = (clusters.join(alighting, ["shortname", "name"]).groupBy("line_id", "cluster_code", "timelaps")
                  .agg(F.sum("passengers").alias("passengers")))
    delays = (current_state.where("arrival_delay is not null")
              .groupBy(line_of(F.col("pattern_id")).alias("line_id"), F.col("cluster_id").alias("cluster_code"),
                       _band(F.col("scheduled_arrival")).alias("timelaps"))
              .agg(F.count("*").alias("calls"), F.avg("arrival_delay").alias("mean_delay")))
    return passengers.join(delays, ["line_id", "cluster_code", "timelaps"]).select(
        "line_id", "cluster_code", "timelaps", "passengers", "calls", "mean_delay",
        (F.col("passengers") * F.col("mean_delay") / 60).alias("passenger_minutes"))


def live_calls(responses: DataFrame) -> DataFrame:
    """Each call of a trip that ran, with its last predicted ``live_arrival`` and ``live_departure``."""
    known = flatten_predictions(landed_once(responses)).dropna(subset=[*CALL, "realtime_arrival", "realtime_departure"])
    last = lambda c: F.max(F.struct("call_timestamp", c))[c]
    return (known.where("realtime_state is null or realtime_state <> 'CANCELED'").groupBy(*CALL)
            .agg(last("realtime_arrival").alias("live_arrival"), last("realtime_departure").alias("live_departure")))


def connection_reliability(responses: DataFrame, least: int = 120, most: int = 600) -> DataFrame:
    """Share of planned connections between lines that live running times keep, per cluster.

    A connection departs ``least`` to ``most`` seconds after an arrival. Calls meet in
    slices of that length, so a busy cluster is spread over the day's slices.
    """
    length = most - least
    calls = live_calls(responses).withColumn("line", line_of(F.col("pattern_id")))
    slice_of = lambda seconds: F.floor(seconds / length)
    place = ["cluster_id", "service_day", "slice"]
    first = slice_of(F.col("scheduled_arrival") + least)
    arriving = calls.select("cluster_id", "service_day", F.explode(F.array(first, first + 1)).alias("slice"),
                            F.col("trip_id").alias("from_trip"), F.col("line").alias("from_line"), "scheduled_arrival", "live_arrival")
    leaving = calls.select("cluster_id", "service_day", slice_of(F.col("scheduled_departure")).alias("slice"),
                           F.col("trip_id").alias("to_trip"), F.col("line").alias("to_line"), "scheduled_departure", "live_departure")
    wait = F.col("scheduled_departure") - F.col("scheduled_arrival")
    met = arriving.join(leaving, place).where(
        wait.between(least, most) & (F.col("from_trip") != F.col("to_trip")) & (F.col("from_line") != F.col("to_line")))
    return (met.groupBy("cluster_id", "from_line", "to_line")
            .agg(F.count("*").alias("connections"),
                 F.count(F.when(F.col("live_departure") >= F.col("live_arrival"), True)).alias("kept"))
            .withColumn("kept_share", F.col("kept") / F.col("connections")))


def service_regularity(responses: DataFrame) -> DataFrame:
    """Mean wait as planned and as run, per route pattern, stop and day, for passengers who come at any time.

    The wait is the sum of the squared gaps between departures over twice their sum.
    Equal departures are counted first, so a day at a stop has at most one row a second.
    """
    group = ["pattern_id", "stop_id", "service_day"]
    departures = live_calls(responses).select(*group, F.inline(F.array(
        F.struct(F.lit(False).alias("live"), F.col("scheduled_departure").alias("second")),
        F.struct(F.lit(True).alias("live"), F.col("live_departure").alias("second"))))).groupBy(
        *group, "live", "second").agg(F.count("*").alias("n"))
    gap = (F.col("second") - F.lag("second").over(Window.partitionBy(*group, "live").orderBy("second"))).cast("double")
    wait = lambda test: F.try_divide(F.sum(F.when(test, F.col("gap") * F.col("gap"))), 2 * F.sum(F.when(test, F.col("gap"))))
    return (departures.withColumn("gap", gap).groupBy(*group)
            .agg(F.sum(F.when(~F.col("live"), F.col("n"))).alias("calls"), wait(~F.col("live")).alias("planned_wait"),
                 wait(F.col("live")).alias("live_wait"))
            .where("calls > 1").withColumn("extra_wait", F.col("live_wait") - F.col("planned_wait")))
