"""Likely counterparts for records whose key is unknown: communes by name, trips by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clocks import clock_seconds
from railyard.plans.realtime import realtime_unmatched_trips
from railyard.plans.services import block_days, day_bit, day_block, day_blocks, running_dates

DAY = 86_400


def _grams(name: Column, size: int) -> Column:
    """The different runs of ``size`` letters of a name."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - size + 1, F.lit(1)))
    return F.filter(F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(size)))),
                    lambda g: F.length(g) == size)


def _best_sharing(names: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """The most similar known name among those that share a run of ``size`` letters."""
    shared = (names.select("name", F.explode(_grams(F.col("name"), size)).alias("gram"))
              .join(known.select("key", F.explode(_grams(F.col("key"), size)).alias("gram")), "gram")
              .select("name", "key").distinct())
    longer = F.greatest(F.length("name"), F.length("key"))
    scored = shared.withColumn("similarity", 1 - F.levenshtein("name", "key") / longer)
    return scored.join(known, "key").groupBy("name").agg(
        F.min(F.struct((-F.col("similarity")).alias("less"), "commune", "ref_insee")).alias("best"))


def likely_communes(unmatched: DataFrame, cities: DataFrame) -> DataFrame:
    """The commune most similar by name for each stop whose commune is unknown.

    Similarity is one less the edit distance divided by the longer length. Names are first
    compared with those that share two letters in a row. Without such a pair at least every
    other letter must change, so a better match than that is final. For the other names all
    communes with a common letter are compared; without one, similarity is 0.
    """
    known = cities.select(F.upper("commune").alias("key"), "commune", "ref_insee")
    names = unmatched.where("city is not null").select(F.upper("city").alias("name")).distinct()
    close = _best_sharing(names, known, 2).where(-F.col("best.less") > 0.5 + 1 / (2 * F.length("name")))
    far = _best_sharing(names.join(close, "name", "left_anti"), known, 1)
    first = known.agg(F.min(F.struct(F.lit(0.0).alias("less"), "commune", "ref_insee")).alias("first"))  # one row
    best = names.join(close.unionByName(far), "name", "left").join(F.broadcast(first)).select(
        "name", F.coalesce("best", "first").alias("best"))
    return unmatched.join(best, F.upper("city") == F.col("name"), "left").select(
        "stop_id", "stop_name", "city", F.col("best.ref_insee").alias("city_code"), "best.commune",
        (F.lit(0.0) - F.col("best.less")).alias("similarity"))


def live_trip_candidates(predictions: DataFrame, trips: DataFrame, stop_times: DataFrame,
                         calendar_dates: DataFrame) -> DataFrame:
    """The scheduled trip that departs nearest in time for each live call of an unknown trip.

    Departures and calls of one stop are sorted together by day, and each call looks back
    and ahead for the next departure. Only stops and days with such calls take part. The
    days of a departure travel as bits and become rows where they are sorted. Trips are
    looked up at the end, for the chosen departures only.
    """
    call = ["trip_id", "service_day", "stop_id", "scheduled_departure"]
    unknown = realtime_unmatched_trips(predictions, trips).select("trip_id")
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("service_day") / DAY).cast("int"))
    # Stored, since the live feed is costly to read and few calls remain of it.
    calls = predictions.select(*call).dropna().distinct().join(unknown, "trip_id", "left_semi").select(
        *call, F.when(F.col("stop_id").contains(":"), F.regexp_replace("stop_id", "^[^:]*:0*", "")).alias("stop"),
        date.alias("service_date"), F.col("scheduled_departure").alias("seconds")).checkpoint()

    days = running_dates(calendar_dates).join(calls.select("service_date").distinct(), "service_date", "left_semi").select(
        "service_id", "service_date")
    stops = calls.select("stop").distinct()  # at most the stops of the network
    visits = (stop_times.where("departure_time is not null")
              .select(F.col("stop_id").alias("stop"), "trip_id", clock_seconds(F.col("departure_time")).alias("seconds"))
              .join(F.broadcast(stops), "stop", "left_semi"))
    services = trips.select("trip_id", "service_id")
    departures = (visits.join(services.join(day_blocks(days, "service_id"), "service_id"), "trip_id")
                  .groupBy("stop", "block", "seconds").agg(F.bit_or("bits").alias("bits")))

    asked = calls.where("stop is not null").select(
        "stop", "seconds", day_block(F.col("service_date")).alias("block"), day_bit(F.col("service_date")).alias("bits"),
        F.struct(*call).alias("call"))
    stop_days = Window.partitionBy("stop", "block")
    by_day = (asked.unionByName(departures, allowMissingColumns=True).repartition("stop", "block")
              .withColumn("asked", F.bit_or(F.when(F.col("call").isNotNull(), F.col("bits"))).over(stop_days))
              .select("stop", "block", "seconds", "call", F.when(F.col("call").isNull(), F.col("seconds")).alias("departure"),
                      F.explode(block_days(F.col("block"), F.col("bits").bitwiseAND(F.col("asked")))).alias("service_date")))
    # A day lies in one block, so the rows stay where they are.
    at_stop = Window.partitionBy("stop", "block", "service_date")
    nearest = lambda order: F.last("departure", ignorenulls=True).over(
        at_stop.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    gap = lambda side: F.abs(F.col(side) - F.col("seconds"))
    found = (by_day.withColumn("before", nearest(F.col("seconds").asc())).withColumn("after", nearest(F.col("seconds").desc()))
             .where("call is not null")
             .select("call.*", "stop", "service_date", F.when(
                 F.col("after").isNull() | (gap("before") <= gap("after")), F.col("before")).otherwise(F.col("after")).alias("best"))
             .where("best is not null"))
    chosen = (found.join(visits.select("stop", F.col("seconds").alias("best"), F.col("trip_id").alias("scheduled")), ["stop", "best"])
              .join(services.withColumnRenamed("trip_id", "scheduled"), "scheduled")
              .join(days, ["service_id", "service_date"])
              .groupBy(*call, "best").agg(F.min("scheduled").alias("scheduled_trip_id")))
    return calls.select(*call).join(chosen, call, "left").select(
        *call, "scheduled_trip_id", (F.col("best") - F.col("scheduled_departure")).cast("int").alias("gap_seconds"))
