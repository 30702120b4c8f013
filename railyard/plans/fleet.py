"""What the timetable asks of the fleet, and the days on which it leaves stops unserved."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.plans.services import block_days, day_blocks, running_dates
from railyard.plans.trips import trip_durations_seconds

DAY = 86_400
PART = 10_800


def _busiest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The most spans held at once on each of 64 days, and the first second of it, for each row."""
    for batch in batches:
        found = []
        for row, (starts, ends, bits) in enumerate(zip(batch.starts, batch.ends, batch.bits)):
            seconds = np.concatenate([ends, starts])
            order = np.argsort(seconds, kind="stable")  # an end goes before a start in the same second
            steps = np.where(order < len(ends), -1, 1).astype(np.int8)[:, None]
            days = np.tile(bits, 2)[order].astype("<i8")[:, None].view(np.uint8)
            width = 8 if len(order) < 50_000 else 1  # eight days at a time bound the memory of a busy route
            for first in range(0, 8, width):
                held = np.unpackbits(days[:, first:first + width], axis=1, bitorder="little")
                vehicles = np.cumsum(held * steps, axis=0, dtype=np.int32)
                at = vehicles.argmax(axis=0)
                most = vehicles[at, np.arange(len(at))]
                some = np.flatnonzero(most)
                found.append((np.full(len(some), row), some + 8 * first, most[some], seconds[order[at[some]]]))
        if found:
            row, day, vehicles, second = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"route_id": batch.route_id.to_numpy()[row], "day": batch.block.to_numpy()[row] * 64 + day,
                                "vehicles": vehicles, "second": second})


def peak_vehicles(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """The most trips each route has under way at once on each day, and the first time of it.

    Trips are cut every three hours, so a busy route is spread over tasks. Their running days
    travel as the bits of a number, 64 to a block, and a trip becomes no row for each day.
    """
    part = F.col("part")
    spans = (trip_durations_seconds(stop_times).where("departure_seconds < arrival_seconds")
             .join(trips.select("trip_id", "route_id", "service_id"), "trip_id")
             .withColumn("part", F.explode(F.sequence(F.floor(F.col("departure_seconds") / PART),
                                                      F.floor((F.col("arrival_seconds") - 1) / PART)))))
    midnight = F.floor(part * PART / DAY) * DAY
    cut = spans.select("route_id", "service_id", F.floor(part * PART / DAY).alias("later"),
                       F.pmod(part, F.lit(DAY // PART)).cast("int").alias("part"),
                       (F.greatest("departure_seconds", part * PART) - midnight).cast("int").alias("start"),
                       (F.least("arrival_seconds", (part + 1) * PART) - midnight).cast("int").alias("end"))
    # Days after midnight lie ``later`` bits on, some of them in the next block.
    shift = F.pmod("later", F.lit(64)).cast("int")
    block = F.col("block") + F.floor(F.col("later") / 64)
    days = F.inline(F.array(
        F.struct(block.cast("int").alias("block"), F.call_function("shiftleft", "bits", shift).alias("bits")),
        F.struct((block + 1).cast("int").alias("block"), F.when(shift > 0, F.call_function(
            "shiftrightunsigned", "bits", 64 - shift)).otherwise(F.lit(0)).alias("bits"))))
    held = (cut.join(day_blocks(running_dates(calendar_dates), "service_id"), "service_id")
            .select("route_id", "part", "start", "end", days).where("bits != 0")
            .groupBy("route_id", "part", "block").agg(F.collect_list(F.struct("start", "end", "bits")).alias("spans")))
    busiest = held.select("route_id", "block", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"),
                          F.col("spans.bits").alias("bits")).mapInPandas(_busiest, "route_id string, day int, vehicles long, second int")
    peak = busiest.groupBy("route_id", "day").agg(F.max(F.struct("vehicles", (-F.col("second")).alias("earlier"))).alias("peak"))
    day = F.date_from_unix_date("day")
    return peak.select("route_id", day.alias("day"), F.col("peak.vehicles").alias("peak_vehicles"),
                       (day.cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.earlier"))).alias("peak_time"))


def stop_service_gaps(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """The longest run of days without a departure at each timetable stop.

    Stops meet the running days of their services, not those of their trips. Days travel as
    the bits of a number, 64 to a block, so a service costs a stop a few rows and not one for
    each day. The period runs from the first to the last running day.
    """
    running = running_dates(calendar_dates).select("service_id", "service_date").distinct()
    services = (stop_times.where("departure_time is not null").select("stop_id", "trip_id")
                .join(trips.select("trip_id", "service_id"), "trip_id").select("stop_id", "service_id").distinct())
    days = block_days(F.col("block"), F.col("bits"))
    served = (services.join(day_blocks(running, "service_id"), "service_id").groupBy("stop_id", "block").agg(F.bit_or("bits").alias("bits"))
              .groupBy("stop_id").agg(F.flatten(F.collect_list(days)).alias("days")))
    period = running.agg(F.min("service_date").alias("first"), F.max("service_date").alias("last"))  # one row
    stops = stop_times.select("stop_id").distinct().join(served, "stop_id", "left").join(F.broadcast(period)).select(
        "stop_id", F.coalesce("days", F.array().cast("array<date>")).alias("days"), "first", "last")

    edges = F.concat(F.array(F.date_sub("first", 1)), F.sort_array("days"), F.array(F.date_add("last", 1)))
    gap = lambda day, i: F.struct((F.date_diff(F.get("edges", i + 1), day) - 1).alias("days"), F.date_diff("last", day).alias("left"))
    longest = F.array_max(F.transform(F.slice("edges", 1, F.size("edges") - 1), gap))
    begin = F.date_sub("last", F.col("gap.left") - 1)
    some = F.col("gap.days") > 0
    return stops.withColumn("edges", edges).withColumn("gap", longest).select(
        "stop_id", F.size("days").cast("long").alias("served_days"), F.coalesce("gap.days", F.lit(0)).alias("gap_days"),
        F.when(some, begin).alias("gap_start"), F.when(some, F.date_add(begin, F.col("gap.days") - 1)).alias("gap_end"))
