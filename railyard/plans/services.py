"""Services: which trips run on which dates, and the facts built on that expansion.

The trip-by-date expansion is the largest intermediate of the warehouse, so
every job here aggregates or deduplicates its inputs *before* expanding, and
expands last.  Date tables are joined without hints: adaptive execution turns
the join into a broadcast when the date side is measured small at run time and
keeps a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clocks import clock_seconds
from railyard.functions.ids import pad_stop_code
from railyard.plans.trips import _rollup_measures, _with_visit_measures, by_trip


def service_date(date_number) -> F.Column:
    """``YYYYMMDD`` number to a date."""
    return F.to_date(date_number.cast("string"), "yyyyMMdd")


def running_dates(calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date, service_date) where an added date has no removal row."""
    flags = calendar_dates.groupBy("service_id", "date").agg(
        F.max(F.col("exception_type") == 1).alias("added"),
        F.max(F.col("exception_type") == 2).alias("removed"))
    return (flags.filter(F.col("added") & ~F.col("removed"))
            .select("service_id", "date", service_date(F.col("date")).alias("service_date")))


def day_block(day: Column) -> Column:
    """The number of the block of 64 days in which a day lies."""
    return F.floor(F.unix_date(day) / 64).cast("int")


def day_bit(day: Column) -> Column:
    """A day as one bit of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.unix_date(day), F.lit(64)))


def day_blocks(days: DataFrame, *keys: str) -> DataFrame:
    """(keys, block, bits): the dates ``service_date`` of each key as bits, 64 days to a number."""
    date = F.col("service_date")
    return days.groupBy(*keys, day_block(date).alias("block")).agg(F.bit_or(day_bit(date)).alias("bits"))


def block_days(block: Column, bits: Column) -> Column:
    """The dates whose bits are set in a block."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(bits, i) == 1),
                       lambda i: F.date_from_unix_date(block * 64 + i))


def listed_dates(calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date, service_date) for every listed row, whatever its exception type."""
    return (calendar_dates.select("service_id", "date").distinct()
            .withColumn("service_date", service_date(F.col("date"))))


def service_day_counts(calendar_dates: DataFrame) -> DataFrame:
    """Running days of every service after removals; exact repeated rows count once."""
    flags = calendar_dates.groupBy("service_id", "date").agg(
        F.max(F.col("exception_type") == 1).alias("added"),
        F.max(F.col("exception_type") == 2).alias("removed"))
    runs = F.col("added") & ~F.col("removed")
    day = service_date(F.col("date"))
    return flags.groupBy("service_id").agg(
        F.min(F.when(runs, day)).alias("first_date"),
        F.max(F.when(runs, day)).alias("last_date"),
        F.count(F.when(runs, True)).alias("running_days"),
        F.count(F.when(F.col("removed"), True)).alias("removed_days"),
    )


def daily_trip_counts(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Scheduled trips per route and running date.

    Trips are first counted per (service, route); only those counts meet the
    calendar, so the expansion is services x dates, not trips x dates.
    """
    per_service = (trips.select("trip_id", "route_id", "service_id").distinct()
                   .groupBy("service_id", "route_id").agg(F.count("*").alias("trips")))
    days = running_dates(calendar_dates)
    return (per_service.join(days, "service_id")
            .groupBy("service_date", "route_id").agg(F.sum("trips").cast("bigint").alias("trips")))


def stop_daily_departures(stop_times: DataFrame, trips: DataFrame,
                          calendar_dates: DataFrame) -> DataFrame:
    """Scheduled departures per timetable stop and running date.

    Visits are counted per (stop, service) before meeting the calendar, so the
    timetable-by-calendar expansion only multiplies those counts.
    """
    visits = (stop_times.filter(F.col("departure_time").isNotNull())
              .select("trip_id", "stop_sequence", "stop_id").distinct())
    services = trips.select("trip_id", "service_id").distinct()
    per_service = (visits.join(services, "trip_id")
                   .groupBy("stop_id", "service_id").agg(F.count("*").alias("visits")))
    days = running_dates(calendar_dates)
    return (per_service.join(days, "service_id")
            .groupBy("stop_id", "service_date")
            .agg(F.sum("visits").cast("bigint").alias("departures")))


def scheduled_headways(stop_times: DataFrame, trips: DataFrame,
                       bucket_seconds: int = 600) -> DataFrame:
    """Gap between successive departures of a route at a stop, per service and direction.

    A route's departures at its busiest stop can be a large share of all visits, so
    each group is gathered in slices of ``bucket_seconds``. The first departure of a
    slice looks back to the last one of the slice before, which a window over slices
    (at most a day's worth per group) carries along. Visits are read once, and no task
    ever holds a whole group.
    """
    keys = ["route_id", "direction_id", "stop_id", "service_id"]
    visits = (stop_times.filter(F.col("departure_time").isNotNull())
              .select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")
              .distinct()
              .join(trips.select("trip_id", "route_id", "direction_id", "service_id"), "trip_id")
              .select(*keys, "trip_id", clock_seconds(F.col("departure_time")).alias("departure_seconds")))
    sliced = visits.groupBy(*keys, F.floor(F.col("departure_seconds") / bucket_seconds).alias("slice")).agg(
        F.sort_array(F.collect_list(F.struct("departure_seconds", "trip_id"))).alias("departures"))
    before = F.lag(F.element_at("departures", -1)["departure_seconds"]).over(
        Window.partitionBy(*keys).orderBy("slice"))
    gaps = F.transform("departures", lambda d, i: F.struct(
        d["trip_id"].alias("trip_id"), d["departure_seconds"].alias("departure_seconds"),
        (d["departure_seconds"] - F.when(i == 0, F.col("before")).otherwise(
            F.get("departures", i - 1)["departure_seconds"])).cast("int").alias("headway_seconds")))
    return sliced.withColumn("before", before).select(*keys, F.inline(gaps)).select(
        "route_id", "direction_id", "stop_id", "service_id", "trip_id", "departure_seconds", "headway_seconds")


def route_service_hours(stop_times: DataFrame, trips: DataFrame,
                        calendar_dates: DataFrame) -> DataFrame:
    """Scheduled vehicle-hours per route and running date, in true seconds.

    Trip spans are summed per (service, route) before meeting the calendar, so
    the expansion multiplies sums, not trips.
    """
    from railyard.plans.trips import trip_durations_seconds

    spans = trip_durations_seconds(stop_times).filter(F.col("trip_seconds").isNotNull())
    per_service = (trips.select("trip_id", "route_id", "service_id").distinct()
                   .join(spans.select("trip_id", "trip_seconds"), "trip_id")
                   .groupBy("service_id", "route_id")
                   .agg(F.count("*").alias("trips"), F.sum("trip_seconds").alias("seconds")))
    return (per_service.join(running_dates(calendar_dates), "service_id")
            .groupBy("service_date", "route_id")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 (F.sum("seconds") / 3600.0).alias("vehicle_hours")))


def fact_services_from_indic(indic: DataFrame, trips: DataFrame, calendar_dates: DataFrame,
                             feed_lines: DataFrame, line_stops: DataFrame, dim_stop: DataFrame,
                             dim_line: DataFrame, dim_calendar: DataFrame,
                             running_only: bool = False) -> DataFrame:
    """Each trip on each service date, with its endpoint stops, line and measures.

    ``indic`` holds the per-visit measures (:func:`railyard.plans.trips.stg_trip_indic`).
    Endpoints: network stops whose code is the padded timetable stop id of the
    trip's visit at sequence 1 (departure) and at its highest sequence
    (arrival); trips without sequence 1 drop out.  Lines resolve by short name.
    Stops, lines and dates must exist in their dimensions.  By default every
    calendar row counts as a running date, as the published fact does;
    ``running_only=True`` keeps only dates the service really runs.

    Every input of the final expansion is reduced to a set first (distinct
    endpoints, distinct line ids, distinct dates), so the result is distinct
    without a final whole-row shuffle.  When ``indic`` comes straight from the
    visit window, rollup, endpoints and joins all reuse its ``trip_id``
    partitioning; the date expansion comes last.
    """
    if "_last_sequence" not in indic.columns:
        whole = Window.partitionBy("trip_id")
        indic = indic.withColumn("_last_sequence", F.max("stop_sequence").over(whole))
    code = pad_stop_code(F.col("stop_id"))
    # One aggregate gives the rollup and the (tiny) sets of endpoint codes, so
    # the visits are scanned and shuffled once; no self-join on the visits.
    rollup = indic.groupBy("trip_id").agg(
        *_rollup_measures(),
        F.collect_set(F.when(F.col("stop_sequence") == 1, code)).alias("_dep_codes"),
        F.collect_set(F.when(F.col("stop_sequence") == F.col("_last_sequence"), code))
        .alias("_arr_codes"))

    codes = line_stops.select("code", F.col("id").alias("stop_ref")).distinct()
    known_stops = dim_stop.select(F.col("stop_id").alias("stop_ref")).distinct()
    stop_codes = codes.join(known_stops, "stop_ref", "left_semi")

    # Endpoint codes become tagged rows that carry the trip's measures, meet the
    # stop codes once, and regroup per trip into sets of departure and arrival
    # stops.  Everything stays one chain from the single rollup.
    measures = ["departure_time", "arrival_time", "nb_stops", "cum_break_duration",
                "trip_duration", "avg_duration_between_two_stops"]
    tagged = F.array_union(
        F.transform("_dep_codes", lambda c: F.struct(F.lit("d").alias("end"), c.alias("code"))),
        F.transform("_arr_codes", lambda c: F.struct(F.lit("a").alias("end"), c.alias("code"))))
    ends = (rollup.select("trip_id", *measures, F.explode(tagged).alias("e"))
            .select("trip_id", *measures, "e.end", "e.code")
            .join(stop_codes, "code"))
    per_trip_ends = ends.groupBy("trip_id", *measures).agg(
        F.collect_set(F.when(F.col("end") == "d", F.col("stop_ref"))).alias("_deps"),
        F.collect_set(F.when(F.col("end") == "a", F.col("stop_ref"))).alias("_arrs"))
    endpoints = (per_trip_ends
                 .select("trip_id", *measures, F.explode("_deps").alias("departure_stop_id"), "_arrs")
                 .select("trip_id", *measures, "departure_stop_id",
                         F.explode("_arrs").alias("arrival_stop_id")))

    lines = (feed_lines.select(F.col("shortname").alias("route_id"), F.col("id").alias("line_id"))
             .join(dim_line.select("line_id").distinct(), "line_id", "left_semi")
             .distinct())
    trip_lines = (trips.select("trip_id", "route_id", "service_id",
                               F.col("bikes_allowed").alias("top_bikes_allowed"))
                  .join(lines, "route_id"))

    dates = running_dates(calendar_dates) if running_only else listed_dates(calendar_dates)
    # The date dimension is generated from a fixed span (29,220 rows), a proven bound.
    calendar = F.broadcast(dim_calendar.select(F.col("id").alias("service_date_id"),
                                               F.col("date_actual").alias("service_date")))
    dates = dates.join(calendar, "service_date").select("service_id", "service_date_id")

    per_trip = endpoints.join(trip_lines, "trip_id")
    return per_trip.join(dates, "service_id").select(
        "service_date_id", "departure_stop_id", "arrival_stop_id", "line_id", "trip_id",
        "service_id", "departure_time", "arrival_time", "nb_stops", "cum_break_duration",
        "trip_duration", "avg_duration_between_two_stops", "top_bikes_allowed")


def fact_services(stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame,
                  feed_lines: DataFrame, line_stops: DataFrame, dim_stop: DataFrame,
                  dim_line: DataFrame, dim_calendar: DataFrame,
                  running_only: bool = False) -> DataFrame:
    """The services fact straight from the timetable visits; see :func:`fact_services_from_indic`."""
    indic = _with_visit_measures(by_trip(stop_times))
    return fact_services_from_indic(indic, trips, calendar_dates, feed_lines, line_stops,
                                    dim_stop, dim_line, dim_calendar, running_only)


# Reference SQL (DuckDB dialect) used by the tests.

_RUNNING = """
running AS (
  SELECT service_id, date, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS service_date
  FROM calendar_dates GROUP BY service_id, date
  HAVING bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2))"""

SERVICE_DAY_COUNTS_SQL = """
WITH f AS (
  SELECT service_id, date, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d,
         bool_or(exception_type = 1) AND NOT bool_or(exception_type = 2) AS runs,
         bool_or(exception_type = 2) AS removed
  FROM calendar_dates GROUP BY service_id, date)
SELECT service_id, min(d) FILTER (WHERE runs) AS first_date, max(d) FILTER (WHERE runs) AS last_date,
       count(*) FILTER (WHERE runs) AS running_days, count(*) FILTER (WHERE removed) AS removed_days
FROM f GROUP BY service_id
"""

DAILY_TRIP_COUNTS_SQL = f"""
WITH {_RUNNING}
SELECT r.service_date, t.route_id, count(DISTINCT t.trip_id) AS trips
FROM trips t JOIN running r USING (service_id)
GROUP BY r.service_date, t.route_id
"""

STOP_DAILY_DEPARTURES_SQL = f"""
WITH {_RUNNING},
visits AS (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times
           WHERE departure_time IS NOT NULL)
SELECT v.stop_id, r.service_date, count(*) AS departures
FROM visits v JOIN (SELECT DISTINCT trip_id, service_id FROM trips) t USING (trip_id)
JOIN running r USING (service_id)
GROUP BY v.stop_id, r.service_date
"""

SCHEDULED_HEADWAYS_SQL = """
WITH v AS (
  SELECT t.route_id, t.direction_id, s.stop_id, t.service_id, s.trip_id,
         CAST(split_part(s.departure_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(s.departure_time, ':', 2) AS INTEGER) * 60
         + CAST(split_part(s.departure_time, ':', 3) AS INTEGER) AS departure_seconds
  FROM (SELECT DISTINCT * FROM stop_times WHERE departure_time IS NOT NULL) s
  JOIN trips t USING (trip_id))
SELECT route_id, direction_id, stop_id, service_id, trip_id, departure_seconds,
       CAST(departure_seconds - lag(departure_seconds) OVER (
         PARTITION BY route_id, direction_id, stop_id, service_id
         ORDER BY departure_seconds, trip_id) AS INTEGER) AS headway_seconds
FROM v
"""


def _route_service_hours_sql() -> str:
    from railyard.plans.trips import TRIP_DURATIONS_SECONDS_SQL
    return f"""
WITH {_RUNNING},
spans AS (SELECT trip_id, trip_seconds FROM ({TRIP_DURATIONS_SECONDS_SQL})
          WHERE trip_seconds IS NOT NULL)
SELECT r.service_date, t.route_id, count(*) AS trips, sum(s.trip_seconds) / 3600.0 AS vehicle_hours
FROM (SELECT DISTINCT trip_id, route_id, service_id FROM trips) t
JOIN spans s USING (trip_id) JOIN running r USING (service_id)
GROUP BY r.service_date, t.route_id
"""


ROUTE_SERVICE_HOURS_SQL = _route_service_hours_sql()
