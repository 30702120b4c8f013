"""Live stop-time polls: flattening landed responses and the reports built on them.

Responses are landed once with their raw body (see
:mod:`railyard.sources.rest`); everything here reads that landed table, so a
retried task never repeats a request.  A response may be landed twice with the
same ``response_id``; such copies are identical, so filters run before the
deduplication and only the surviving rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.payloads import array_items, is_complete_json_array
from railyard.operators.latest import first_per_key, nulls_last
from railyard.sources.schemas import STOPTIME_RECORD, STOPTIME_TIME

PREDICTION_COLUMNS = [
    "call_timestamp", "cluster_id", "pattern_id", "pattern_desc", "pattern_dir",
    "pattern_last_stop", "stop_id", "scheduled_arrival", "scheduled_departure",
    "realtime_arrival", "realtime_departure", "arrival_delay", "departure_delay", "timepoint",
    "realtime", "realtime_state", "service_day", "trip_id", "headsign"]

_TIME_FIELDS = [
    ("stopId", "stop_id"), ("scheduledArrival", "scheduled_arrival"),
    ("scheduledDeparture", "scheduled_departure"), ("realtimeArrival", "realtime_arrival"),
    ("realtimeDeparture", "realtime_departure"), ("arrivalDelay", "arrival_delay"),
    ("departureDelay", "departure_delay"), ("timepoint", "timepoint"), ("realtime", "realtime"),
    ("realtimeState", "realtime_state"), ("serviceDay", "service_day"), ("tripId", "trip_id"),
    ("headsign", "headsign")]


def usable(responses: DataFrame) -> Column:
    return (F.col("status") == 200) & is_complete_json_array(F.col("body"))


def flatten_predictions(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (response, pattern, predicted call) of usable responses, no dedup.

    ``keep`` names response columns to carry along in front.
    """
    keep = (*keep, "call_timestamp", "cluster_id")
    patterns = (responses.filter(usable(responses))
                .select(*keep, F.explode(array_items(F.col("body"))).alias("item"))
                .select(*keep, F.from_json("item", STOPTIME_RECORD).alias("p")))
    calls = patterns.select(
        *keep,
        F.col("p.pattern.id").alias("pattern_id"),
        F.col("p.pattern.desc").alias("pattern_desc"),
        F.col("p.pattern.dir").alias("pattern_dir"),
        F.col("p.pattern.lastStop").alias("pattern_last_stop"),
        F.explode(F.col("p.times")).alias("call"))
    named = ("pattern_id", "pattern_desc", "pattern_dir", "pattern_last_stop")
    return calls.select(*keep, *named, F.from_json("call", STOPTIME_TIME).alias("t")).select(
        *keep, *named, *[F.col(f"t.{src}").alias(dst) for src, dst in _TIME_FIELDS])


def landed_once(responses: DataFrame, *columns: str) -> DataFrame:
    """Usable responses, copies counted once; only their rows are shuffled."""
    return (responses.filter(usable(responses))
            .select("response_id", "call_timestamp", "cluster_id", "status", "body", *columns)
            .dropDuplicates(["response_id"]))


def ingest_realtime(responses: DataFrame) -> DataFrame:
    """Predictions history: landed responses flattened, each response counted once."""
    return flatten_predictions(landed_once(responses))


def fetch_error() -> Column:
    """What is wrong with a response: its status, or a body that is not one JSON array; else null."""
    return (F.when(F.col("status") != 200, F.lit("http_status"))
            .when(~is_complete_json_array(F.col("body")), F.lit("bad_body")))


def realtime_fetch_errors(responses: DataFrame) -> DataFrame:
    """Failed requests: a non-200 status, or a 200 whose body is not one JSON array."""
    return (responses.select("response_id", "call_timestamp", "cluster_id", "status",
                             fetch_error().alias("error"))
            .filter(F.col("error").isNotNull())
            .dropDuplicates(["response_id"]))


CURRENT_STATE_KEYS = ["trip_id", "stop_id", "service_day"]
CURRENT_STATE_COLUMNS = CURRENT_STATE_KEYS + [
    "call_timestamp", "cluster_id", "pattern_id", "realtime_state", "scheduled_arrival",
    "realtime_arrival", "arrival_delay", "departure_delay"]
def newest_first() -> Column:
    """Newest poll first; then the smallest pattern, then the latest predicted arrival.

    The remaining columns only make the choice repeatable.
    """
    age = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz") - F.col("call_timestamp")
    return F.struct(age, nulls_last(F.col("pattern_id")), nulls_last(-F.col("realtime_arrival").cast("long")), *[
        nulls_last(F.col(c)) for c in ("cluster_id", "realtime_state", "scheduled_arrival", "arrival_delay", "departure_delay")])


def state_candidates(predictions: DataFrame) -> DataFrame:
    return (predictions.filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
                               & F.col("service_day").isNotNull())
            .select(*CURRENT_STATE_COLUMNS))


def realtime_current_state(predictions: DataFrame) -> DataFrame:
    """Latest prediction per (trip, stop, service day); late older rows never win."""
    return first_per_key(state_candidates(predictions), CURRENT_STATE_KEYS, newest_first())


def delay_by_pattern_hour(predictions: DataFrame) -> DataFrame:
    """Mean predicted arrival delay per pattern and scheduled hour (hours may pass 23)."""
    return (predictions.filter(F.col("scheduled_arrival").isNotNull())
            .withColumn("hour", F.floor(F.col("scheduled_arrival") / 3600).cast("int"))
            .groupBy("pattern_id", "hour")
            .agg(F.count("*").alias("predictions"),
                 F.avg("arrival_delay").alias("avg_arrival_delay")))


def on_time_share(predictions: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Share of real-time predictions within ``tolerance_seconds`` of schedule."""
    rows = predictions.filter((F.col("realtime") == F.lit(True))
                              & F.col("arrival_delay").isNotNull())
    return (rows.withColumn("poll_date", F.to_date("call_timestamp"))
            .groupBy("cluster_id", "poll_date")
            .agg(F.count("*").alias("predictions"),
                 F.count(F.when(F.abs("arrival_delay") <= tolerance_seconds, True))
                 .alias("on_time"))
            .withColumn("on_time_share", F.col("on_time") / F.col("predictions")))


def approx_delay_quantiles(predictions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per pattern.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a pattern holding a large share of predictions costs no
    more memory than a small one; the rank error is at most 1/accuracy.
    """
    return (predictions.filter(F.col("arrival_delay").isNotNull())
            .groupBy("pattern_id")
            .agg(F.count("*").alias("predictions"),
                 F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy).alias("_q"))
            .select("pattern_id", "predictions", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_trips_per_cluster(predictions: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Approximate distinct trips per cluster and poll day (HyperLogLog sketch, standard error 0.8 %).

    A sketch is as small as its group: one with few trips holds those, not all registers.
    """
    return (predictions.filter(F.col("trip_id").isNotNull())
            .withColumn("poll_date", F.to_date("call_timestamp"))
            .groupBy("cluster_id", "poll_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", F.lit(log2_registers))).alias("approx_trips")))


def relanded_responses(responses: DataFrame) -> DataFrame:
    """Responses landed more than once, and whether their copies are identical.

    Repeated ids are found on the id column alone; only their rows are then
    read again, so bodies of responses landed once are never shuffled.
    """
    counts = (responses.groupBy("response_id").agg(F.count("*").alias("copies"))
              .filter(F.col("copies") > 1))
    repeated = responses.join(counts.select("response_id"), "response_id", "left_semi")
    variants = repeated.groupBy("response_id").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in responses.columns])).alias("_variants"))
    return (counts.join(variants, "response_id")
            .select("response_id", "copies", (F.col("_variants") == 1).alias("identical")))


def realtime_unmatched_trips(predictions: DataFrame, trips: DataFrame) -> DataFrame:
    """Predicted trips unknown to the timetable; aggregated before the anti-join."""
    per_trip = (predictions.filter(F.col("trip_id").isNotNull()).groupBy("trip_id")
                .agg(F.count("*").alias("predictions"),
                     F.min("call_timestamp").alias("first_call"),
                     F.max("call_timestamp").alias("last_call")))
    return per_trip.join(trips.select("trip_id"), "trip_id", "left_anti")


def poll_cluster_keys(line_clusters: DataFrame, network_pattern: str = "SEM:") -> DataFrame:
    """Cluster codes to poll: codes containing ``network_pattern``, plus null codes."""
    code = F.col("code")
    return (line_clusters.filter(code.isNull() | code.contains(network_pattern))
            .select(code.alias("cluster_code")).distinct())


# Reference SQL (DuckDB dialect) used by the tests.

_PAYLOAD_TYPE = (
    '[{"pattern":{"id":"VARCHAR","desc":"VARCHAR","dir":"INTEGER","lastStop":"VARCHAR"},'
    '"times":[{"stopId":"VARCHAR","scheduledArrival":"INTEGER","scheduledDeparture":"INTEGER",'
    '"realtimeArrival":"INTEGER","realtimeDeparture":"INTEGER","arrivalDelay":"INTEGER",'
    '"departureDelay":"INTEGER","timepoint":"BOOLEAN","realtime":"BOOLEAN",'
    '"realtimeState":"VARCHAR","serviceDay":"BIGINT","tripId":"VARCHAR","headsign":"VARCHAR"}]}]')

INGEST_REALTIME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (response_id) * FROM stoptime_responses),
ok AS (SELECT call_timestamp, cluster_id, body FROM r
       WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
         AND json_type(body) = 'ARRAY'),
p AS (SELECT call_timestamp, cluster_id, unnest(from_json(body, '{_PAYLOAD_TYPE}')) AS e FROM ok),
t AS (SELECT call_timestamp, cluster_id, e.pattern.id AS pattern_id,
             e.pattern.desc AS pattern_desc, e.pattern.dir AS pattern_dir,
             e.pattern.lastStop AS pattern_last_stop, unnest(e.times) AS t FROM p)
SELECT call_timestamp, cluster_id, pattern_id, pattern_desc, pattern_dir, pattern_last_stop,
       t.stopId AS stop_id, t.scheduledArrival AS scheduled_arrival,
       t.scheduledDeparture AS scheduled_departure, t.realtimeArrival AS realtime_arrival,
       t.realtimeDeparture AS realtime_departure, t.arrivalDelay AS arrival_delay,
       t.departureDelay AS departure_delay, t.timepoint, t.realtime,
       t.realtimeState AS realtime_state, t.serviceDay AS service_day, t.tripId AS trip_id,
       t.headsign
FROM t
"""

REALTIME_FETCH_ERRORS_SQL = """
SELECT DISTINCT response_id, call_timestamp, cluster_id, status,
       CASE WHEN status <> 200 THEN 'http_status' ELSE 'bad_body' END AS error
FROM stoptime_responses
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
"""

REALTIME_CURRENT_STATE_SQL = f"""
WITH p AS ({INGEST_REALTIME_SQL}),
c AS (SELECT *, row_number() OVER (
        PARTITION BY trip_id, stop_id, service_day
        ORDER BY call_timestamp DESC, pattern_id ASC NULLS LAST, realtime_arrival DESC NULLS LAST,
                 cluster_id ASC NULLS LAST, realtime_state ASC NULLS LAST,
                 scheduled_arrival ASC NULLS LAST, arrival_delay ASC NULLS LAST,
                 departure_delay ASC NULLS LAST) AS rk
      FROM p WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND service_day IS NOT NULL)
SELECT trip_id, stop_id, service_day, call_timestamp, cluster_id, pattern_id, realtime_state,
       scheduled_arrival, realtime_arrival, arrival_delay, departure_delay
FROM c WHERE rk = 1
"""

DELAY_BY_PATTERN_HOUR_SQL = f"""
SELECT pattern_id, CAST(floor(scheduled_arrival / 3600) AS INTEGER) AS hour,
       count(*) AS predictions, avg(arrival_delay) AS avg_arrival_delay
FROM ({INGEST_REALTIME_SQL}) WHERE scheduled_arrival IS NOT NULL
GROUP BY ALL
"""

ON_TIME_SHARE_SQL = f"""
SELECT cluster_id, CAST(call_timestamp AS DATE) AS poll_date, count(*) AS predictions,
       count(*) FILTER (WHERE abs(arrival_delay) <= 60) AS on_time,
       count(*) FILTER (WHERE abs(arrival_delay) <= 60) / count(*) AS on_time_share
FROM ({INGEST_REALTIME_SQL}) WHERE realtime AND arrival_delay IS NOT NULL
GROUP BY ALL
"""

RELANDED_RESPONSES_SQL = """
SELECT response_id, count(*) AS copies,
       count(DISTINCT (call_timestamp, cluster_id, status, body)) = 1 AS identical
FROM stoptime_responses GROUP BY response_id HAVING count(*) > 1
"""

REALTIME_UNMATCHED_TRIPS_SQL = f"""
SELECT trip_id, count(*) AS predictions, min(call_timestamp) AS first_call,
       max(call_timestamp) AS last_call
FROM ({INGEST_REALTIME_SQL}) p
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = p.trip_id)
GROUP BY trip_id
"""

POLL_CLUSTER_KEYS_SQL = """
SELECT DISTINCT code AS cluster_code FROM line_clusters
WHERE code IS NULL OR contains(code, 'SEM:')
"""


def stop_delay_profile(predictions: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Predicted arrival delay per network stop and scheduled hour: where delays build up."""
    rows = predictions.filter(F.col("stop_id").isNotNull() & F.col("scheduled_arrival").isNotNull())
    return (rows.withColumn("hour", F.floor(F.col("scheduled_arrival") / 3600).cast("int"))
            .groupBy("stop_id", "hour")
            .agg(F.count("*").alias("predictions"),
                 F.avg("arrival_delay").alias("avg_arrival_delay"),
                 F.max("arrival_delay").alias("max_arrival_delay"),
                 F.try_divide(F.count(F.when(F.col("arrival_delay") > late_seconds, True)),
                              F.count("arrival_delay")).cast("double").alias("late_share")))


STOP_DELAY_PROFILE_SQL = f"""
SELECT stop_id, CAST(floor(scheduled_arrival / 3600) AS INTEGER) AS hour, count(*) AS predictions,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay,
       count(*) FILTER (WHERE arrival_delay > 60) / nullif(count(arrival_delay), 0) AS late_share
FROM ({INGEST_REALTIME_SQL}) WHERE stop_id IS NOT NULL AND scheduled_arrival IS NOT NULL
GROUP BY ALL
"""
