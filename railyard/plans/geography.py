"""Distances over the network: stop-to-stop hops, line and trip lengths, speeds,
misplaced stops and walking transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.distance import distance, km_fixed
from railyard.operators.spatial import nearest, pairs_within
from railyard.functions.clocks import clock_seconds
from railyard.plans.trips import VISIT_COLUMNS, by_trip


def _line_hops(line_stops: DataFrame) -> DataFrame:
    """Each line stop with the next position of the same line (null when absent)."""
    w = Window.partitionBy("line_id").orderBy("way_order")
    nxt = {c: F.lead(c).over(w) for c in ("way_order", "id", "lat", "lon")}
    return line_stops.select(
        "line_id", "way_order", "id", "lat", "lon",
        F.when(nxt["way_order"] == F.col("way_order") + 1, True).alias("_has_next"),
        nxt["id"].alias("_to_id"), nxt["lat"].alias("_to_lat"), nxt["lon"].alias("_to_lon"))


def calculate_distance(line_stops: DataFrame) -> DataFrame:
    """Distance between consecutive stops of each line, in every unit and corrected.

    ``miles``, ``km`` and ``nautical`` follow the historical rule (0 when the
    latitudes or the longitudes are equal); ``km_fixed`` is 0 only for the
    same point.  One window over each line, no self-join.
    """
    hops = _line_hops(line_stops).filter(F.col("_has_next"))
    a = (F.col("lat"), F.col("lon"), F.col("_to_lat"), F.col("_to_lon"))
    return hops.select(
        "line_id", F.col("way_order").alias("from_way_order"),
        F.col("id").alias("from_stop_id"), F.col("_to_id").alias("to_stop_id"),
        distance(*a, "M").alias("miles"), distance(*a, "K").alias("km"),
        distance(*a, "N").alias("nautical"), km_fixed(*a).alias("km_fixed"))


def line_length_km(line_stops: DataFrame) -> DataFrame:
    """Length of each line along its stops; null if a hop lacks coordinates."""
    hops = _line_hops(line_stops)
    km = F.when(F.col("_has_next"), km_fixed(F.col("lat"), F.col("lon"),
                                              F.col("_to_lat"), F.col("_to_lon")))
    pairs = hops.select("line_id", "_has_next", km.alias("km"))
    return pairs.groupBy("line_id").agg(
        F.count("*").alias("stops"),
        F.when(F.count(F.when(F.col("_has_next") & F.col("km").isNull(), True)) > 0,
               F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.sum("km"), F.lit(0.0))).alias("km"))


def _trip_travel(stop_times: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    """Per trip: hops, travelled km and scheduled seconds, from one pass over the visits.

    Visits stay partitioned by trip; the stop coordinates are a referential
    table that the planner broadcasts when its measured size allows.
    """
    visits = by_trip(stop_times).dropDuplicates(VISIT_COLUMNS)
    coords = gtfs_stops.select("stop_id", F.col("stop_lat").alias("lat"),
                               F.col("stop_lon").alias("lon"))
    located = visits.join(coords, "stop_id", "left")
    w = Window.partitionBy("trip_id").orderBy("stop_sequence", "arrival_time",
                                              "departure_time", "stop_id")
    hop = km_fixed(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    steps = located.select("trip_id", "lat", "lon", hop.alias("_km"),
                           clock_seconds(F.col("arrival_time")).alias("_arr"),
                           clock_seconds(F.col("departure_time")).alias("_dep"))
    return steps.groupBy("trip_id").agg(
        (F.count("*") - 1).alias("hops"),
        F.when(F.count(F.when(F.col("lat").isNull() | F.col("lon").isNull(), True)) > 0,
               F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.sum("_km"), F.lit(0.0))).alias("km"),
        (F.max("_arr") - F.min("_dep")).alias("trip_seconds"))


def trip_distance(stop_times: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    """Travelled distance of each trip through its visited stops, exact repeats once."""
    return _trip_travel(stop_times, gtfs_stops).select("trip_id", "hops", "km")


def route_speed(stop_times: DataFrame, gtfs_stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Scheduled commercial speed per route from trip distance and trip time.

    Distance and time come from the same single pass over each trip's visits.
    """
    per_trip = (_trip_travel(stop_times, gtfs_stops)
                .filter(F.col("km").isNotNull() & (F.col("trip_seconds") > 0)))
    return (trips.select("trip_id", "route_id").join(per_trip, "trip_id")
            .groupBy("route_id")
            .agg(F.count("*").alias("trips"), F.sum("km").alias("km"),
                 (F.sum("trip_seconds") / 3600.0).alias("hours"))
            .withColumn("avg_kmh", F.col("km") / F.col("hours")))


def stop_cluster_distance(line_stops: DataFrame, line_clusters: DataFrame,
                          far_km: float = 0.5) -> DataFrame:
    """How far each stop lies from its cluster's position; ``far`` beyond ``far_km``."""
    clusters = (line_clusters.select("id", "code", "city", "name", "visible", "lat", "lon")
                .distinct()
                .select(F.col("code").alias("cluster"), F.col("lat").alias("c_lat"),
                        F.col("lon").alias("c_lon")))
    pairs = (line_stops.select("id", "lat", "lon", "cluster").join(clusters, "cluster")
             .select("id", "lat", "lon", "cluster", "c_lat", "c_lon").distinct())
    km = km_fixed(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
    return pairs.select(F.col("id").alias("stop_id"), F.col("cluster").alias("cluster_code"),
                        km.alias("km")).withColumn("far", F.col("km") > far_km)


def transfer_candidates(gtfs_stops: DataFrame, walk_km: float = 0.3) -> DataFrame:
    """Pairs of timetable stops within walking distance, ``stop_id_a < stop_id_b``."""
    pairs = pairs_within(gtfs_stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id",
                         "stop_lat", "stop_lon", walk_km)
    return pairs.select("stop_id_a", "stop_id_b", (F.col("km") * 1000).alias("meters"))


def nearest_clusters(gtfs_stops: DataFrame, line_clusters: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` clusters nearest to each timetable stop, however far."""
    stops = gtfs_stops.select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"))
    clusters = line_clusters.select(F.col("code").alias("cluster_code"), "lat", "lon")
    return nearest(stops, clusters, "stop_id", "cluster_code", k)


# Reference SQL (DuckDB dialect) used by the tests.

def _km_sql(la1: str, lo1: str, la2: str, lo2: str, fixed: bool = True, unit: float = 1.609344) -> str:
    cos = (f"sin(radians({la1})) * sin(radians({la2})) + cos(radians({la1})) * cos(radians({la2}))"
           f" * cos(radians({lo1} - {lo2}))")
    clamp = f"greatest(-1.0, least(1.0, {cos}))" if fixed else f"least(1.0, {cos})"
    zero = (f"{la1} = {la2} AND {lo1} = {lo2}" if fixed else f"{la1} = {la2} OR {lo1} = {lo2}")
    return (f"(CASE WHEN {la1} IS NULL OR {lo1} IS NULL OR {la2} IS NULL OR {lo2} IS NULL "
            f"THEN NULL WHEN {zero} THEN 0.0 "
            f"ELSE degrees(acos({clamp})) * 60 * 1.1515 * {unit} END)")


_LINE_PAIRS = """
SELECT a.line_id, a.way_order AS from_way_order, a.id AS from_stop_id, b.id AS to_stop_id,
       a.lat AS la1, a.lon AS lo1, b.lat AS la2, b.lon AS lo2
FROM line_stops a JOIN line_stops b ON b.line_id = a.line_id AND b.way_order = a.way_order + 1
"""

CALCULATE_DISTANCE_SQL = f"""
SELECT line_id, from_way_order, from_stop_id, to_stop_id,
       {_km_sql('la1', 'lo1', 'la2', 'lo2', False, 1.0)} AS miles,
       {_km_sql('la1', 'lo1', 'la2', 'lo2', False)} AS km,
       {_km_sql('la1', 'lo1', 'la2', 'lo2', False, 0.8684)} AS nautical,
       {_km_sql('la1', 'lo1', 'la2', 'lo2')} AS km_fixed
FROM ({_LINE_PAIRS})
"""

LINE_LENGTH_KM_SQL = f"""
WITH p AS (SELECT line_id, {_km_sql('la1', 'lo1', 'la2', 'lo2')} AS km FROM ({_LINE_PAIRS}))
SELECT s.line_id, s.stops,
       CASE WHEN bool_or(p.line_id IS NOT NULL AND p.km IS NULL) THEN NULL
            ELSE coalesce(sum(p.km), 0.0) END AS km
FROM (SELECT line_id, count(*) AS stops FROM line_stops GROUP BY line_id) s
LEFT JOIN p USING (line_id) GROUP BY s.line_id, s.stops
"""

TRIP_DISTANCE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM stop_times),
l AS (SELECT v.*, g.stop_lat AS lat, g.stop_lon AS lon FROM v
      LEFT JOIN gtfs_stops g USING (stop_id)),
h AS (SELECT trip_id, lat, lon,
             lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM l WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, arrival_time NULLS FIRST,
                                         departure_time NULLS FIRST, stop_id NULLS FIRST))
SELECT trip_id, count(*) - 1 AS hops,
       CASE WHEN bool_or(lat IS NULL OR lon IS NULL) THEN NULL
            ELSE coalesce(sum({_km_sql('plat', 'plon', 'lat', 'lon')}), 0.0) END AS km
FROM h GROUP BY trip_id
"""

STOP_CLUSTER_DISTANCE_SQL = f"""
WITH c AS (SELECT DISTINCT id, code, city, name, visible, lat, lon FROM line_clusters),
p AS (SELECT DISTINCT s.id, s.lat, s.lon, s.cluster, c.lat AS clat, c.lon AS clon
      FROM line_stops s JOIN c ON c.code = s.cluster)
SELECT id AS stop_id, cluster AS cluster_code, {_km_sql('lat', 'lon', 'clat', 'clon')} AS km,
       {_km_sql('lat', 'lon', 'clat', 'clon')} > 0.5 AS far
FROM p
"""

TRANSFER_CANDIDATES_SQL = f"""
WITH s AS (SELECT stop_id, stop_lat, stop_lon FROM gtfs_stops
           WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL)
SELECT * FROM (
  SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
         {_km_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} * 1000 AS meters
  FROM s a JOIN s b ON a.stop_id < b.stop_id)
WHERE meters <= 300
"""
