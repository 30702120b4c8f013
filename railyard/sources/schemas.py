"""Declared schemas of every input table and payload.

Ids are always text, even when they look numeric; column names are lower case.
Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS_NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_LINES = _struct(("id", S), ("gtfsid", S), ("shortname", S), ("longname", S),
                     ("color", S), ("textcolor", S), ("mode", S), ("type", S))
LINE_STOPS = _struct(("id", S), ("code", S), ("name", S), ("lat", D), ("lon", D),
                     ("clustergtfsid", S), ("city", S), ("cluster", S),
                     ("line_id", S), ("way_order", I))
LINE_CLUSTERS = _struct(("id", S), ("code", S), ("city", S), ("name", S), ("visible", B),
                        ("lat", D), ("lon", D), ("line_id", S), ("way_order", I))
CITIES = _struct(("ref_insee", S), ("commune", S), ("surf_ha", D), ("epci", S),
                 ("bassin_air", S))
GTFS_STOPS = _struct(("stop_id", S), ("stop_code", S), ("stop_name", S), ("stop_lat", D),
                     ("stop_lon", D), ("wheelchair_boarding", I))
OCCUPANCY_RESPONSES = _struct(("stop_id", S), ("call_timestamp", TS_NTZ), ("status", I),
                              ("body", S))
TRIPS = _struct(("trip_id", S), ("route_id", S), ("service_id", S), ("trip_headsign", S),
                ("direction_id", I), ("bikes_allowed", I))
STOP_TIMES = _struct(("trip_id", S), ("arrival_time", S), ("departure_time", S),
                     ("stop_id", S), ("stop_sequence", I))
CALENDAR_DATES = _struct(("service_id", S), ("date", I), ("exception_type", I))
STOPTIME_RESPONSES = _struct(("response_id", L), ("call_timestamp", TS_NTZ),
                             ("cluster_id", S), ("status", I), ("body", S))
POLL_RESPONSES = _struct(("response_id", L), ("poll_id", L), ("call_timestamp", TS_NTZ),
                         ("cluster_id", S), ("status", I), ("body", S))
SURVEY_CELLS = _struct(("file", S), ("sheet", S), ("row", I), ("col", I), ("value", S))

TABLES: dict[str, T.StructType] = {
    "feed_lines": FEED_LINES,
    "line_stops": LINE_STOPS,
    "line_clusters": LINE_CLUSTERS,
    "cities": CITIES,
    "gtfs_stops": GTFS_STOPS,
    "occupancy_responses": OCCUPANCY_RESPONSES,
    "trips": TRIPS,
    "stop_times": STOP_TIMES,
    "calendar_dates": CALENDAR_DATES,
    "stoptime_responses": STOPTIME_RESPONSES,
    "poll_responses": POLL_RESPONSES,
    "survey_cells": SURVEY_CELLS,
}

# Payload of one occupancy request: time slots and, per route direction, one
# value per slot.
OCCUPANCY_PAYLOAD = T.StructType([
    T.StructField("timeSlots", T.ArrayType(S)),
    T.StructField("occupancy", T.StructType([
        T.StructField("routeDirection", T.MapType(S, T.ArrayType(D))),
    ])),
])

# Payload of one live stop-time request: route patterns with their predicted calls.
STOPTIME_TIME = _struct(
    ("stopId", S), ("scheduledArrival", I), ("scheduledDeparture", I),
    ("realtimeArrival", I), ("realtimeDeparture", I), ("arrivalDelay", I),
    ("departureDelay", I), ("timepoint", B), ("realtime", B), ("realtimeState", S),
    ("serviceDay", L), ("tripId", S), ("headsign", S))
STOPTIME_PATTERN = _struct(("id", S), ("desc", S), ("dir", I), ("lastStop", S))
# Calls stay text here and are read one by one.
STOPTIME_RECORD = T.StructType([
    T.StructField("pattern", STOPTIME_PATTERN),
    T.StructField("times", T.ArrayType(S)),
])

# Records of the referential feeds, as the routes, clusters, stops and cities
# endpoints spell them.
LINE_RECORD = _struct(("id", S), ("gtfsId", S), ("shortName", S), ("longName", S),
                      ("color", S), ("textColor", S), ("mode", S), ("type", S))
CLUSTER_RECORD = _struct(("id", S), ("code", S), ("city", S), ("name", S),
                         ("visible", B), ("lat", D), ("lon", D))
STOP_RECORD = _struct(("id", S), ("code", S), ("name", S), ("lat", D), ("lon", D),
                      ("clusterGtfsId", S), ("city", S), ("cluster", S))
CITY_RECORD = _struct(("ref_insee", S), ("commune", S), ("surf_ha", D), ("epci", S),
                      ("bassin_air", S))
