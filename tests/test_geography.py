"""Distances, proximity pairs and graph traversals against reference SQL."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railyard.functions.distance import distance, register_distance_function
from railyard.operators.spatial import nearest
from railyard.plans import geography as G
from railyard.plans import topology as T
from railyard.sources.tables import Tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql,args", [
    (G.calculate_distance, G.CALCULATE_DISTANCE_SQL, ("line_stops",)),
    (G.line_length_km, G.LINE_LENGTH_KM_SQL, ("line_stops",)),
    (G.trip_distance, G.TRIP_DISTANCE_SQL, ("stop_times", "gtfs_stops")),
    (G.stop_cluster_distance, G.STOP_CLUSTER_DISTANCE_SQL, ("line_stops", "line_clusters")),
    (G.transfer_candidates, G.TRANSFER_CANDIDATES_SQL, ("gtfs_stops",)),
    (T.network_components, T.NETWORK_COMPONENTS_SQL, ("line_clusters",)),
    (T.min_transfers, T.MIN_TRANSFERS_SQL, ("line_clusters",)),
], ids=lambda x: getattr(x, "__name__", "")[:30] if callable(x) else "")
def test_matches_reference_sql(spark, dataset, job, sql, args):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(job(*[getattr(t, a) for a in args]), con, sql)


def test_worked_distances(spark):
    df = spark.createDataFrame([(45.0, 5.0, 46.0, 6.0), (45.0, 5.0, 46.0, 5.0),
                                (45.0, 5.0, 45.0, 6.0), (45.0, None, 46.0, 6.0)],
                               "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    got = df.select(distance(*cols, "M").alias("m"), distance(*cols, "K").alias("k"),
                    distance(*cols, "N").alias("n"),
                    distance(*cols, "K", fixed=True).alias("kf")).collect()
    assert [round(x, 6) for x in got[0]] == [84.369506, 135.779558, 73.266479, 135.779558]
    assert [got[1].k, round(got[1].kf, 6)] == [0.0, 111.189577]
    assert [got[2].k, round(got[2].kf, 6)] == [0.0, 78.622405]
    assert list(got[3]) == [None] * 4
    register_distance_function(spark)
    (row,) = spark.sql("SELECT calculate_distance(45, 5, 46, 6, 'K') AS k, "
                       "calculate_distance(45, 5, 46, 6, 'X') AS m, "
                       "calculate_distance(45, 5, 45, 6, 'K') AS z").collect()
    assert (round(row.k, 6), round(row.m, 6), row.z) == (135.779558, 84.369506, 0.0)


def test_distance_symmetric(spark):
    df = spark.range(200).select((F.rand(1) * 180 - 90).alias("a"), (F.rand(2) * 360 - 180).alias("b"),
                                 (F.rand(3) * 180 - 90).alias("c"), (F.rand(4) * 360 - 180).alias("d"))
    a, b, c, d = (F.col(x) for x in "abcd")
    bad = df.filter(F.abs(distance(a, b, c, d, "K", True) - distance(c, d, a, b, "K", True)) > 1e-6)
    assert bad.count() == 0


def test_pairs_near_poles_and_date_line(spark):
    # Made-up points: a pair across the date line and a pair near the pole.
    pts = spark.createDataFrame([("a", 10.0, 179.9995), ("b", 10.0, -179.9995),
                                 ("c", 89.9999, 0.0), ("d", 89.9999, 180.0), ("e", 0.0, 0.0)],
                                "stop_id string, stop_lat double, stop_lon double")
    got = {(r.stop_id_a, r.stop_id_b) for r in G.transfer_candidates(pts).collect()}
    assert got == {("a", "b"), ("c", "d")}


def _km(a, b):
    """The corrected distance of two points, as the library states it."""
    if a == b:
        return 0.0
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return math.degrees(math.acos(max(-1.0, min(1.0, cosine)))) * 60 * 1.1515 * 1.609344


def _nearest(stops, places, k):
    return {(stop, i + 1): pytest.approx(km, abs=1e-3) for stop, at in stops for i, km in enumerate(sorted(
        min(_km(at, p) for p in spots) for spots in places.values())[:k])}


def test_nearest_clusters_equal_a_full_search(spark, dataset):
    t = Tables(spark, dataset[0])
    places = defaultdict(set)
    for r in t.line_clusters.where("code is not null").dropna(subset=["lat", "lon"]).collect():
        places[r.code].add((r.lat, r.lon))
    stops = [(r.stop_id, (r.stop_lat, r.stop_lon)) for r in t.gtfs_stops.dropna(subset=["stop_lat", "stop_lon"]).collect()]
    got = G.nearest_clusters(t.gtfs_stops, t.line_clusters).collect()
    assert len(got) == len({(r.stop_id, r.cluster_code) for r in got})
    assert {(r.stop_id, r.rank): r.km for r in got} == _nearest(stops, places, 3)


def test_nearest_places_all_over_the_world(spark):
    # Made-up places: some at both sides of the date line, at a pole, in one spot, and in two spots.
    places = {f"p{i}": {(i * 37 % 170 - 85.0, i * 101 % 360 - 180.0)} for i in range(60)} | {
        "east": {(0.0, 179.99)}, "west": {(0.0, -179.99)}, "pole": {(90.0, 0.0)}, "a": {(10.0, 10.0)}, "b": {(10.0, 10.0)},
        "c": {(10.0, 10.0)}, "d": {(10.0, 10.0)}, "two": {(50.0, 50.0), (-50.0, -50.0)}}
    stops = [("s1", (0.0, 180.0)), ("s2", (89.0, 120.0)), ("s3", (10.0, 10.0)), ("s4", (-49.0, -50.0)), ("s5", (-10.0, -170.0))]
    points = spark.createDataFrame([(s, *at) for s, at in stops] + [("none", None, 1.0)], "stop string, lat double, lon double")
    spots = spark.createDataFrame([(p, *at) for p, held in places.items() for at in held] * 2, "place string, lat double, lon double")
    got = nearest(points, spots, "stop", "place", 3).collect()
    assert {(r.stop, r.rank): r.km for r in got} == _nearest(stops, places, 3)
    assert [r.place for r in sorted(got) if r.stop == "s3"] == ["a", "b", "c"]
    assert nearest(points, spots.limit(0), "stop", "place", 3).count() == 0
    assert nearest(points, spots.where("place in ('a', 'two')"), "stop", "place", 3).count() == 2 * len(stops)
