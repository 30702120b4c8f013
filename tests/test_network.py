"""Network dimensions and reports: worked cases and reference SQL."""

from __future__ import annotations

import pytest
from railyard.plans import topology
from railyard.sources import schemas as sc


# A made-up network for the worked cases below.
STOPS = [
    # id, code, name, lat, lon, clustergtfsid, city, cluster, line_id, way_order
    ("SEM:0001", "0001", "Gare", 45.0, 5.0, "SEM:G", "ville", "SEM:G", "SEM:A", 0),
    ("SEM:0001", "0001", "Gare", 45.0, 5.0, "SEM:G", "ville", "SEM:G", "SEM:B", 3),
    ("SEM:0002", "0002", "École ", 45.1, 5.1, None, "Ville", "SEM:X", "SEM:A", 1),
    ("SEM:0003", "0003", "Parc", 45.2, 5.2, None, "Île", None, "SEM:A", 2),
    ("SEM:0004", "0004", "Pont", 45.3, 5.3, None, "Nowhere", "SEM:G", "SEM:A", 3),
    ("SEM:0004", "0004", "Pont Neuf", 45.3, None, None, "Nowhere", "SEM:G", "SEM:B", 4)]


@pytest.fixture(scope="module")
def worked(spark):
    frame = lambda schema, rows: spark.createDataFrame(rows, schema)
    return {
        "stops": frame(sc.LINE_STOPS, STOPS),
        "gtfs": frame(sc.GTFS_STOPS, [("1", "0001", "Gare", 45.0, 5.0, 1), ("1b", "0001", "Gare", 45.0, 5.0, None),
                                      ("3", "0003", "Parc", 45.2, 5.2, 0)]),
        "clusters": frame(sc.LINE_CLUSTERS, [("g", "SEM:G", "Ville", "Gare", True, 45.0, 5.0, line, i)
                                             for i, line in enumerate(("SEM:A", "SEM:B"))]),
        "cities": frame(sc.CITIES, [("38001", "Ville", 1.5, "E", None), ("38002", "île", None, None, None)]),
        "lines": frame(sc.FEED_LINES, [("SEM:A", "SEM:A", "A", None, None, None, "TRAM", "TRAM"),
                                       ("SEM:B", "SEM:A", "B", None, None, None, "BUS", "tram"),
                                       ("ZZZ:C", None, "C", None, None, None, "BUS", "SCOL")])}


def test_worked_topology(spark):
    """Lines P-Q-R and R-S, a gap after T, and U on its own (made up for the test)."""
    station = topology.CENTRAL_STATION
    rows = [("L1", station, 0), ("L1", "Q", 1), ("L1", "R", 2), ("L2", "R", 0), ("L2", "S", 1), ("L3", "S", 0), ("L3", "T", 2),
            ("L4", "U", 0), ("L4", None, 1)]
    clusters = spark.createDataFrame([("c", code, None, None, None, None, None, line, i) for line, code, i in rows], sc.LINE_CLUSTERS)
    hops = {r.cluster_code: r.lines_needed for r in topology.min_transfers(clusters).collect()}
    assert hops == {station: 0, "Q": 1, "R": 1, "S": 2, "T": 3}
    parts = {r.cluster_code: (r.component, r.component_size) for r in topology.network_components(clusters).collect()}
    assert parts == {**{c: ("Q", 4) for c in (station, "Q", "R", "S")}, "T": ("T", 1), "U": ("U", 1)}
