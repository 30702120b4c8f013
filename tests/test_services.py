"""Service calendars and the services fact against reference SQL."""

from __future__ import annotations

import pytest

from railyard.plans import services
from railyard.sources.tables import Tables
from tests.compare import assert_same_rows


def test_service_day_counts(spark, dataset):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(services.service_day_counts(t.calendar_dates), con,
                     services.SERVICE_DAY_COUNTS_SQL)


def test_daily_trip_counts(spark, dataset):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(services.daily_trip_counts(t.trips, t.calendar_dates), con,
                     services.DAILY_TRIP_COUNTS_SQL)


def test_stop_daily_departures(spark, dataset):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(services.stop_daily_departures(t.stop_times, t.trips, t.calendar_dates),
                     con, services.STOP_DAILY_DEPARTURES_SQL)


@pytest.mark.parametrize("bucket", [600, 60, 100000])
def test_scheduled_headways(spark, dataset, bucket):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(services.scheduled_headways(t.stop_times, t.trips, bucket_seconds=bucket),
                     con, services.SCHEDULED_HEADWAYS_SQL)


def test_route_service_hours(spark, dataset):
    folder, con = dataset
    t = Tables(spark, folder)
    assert_same_rows(services.route_service_hours(t.stop_times, t.trips, t.calendar_dates), con,
                     services.ROUTE_SERVICE_HOURS_SQL)


def test_headways_with_one_hot_group(spark):
    """One (route, stop, service) group holds a third of all visits; slices keep it exact."""
    import random

    from pyspark.sql import Row

    from railyard.sources.schemas import STOP_TIMES, TRIPS

    rng = random.Random(3)
    visits, trips_rows = [], []
    for i in range(900):
        hot = i % 3 == 0
        trip = f"T{i}"
        trips_rows.append(Row(trip_id=trip, route_id="A" if hot else f"R{i % 7}",
                              service_id="S", trip_headsign=None,
                              direction_id=None if i % 5 == 0 else 1, bikes_allowed=None))
        secs = rng.randrange(4 * 3600, 26 * 3600)
        clock = f"{secs // 3600}:{secs % 3600 // 60:02d}:{secs % 60:02d}"
        visits.append(Row(trip_id=trip, arrival_time=clock, departure_time=clock,
                          stop_id="1" if hot else str(i % 11), stop_sequence=1))
    st = spark.createDataFrame(visits, STOP_TIMES)
    tr = spark.createDataFrame(trips_rows, TRIPS)
    got = {(r.trip_id, r.stop_id): r.headway_seconds
           for r in services.scheduled_headways(st, tr, bucket_seconds=300).collect()}
    groups: dict = {}
    for v, t in zip(visits, trips_rows):
        h, m, s_ = (int(x) for x in v.departure_time.split(":"))
        key = (t.route_id, t.direction_id, v.stop_id, t.service_id)
        groups.setdefault(key, []).append((h * 3600 + m * 60 + s_, v.trip_id, v.stop_id))
    expected = {}
    for rows in groups.values():
        rows.sort()
        for k, (secs, trip, stop) in enumerate(rows):
            expected[(trip, stop)] = None if k == 0 else secs - rows[k - 1][0]
    assert got == expected


def test_worked_departures_and_headways(spark):
    """Two runs of one trip pattern, a repeated visit, a null clock, and a removed day (made up for the test)."""
    from railyard.sources import schemas as sc

    visits = spark.createDataFrame([
        ("T1", "08:00:00", "08:00:00", "7", 1), ("T1", "08:00:00", "08:00:00", "7", 1), ("T1", None, None, "8", 2),
        ("T2", "08:09:59", "08:10:00", "7", 1), ("T2", "08:20:00", "08:21:00", "8", 2), ("T3", "25:00:00", "25:00:00", "7", 1)],
        sc.STOP_TIMES)
    trips = spark.createDataFrame([("T1", "A", "S", None, None, 1), ("T2", "A", "S", None, None, 1), ("T3", "A", "S", None, None, 1)],
                                  sc.TRIPS)
    days = spark.createDataFrame([("S", 20261102, 1), ("S", 20261103, 1), ("S", 20261103, 2)], sc.CALENDAR_DATES)
    got = {(r.stop_id, str(r.service_date)): r.departures for r in services.stop_daily_departures(visits, trips, days).collect()}
    assert {k: n for k, n in got.items() if k[1] == "2026-11-02"} == {("7", "2026-11-02"): 3, ("8", "2026-11-02"): 1}
    gaps = {(r.stop_id, r.trip_id): r.headway_seconds for r in services.scheduled_headways(visits, trips).collect()}
    assert gaps == {("7", "T1"): None, ("7", "T2"): 600, ("7", "T3"): 60_600, ("8", "T2"): None}
