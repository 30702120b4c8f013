"""Likely counterparts, vehicles under way and service gaps against plain recounts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from railyard import jobs
from railyard.plans import fleet, matching
from railyard.plans.realtime import ingest_realtime
from railyard.plans.services import running_dates
from railyard.sources.tables import Tables


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _likely(city: str | None, cities: list[tuple]) -> tuple:
    if city is None:
        return None, None, None
    scored = [(-1 + _distance(city.upper(), c.upper()) / max(len(city), len(c)), c, code) for code, c in cities]
    less, commune, code = min(scored)
    return code, commune, pytest.approx(-less)


def test_likely_communes_of_odd_names(spark):
    # Made-up names: misspelt, far from all, without a common letter, one letter, and null.
    cities = [("1", "Grenoble"), ("2", "Saint-Égrève"), ("3", "Échirolles"), ("5", "Meylan"), ("4", "Meylan")]
    names = ["grenoblle", "St Egreve", "Chirol", "xq", "0000", "M", "Meilan", "nalyem", "LLLL", None]
    unmatched = spark.createDataFrame([("s", "n", n) for n in names], "stop_id string, stop_name string, city string")
    got = matching.likely_communes(unmatched, spark.createDataFrame(cities, "ref_insee string, commune string")).collect()
    assert len(got) == len(names) and all(tuple(r)[3:] == _likely(r.city, cities) for r in got)


def _seconds(clock: str) -> int:
    h, m, s = map(int, clock.split(":"))
    return h * 3600 + m * 60 + s


def test_live_trip_candidates_are_the_nearest_departures(spark, dataset):
    t = Tables(spark, dataset[0])
    services = {r.trip_id: r.service_id for r in t.trips.collect()}
    dates = defaultdict(set)
    for r in running_dates(t.calendar_dates).collect():
        dates[r.service_id].add(r.service_date)
    departures = defaultdict(set)
    for v in t.stop_times.where("departure_time is not null").collect():
        if v.trip_id in services:
            departures[v.stop_id].add((_seconds(v.departure_time), v.trip_id))
    want = {}
    for p in ingest_realtime(t.stoptime_responses).collect():
        call = p.trip_id, p.service_day, p.stop_id, p.scheduled_departure
        if None in call or p.trip_id in services:
            continue
        stop = p.stop_id.split(":", 1)[1].lstrip("0") if ":" in p.stop_id else None
        day = dt.date(1970, 1, 1) + dt.timedelta(p.service_day // 86400)
        near = [(abs(s - call[3]), s, trip) for s, trip in departures[stop] if day in dates[services[trip]]]
        want[call] = (min(near)[2], min(near)[1] - call[3]) if near else (None, None)
    got = matching.live_trip_candidates(ingest_realtime(t.stoptime_responses), t.trips, t.stop_times, t.calendar_dates).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_peak_vehicles_over_midnight_and_into_the_next_block(spark):
    """Made-up trips of one evening and the next morning, around a change of 64-day blocks."""
    day = 20_608  # 64 * 322, the first day of a block
    date = lambda d: dt.date(1970, 1, 1) + dt.timedelta(d)
    spans = {"a": ("R", "S1", "23:30:00", "25:00:00"), "b": ("R", "S1", "24:10:00", "24:40:00"),
             "c": ("R", "S2", "0:20:00", "0:30:00"), "d": ("Q", "S2", "2:50:00", "3:10:00"),
             "e": ("Q", "S2", "3:10:00", "3:20:00"), "f": ("L", "S1", "49:00:00", "49:10:00"), "g": ("L", "S1", "9:00:00", "9:00:00")}
    trips = spark.createDataFrame([(t, r, s) for t, (r, s, _, _) in spans.items()], "trip_id string, route_id string, service_id string")
    visits = spark.createDataFrame([(t, clock, clock, stop, n) for t, (_, _, *clocks) in spans.items()
                                    for n, (clock, stop) in enumerate(zip(clocks, "12"), 1)],
                                   "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int")
    dates = spark.createDataFrame([(s, int(date(d).strftime("%Y%m%d")), 1) for s, d in (("S1", day - 1), ("S2", day))],
                                  "service_id string, date int, exception_type int")
    at = lambda d, hour, minute: dt.datetime.combine(date(d), dt.time(hour, minute))
    assert {tuple(r) for r in fleet.peak_vehicles(visits, trips, dates).collect()} == {
        ("R", date(day - 1), 1, at(day - 1, 23, 30)), ("R", date(day), 3, at(day, 0, 20)),
        ("Q", date(day), 1, at(day, 2, 50)), ("L", date(day + 1), 1, at(day + 1, 1, 0))}


def test_stop_service_gaps_equal_a_walk_over_all_days(spark, dataset):
    t = Tables(spark, dataset[0])
    days = [r.service_date for r in running_dates(t.calendar_dates).collect()]
    served = defaultdict(set)
    for r in jobs.stop_daily_departures(spark, dataset[0]).collect():
        served[r.stop_id].add(r.service_date)
    want = {}
    for (stop,) in t.stop_times.select("stop_id").distinct().collect():
        best, run = (0, None, None), []
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(i)
            run = [] if day in served[stop] else [*run, day]
            best = (len(run), run[0], run[-1]) if len(run) > best[0] else best
        want[stop] = (len(served[stop]), *best)
    got = fleet.stop_service_gaps(t.stop_times, t.trips, t.calendar_dates).collect()
    assert len(got) == len(want) and {r.stop_id: tuple(r)[1:] for r in got} == want


def test_no_service_runs(spark, dataset):
    t = Tables(spark, dataset[0])
    none = t.calendar_dates.limit(0)
    assert {tuple(r)[1:] for r in fleet.stop_service_gaps(t.stop_times, t.trips, none).collect()} == {(0, 0, None, None)}
    assert fleet.peak_vehicles(t.stop_times, t.trips, none).count() == 0


def test_live_trip_candidates_of_made_up_calls(spark):
    """Made-up calls on both sides of a change of 64-day blocks; the timetable has ties and a removed day."""
    day = 20_608  # 64 * 322, the first day of a block
    number = lambda d: int((dt.date(1970, 1, 1) + dt.timedelta(d)).strftime("%Y%m%d"))
    trips = spark.createDataFrame([("b", "S1"), ("a", "S1"), ("c", "S2"), ("d", "S2")], "trip_id string, service_id string")
    visits = spark.createDataFrame([("b", "00:01:40", "7"), ("a", "00:01:40", "7"), ("c", "00:03:20", "7"), ("d", None, "7")],
                                   "trip_id string, departure_time string, stop_id string")
    dates = spark.createDataFrame([("S1", number(day - 1), 1), ("S2", number(day - 1), 1), ("S2", number(day), 1),
                                   ("S1", number(day), 1), ("S1", number(day), 2)], "service_id string, date int, exception_type int")
    calls = [("x", day - 1, "N:007", 150), ("x", day - 1, "N:007", 151), ("x", day, "N:007", 90), ("x", day + 1, "N:007", 90),
             ("x", day, "N:8", 90), ("x", day, "7", 90), ("a", day, "N:007", 90)]
    live = spark.createDataFrame([(t, d * 86_400, s, n, dt.datetime(2026, 6, 4)) for t, d, s, n in calls],
                                 "trip_id string, service_day long, stop_id string, scheduled_departure int, call_timestamp timestamp_ntz")
    got = {(r.service_day // 86_400 - day, r.stop_id, r.scheduled_departure): (r.scheduled_trip_id, r.gap_seconds)
           for r in matching.live_trip_candidates(live, trips, visits, dates).collect()}
    assert got == {(-1, "N:007", 150): ("a", -50), (-1, "N:007", 151): ("c", 49), (0, "N:007", 90): ("c", 110),
                   (1, "N:007", 90): (None, None), (0, "N:8", 90): (None, None), (0, "7", 90): (None, None)}
