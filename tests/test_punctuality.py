"""Delays by dimension, connections and regularity against plain recounts of the live feed."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from railyard import jobs
from railyard.functions.lookups import TIME_BANDS
from railyard.plans import punctuality
from railyard.plans.realtime import ingest_realtime
from railyard.sources.tables import Tables


def _line(pattern):
    return None if pattern is None else ":".join(pattern.split(":")[:2])


def _band(seconds):
    if seconds is None:
        return None
    clock = f"{seconds % 86400 // 3600:02}H{seconds % 3600 // 60:02}"
    for label in TIME_BANDS.values():
        start, end = label.split("-")
        if start <= clock < end or (start > end and (clock >= start or clock < end)):
            return label


def test_stop_delays_split_into_fact_and_quarantine(spark, dataset):
    folder = dataset[0]
    stops = {r.stop_id for r in jobs.dim_stop(spark, folder).collect()}
    lines = {r.line_id for r in jobs.dim_line(spark, folder).collect()}
    bands = {r.timelaps_label: r.timelaps_id for r in jobs.dim_time(spark, folder).collect()}
    want = set()
    for r in jobs.realtime_current_state(spark, folder).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(r.service_day // 86400)
        band = bands.get(_band(r.scheduled_arrival))
        if r.stop_id in stops and _line(r.pattern_id) in lines and band and day < dt.date(2050, 1, 1):
            want.add((int(day.strftime("%Y%m%d")), r.stop_id, _line(r.pattern_id), band, r.trip_id, r.service_day,
                      r.realtime_state, r.scheduled_arrival, r.arrival_delay, r.departure_delay))
    got = jobs.fact_stop_delays(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_stop_delays_lose_no_row(spark):
    # Made-up state: one known row, one of an unknown stop, one without a time, one beyond the calendar.
    day = 20_000 * 86400
    state = spark.createDataFrame(
        [("t", "S:1", day, "S:A:0:01", "x", 90_000, 5, 6), ("t", "S:2", day, "S:A", "x", 90_000, 5, 6),
         ("u", "S:1", day, None, None, None, None, None), ("v", "S:1", day * 9, "S:A:1", None, 0, None, None)],
        "trip_id string, stop_id string, service_day long, pattern_id string, realtime_state string, scheduled_arrival int, "
        "arrival_delay int, departure_delay int")
    one = lambda value, schema: spark.createDataFrame([value, value], schema)  # repeated keys
    keyed = punctuality.keyed_delays(state, one(("S:1",), "stop_id string"), one(("S:A",), "line_id string"),
                                     one((7, "21H00-02H00"), "timelaps_id int, timelaps_label string"), one((20241004,), "id int"))
    assert sorted((r.trip_id, r.stop_id, r.known, r.timelaps_id) for r in keyed.collect()) == [
        ("t", "S:1", True, 7), ("t", "S:2", False, 7), ("u", "S:1", False, None), ("v", "S:1", False, 7)]


def test_passenger_delay_equals_a_plain_recount(spark, dataset):
    t = Tables(spark, dataset[0])
    short = {r.id: r.shortname for r in t.feed_lines.collect()}
    names = defaultdict(set)
    for r in t.line_clusters.collect():
        if r.code is not None and r.name is not None:
            names[r.line_id, r.code].add(r.name.strip(" ").lower())
    alighting, bands = defaultdict(float), defaultdict(set)
    for r in jobs.survey_cluster_load(spark, dataset[0]).collect():
        if r.goal == "ALL" and "ALL" not in (r.line_direction, r.timelaps):
            alighting[r.line, r.cluster_name.strip(" ").lower(), r.timelaps] += r.alightings
    delays = defaultdict(list)
    for r in jobs.realtime_current_state(spark, dataset[0]).collect():
        if r.arrival_delay is not None:
            delays[_line(r.pattern_id), r.cluster_id, _band(r.scheduled_arrival)].append(r.arrival_delay)
    want = {}
    for (line, code, band), late in delays.items():
        found = [alighting[short.get(line), n, band] for n in names[line, code] if (short.get(line), n, band) in alighting]
        if found:
            mean = sum(late) / len(late)
            want[line, code, band] = pytest.approx((sum(found), len(late), mean, sum(found) * mean / 60))
    got = jobs.passenger_delay(spark, dataset[0]).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def _calls(responses):
    """The last live times of each call, worked out in Python."""
    last = {}
    for p in ingest_realtime(responses).collect():
        key = tuple(p[c] for c in punctuality.CALL)
        if p.realtime_state == "CANCELED" or None in (*key, p.realtime_arrival, p.realtime_departure):
            continue
        for i, time in enumerate((p.realtime_arrival, p.realtime_departure)):
            last[key, i] = max(last.get((key, i), (p.call_timestamp, time)), (p.call_timestamp, time))
    return [(*key, last[key, 0][1], last[key, 1][1]) for key, i in last if i == 0]


def test_connections_equal_all_pairs(spark, dataset):
    responses = Tables(spark, dataset[0]).poll_responses
    groups, want = defaultdict(list), defaultdict(lambda: [0, 0])
    for call in _calls(responses):
        groups[call[0], call[3]].append(call)
    for (cluster, _), calls in groups.items():
        leaving = sorted(calls, key=lambda c: c[6])
        for a in calls:
            for b in leaving:
                if 120 <= b[6] - a[5] <= 600 and a[2] != b[2] and _line(a[1]) != _line(b[1]):
                    held = want[cluster, _line(a[1]), _line(b[1])]
                    held[0] += 1
                    held[1] += b[8] >= a[7]
    got = punctuality.connection_reliability(responses).collect()
    assert want and len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (n, kept, kept / n) for k, (n, kept) in want.items()}


def test_regularity_equals_a_walk_over_departures(spark, dataset):
    responses = Tables(spark, dataset[0]).poll_responses
    groups = defaultdict(list)
    for call in _calls(responses):
        groups[call[1], call[4], call[3]].append((call[6], call[8]))

    def wait(times):
        times = sorted(times)
        gaps = [b - a for a, b in zip(times, times[1:])]
        return sum(g * g for g in gaps) / 2 / sum(gaps) if sum(gaps) else None
    want = {}
    for key, times in groups.items():
        if len(times) > 1:
            planned, live = wait(p for p, _ in times), wait(r for _, r in times)
            want[key] = (len(times), pytest.approx(planned), pytest.approx(live),
                         None if None in (planned, live) else pytest.approx(live - planned))
    got = punctuality.service_regularity(responses).collect()
    assert want and len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
