"""Supply and delivery reports against plain-Python recounts of the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from railyard import jobs
from railyard.functions.lookups import LINE_CAPACITY, TIME_BANDS
from railyard.sources.tables import Tables


class Plain:
    """The landed tables as Python rows, with service days and clocks worked out."""

    def __init__(self, spark, folder):
        self.tables, self.folder = Tables(spark, folder), folder
        days = defaultdict(set)
        for r in self.rows("calendar_dates"):
            days[r.service_id, r.date].add(r.exception_type)
        self.days = defaultdict(set)
        for (service, date), kinds in days.items():
            if 1 in kinds and 2 not in kinds:
                self.days[service].add(dt.datetime.strptime(str(date), "%Y%m%d").date())
        self.trips = {(r.trip_id, r.route_id, r.service_id) for r in self.rows("trips")}

    def rows(self, name):
        return getattr(self.tables, name).collect()

    def predictions(self):
        for r in {r.response_id: r for r in self.rows("poll_responses")}.values():
            try:
                body = json.loads(r.body) if r.status == 200 and r.body else []
            except ValueError:
                continue
            for item in body if isinstance(body, list) else []:
                for call in item.get("times") or []:
                    yield r, call


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plain(spark, request):
    from tests.conftest import data_dir
    return Plain(spark, data_dir(request.param))


def seconds(clock):
    h, m, s = clock.split(":")
    return int(h) * 3600 + int(m) * 60 + int(s)


def band(moment):
    moment %= 86400
    for label in TIME_BANDS.values():
        start, end = (int(x[:2]) * 60 + int(x[3:]) for x in label.split("-"))
        if start <= moment / 60 < end or start > end and (moment / 60 >= start or moment / 60 < end):
            return label


def close(got, want):
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert got[k] == pytest.approx(values), k


def test_departures_by_band(spark, plain):
    visits = {}
    for r in plain.rows("stop_times"):
        if r.departure_time is not None:
            key = r.trip_id, r.stop_sequence, r.stop_id
            visits[key] = min(visits.get(key, 10**9), seconds(r.departure_time))
    services = defaultdict(set)
    for trip, _, service in plain.trips:
        services[trip].add(service)
    want = Counter()
    for (trip, _, stop), moment in visits.items():
        for service in services[trip]:
            want[stop, band(moment)] += len(plain.days[service])
    dates = len(set().union(*plain.days.values()))
    close({(r.stop_id, r.timelaps): (r.departures, r.departures_per_day) for r in jobs.stop_departures_by_band(spark, plain.folder).collect()},
          {k: (n, n / dates) for k, n in want.items() if n})


def test_supply_beside_demand(spark, plain):
    demand = Counter()
    for r in jobs.survey_od(spark, plain.folder).collect():
        if r.goal == "ALL" and "ALL" not in (r.line_direction, r.timelaps):
            demand[r.line, r.timelaps] += r.passengers_count
    first = {}
    for r in plain.rows("stop_times"):
        if r.departure_time is not None:
            first[r.trip_id] = min(first.get(r.trip_id, 10**9), seconds(r.departure_time))
    runs, dates = Counter(), defaultdict(set)
    for trip, route, service in plain.trips:
        dates[route] |= plain.days[service]
        if trip in first:
            runs[route, band(first[trip])] += len(plain.days[service])
    want = {}
    for line in plain.rows("feed_lines"):
        for (name, label), n in demand.items():
            if name == line.shortname:
                per_day = runs[name, label] / len(dates[name]) if runs[name, label] else 0
                places = per_day * LINE_CAPACITY.get(line.type, 0)
                want[line.id, label] = (n, per_day, places, n / places if places else None)
    close({(r.line_id, r.timelaps): tuple(r[3:]) for r in jobs.line_supply_demand(spark, plain.folder).collect()}, want)


def test_earliest_arrivals(spark, plain):
    day, trips = dt.date(2026, 11, 3), defaultdict(set)
    running = {trip for trip, _, service in plain.trips if day in plain.days[service]}
    for r in plain.rows("stop_times"):
        if r.trip_id in running:
            trips[r.trip_id].add((r.stop_sequence, r.stop_id, r.arrival_time and seconds(r.arrival_time),
                                  r.departure_time and seconds(r.departure_time)))
    best, changed = {"1": 28800}, True
    while changed:
        changed = False
        for visits in trips.values():
            for a, stop, _, departs in visits:
                if departs is not None and departs >= best.get(stop, math.inf):
                    for b, other, arrives, _ in visits:
                        if b > a and arrives is not None and departs <= arrives < best.get(other, math.inf):
                            best[other], changed = arrives, True
    assert {r.stop_id: r.arrival_seconds for r in jobs.earliest_arrivals(spark, plain.folder).collect()} == best


def test_service_delivery(spark, plain):
    live = defaultdict(list)
    for r in jobs.realtime_current_state(spark, plain.folder).collect():
        live[r.trip_id, (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.service_day)).date()].append(r.realtime_state)
    want = defaultdict(lambda: [0, 0, 0])
    for trip, route, service in plain.trips:
        for day in plain.days[service] & {d for _, d in live}:
            states = live.get((trip, day))
            row = want[day, route]
            row[0] += 1
            row[1] += states is not None
            row[2] += states is not None and set(states) == {"CANCELED"}
    close({(r.service_date, r.route_id): tuple(r[2:]) for r in jobs.service_delivery(spark, plain.folder).collect()},
          {k: (n, seen, gone, seen / n) for k, (n, seen, gone) in want.items()})


def test_delay_propagation(spark, plain):
    calls: dict = {}
    for r, c in plain.predictions():
        key = r.poll_id, c.get("tripId"), c.get("serviceDay"), c.get("stopId"), c.get("scheduledArrival")
        if None not in key and c.get("arrivalDelay") is not None:
            calls[key] = max(calls.get(key, (dt.datetime.min, 0)), (r.call_timestamp, c["arrivalDelay"]))
    want, last = {}, {}
    for key in sorted(calls, key=lambda k: (*k[:3], k[4], k[3])):
        delay, before = calls[key][1], last.get(key[:3])
        want[key] = (delay, before and before[0], before and delay - before[1])
        last[key[:3]] = key[3], delay
    assert {tuple(r[:5]): tuple(r[5:]) for r in jobs.trip_delay_propagation(spark, plain.folder).collect()} == want


def test_prediction_accuracy(spark, plain):
    calls = defaultdict(list)
    for r, c in plain.predictions():
        key = c.get("tripId"), c.get("serviceDay"), c.get("stopId"), c.get("scheduledArrival")
        if c.get("realtime") is True and None not in key and c.get("realtimeArrival") is not None:
            calls[key].append((r.call_timestamp, c["realtimeArrival"]))
    errors = defaultdict(list)
    for (_, day, _, _), held in calls.items():
        asked, final = max(held)
        for moment, arrival in held:
            if moment < asked:
                lead = day + final - (moment - dt.datetime(1970, 1, 1)).total_seconds()
                errors[math.floor(lead / 300) * 5].append(arrival - final)
    close({r.lead_minutes: tuple(r[1:]) for r in jobs.prediction_accuracy(spark, plain.folder).collect()},
          {k: (len(v), sum(v) / len(v), sum(map(abs, v)) / len(v)) for k, v in errors.items()})


def test_section_load(spark, plain):
    cells = defaultdict(dict)
    for r in plain.rows("survey_cells"):
        if r.value:
            cells[r.file, r.sheet][r.row, r.col] = r.value
    want = {}
    for sheet in {(r.file, r.sheet) for r in jobs.survey_sheet_index(spark, plain.folder).where("typology = 'MD'").collect()}:
        held = cells[sheet]
        margins = {"Montées", "Descentes", "Charge"} if {"S1", "S2"} & set(sheet[1].split("-")[1:2]) else {"Total"}
        columns = {c: v for (r, c), v in sorted(held.items()) if r == 6 and c > 0 and v not in margins}
        places: dict = {}
        for name in columns.values():
            places.setdefault(name.strip(" ").lower(), (len(places), name))
        names = [name for _, name in places.values()]
        load = [0.0] * (len(places) - 1)
        for (r, c), label in held.items():
            if c == 0 and r > 6 and "Total" not in label and label.strip(" ").lower() in places:
                own = places[label.strip(" ").lower()][0]
                for column, name in columns.items():
                    other = places[name.strip(" ").lower()][0]
                    for p in range(min(own, other), max(own, other)):
                        load[p] += float(held.get((r, column), 0))
        want |= {(*sheet, p, names[p], names[p + 1]): n for p, n in enumerate(load)}
    close({(r.file, r.sheet, r.position, r.from_cluster, r.to_cluster): r.passengers
           for r in jobs.survey_section_load(spark, plain.folder).collect()}, want)
