"""Write steps: reruns replace their own output, upserts keep the newest prediction."""

from __future__ import annotations

import datetime as dt
import json
import os

from railyard import jobs
from railyard.sources.schemas import STOPTIME_RESPONSES
from railyard.sources.tables import Tables
from tests.conftest import data_dir


def _responses(spark, rows):
    return spark.createDataFrame(rows, STOPTIME_RESPONSES)


def _body(arrival, pattern="P"):
    # Made-up poll body for the test.
    return json.dumps([{"pattern": {"id": pattern}, "times": [
        {"stopId": "S", "tripId": "T", "serviceDay": 1, "realtimeArrival": arrival,
         "arrivalDelay": arrival - 100}]}])


def test_checks_leave_their_tables(spark):
    """The jobs write clean and quarantined rows below the session's shared folder."""
    folder = data_dir("odd")
    t = Tables(spark, folder)
    bad = jobs.stop_times_clock_check(spark, folder)
    written = os.path.dirname(os.path.dirname(bad.inputFiles()[0]))
    assert spark.read.parquet(f"{written}/clean").count() == t.stop_times.count() - bad.count() < t.stop_times.count()
    unknown = jobs.unmatched_stop_cities(spark, folder)
    assert "unmatched_stop_cities" in unknown.inputFiles()[0]
    communes = {r.commune.upper() for r in t.cities.collect() if r.commune}
    assert {tuple(r) for r in unknown.collect()} == {
        (r.id, r.name, r.city) for r in t.line_stops.collect() if (r.city or "").upper() not in communes}
