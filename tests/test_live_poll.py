"""The live poll from cluster table to history, over a replay transport."""

from __future__ import annotations

import json
import time
import urllib.parse
from railyard.sources.rounds import RoundReader
from railyard.sources.schemas import LINE_CLUSTERS

BODY = json.dumps([{"pattern": {"id": "P"}, "times": [{"stopId": "S", "tripId": "T"}, {"stopId": "S2"}]}])


def replay(url: str, headers: dict, timeout: float):
    """Made-up replies: one per cluster, found by its decoded code."""
    assert url.isascii() and " " not in url
    code = urllib.parse.unquote(url.split("/clusters/")[1].split("/stoptimes")[0])
    if code == "SEM:slow":
        raise TimeoutError("made up for the test")
    return {"SEM:Gare du Nord é": (200, BODY), "SEM:empty": (200, "[]"), "SEM:bad": (200, BODY + "x")}.get(code, (404, None))


def test_rounds_fall_due_one_by_one():
    start = time.time() - 100
    due = lambda **more: RoundReader({"first": "7", "start": str(start), "every": "40", **more}).latestOffset()["next"]
    assert due() == 10 and due(last="8") == 9
    assert RoundReader({"first": "7", "start": str(time.time() + 60)}).latestOffset()["next"] == 7
