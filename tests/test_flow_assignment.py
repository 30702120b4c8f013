"""Flows on shortest ways, against an enumeration of every shortest way."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pytest

from railyard import jobs
from railyard.operators.graph import shortest_way_loads
from railyard.session import ensure_checkpoint_dir
from railyard.sources.tables import Tables


def _every_way(links, origin, goal):
    """All ways with the fewest links, found by extending each way a link at a time."""
    ways, seen = [[origin]], {origin}
    while ways:
        if done := [w for w in ways if w[-1] == goal]:
            return done
        ways = [[*w, b] for w in ways for b in links[w[-1]] if b not in seen]
        seen |= {w[-1] for w in ways}
    return []


def _loads(edges, flows):
    links = defaultdict(set)
    for a, b in edges:
        if a != b:
            links[a].add(b), links[b].add(a)
    loads = defaultdict(float)
    for origin, goal, amount in flows:
        ways = _every_way(links, origin, goal) if origin != goal else []
        for way in ways:
            for step in zip(way, way[1:]):
                loads[step] += amount / len(ways)
    return loads


def test_ways_are_shared_equally(spark):
    # A made-up network: two unequal diamonds in a row, a ring, a loop, a repeated edge and a part of its own.
    edges = [("a", "b"), ("a", "c"), ("a", "d"), ("b", "e"), ("c", "e"), ("d", "e"), ("d", "f"), ("e", "g"), ("f", "g"), ("b", "a"),
             ("g", "h"), ("h", "i"), ("i", "j"), ("j", "a"), ("c", "c"), ("x", "y")]
    flows = [("a", "g", 12.0), ("a", "g", 4.0), ("g", "a", 1.0), ("a", "e", 3.0), ("h", "b", 5.0), ("a", "x", 9.0), ("a", "a", 9.0),
             ("x", "y", 2.0), ("a", "nowhere", 1.0), ("nowhere", "a", 1.0)]
    got = shortest_way_loads(spark.createDataFrame(edges, "src string, dst string"),
                             spark.createDataFrame(flows, "origin string, node string, amount double"))
    assert {(r.src, r.dst): r.amount for r in got.collect()} == pytest.approx(_loads(edges, flows))


def _bytes_in(folder):
    return sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())


def test_searches_stop_at_a_hub(spark):
    # A made-up network of 1,500 short lines that share only their hub. Beyond it every search would meet all nodes.
    n, kept = 1500, ensure_checkpoint_dir(spark).removeprefix("file:")
    edges = [edge for i in range(n) for edge in ((f"outer{i}", f"inner{i}"), (f"inner{i}", "hub"))]
    flows = [(f"outer{i}", f"outer{(i + 1) % n}", 1.0) for i in range(n)]
    before = _bytes_in(kept)
    got = shortest_way_loads(spark.createDataFrame(edges, "src string, dst string"),
                             spark.createDataFrame(flows, "origin string, node string, amount double")).collect()
    assert {(r.src, r.dst): r.amount for r in got} == {way: 1.0 for a, b in edges for way in ((a, b), (b, a))}
    assert _bytes_in(kept) - before < 5000 * n


def test_ends_that_meet_anywhere(spark):
    # A made-up network: chains with chance links between them, a hub and a part of its own.
    chance = random.Random(5)
    edges = [(f"n{i}", f"n{i + 1}") for i in range(59) if i % 20 != 19]
    edges += [(f"n{chance.randrange(60)}", f"n{chance.randrange(60)}") for _ in range(12)]
    edges += [("hub", f"n{i}") for i in range(0, 60, 9)] + [("hub", f"leaf{i}") for i in range(30)] + [("x", "y"), ("y", "z")]
    nodes = sorted({node for edge in edges for node in edge})
    flows = [(chance.choice(nodes), chance.choice(nodes), float(chance.randrange(1, 9))) for _ in range(300)]
    got = shortest_way_loads(spark.createDataFrame(edges, "src string, dst string"),
                             spark.createDataFrame(flows, "origin string, node string, amount double"))
    assert {(r.src, r.dst): r.amount for r in got.collect()} == pytest.approx(_loads(edges, flows))


def test_nothing_to_carry(spark):
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    flows = spark.createDataFrame([], "origin string, node string, amount double")
    assert shortest_way_loads(edges, flows).collect() == []
    flows = spark.createDataFrame([("a", "b", 1.0)], "origin string, node string, amount double")
    assert shortest_way_loads(edges.where("false"), flows).collect() == []


def test_surveyed_flows_on_the_network(spark, dataset):
    folder = dataset[0]
    t = Tables(spark, folder)
    lines, codes, order = defaultdict(set), {}, {}
    for r in t.feed_lines.collect():
        lines[r.id].add(r.shortname)
    for r in t.line_clusters.collect():
        order[r.line_id, r.way_order] = r.code
        for line in lines[r.line_id] if r.code is not None and r.name is not None else ():
            key = line, r.name.strip(" ").lower()
            codes[key] = min(r.code, codes.get(key, r.code))
    edges = [(code, order[line, n + 1]) for (line, n), code in order.items() if code and order.get((line, n + 1))]
    flows = []
    for r in jobs.survey_od(spark, folder).collect():
        if r.line_direction == r.timelaps == r.goal == "ALL" and r.passengers_count > 0:
            ends = [codes.get((r.line, n.strip(" ").lower())) for n in (r.up_cluster_name, r.down_cluster_name)]
            if None not in ends:
                flows.append((*ends, r.passengers_count))
    got = {(r.from_cluster, r.to_cluster): r.passengers for r in jobs.network_flow_assignment(spark, folder).collect()}
    assert got and got == pytest.approx(_loads(edges, flows))
