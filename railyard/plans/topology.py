"""Network topology: connected parts, fewest line boardings between clusters, and passengers on the shortest ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.graph import connected_components, hops_from, shortest_way_loads
from railyard.plans.surveys import ALL

CENTRAL_STATION = "SEM:GENGARECENTRALE"


def _links(line_clusters: DataFrame) -> DataFrame:
    """``src, dst``: clusters at consecutive positions of a line."""
    w = Window.partitionBy("line_id").orderBy("way_order")
    ordered = line_clusters.select(
        "code", F.lead("code").over(w).alias("next_code"),
        (F.lead("way_order").over(w) == F.col("way_order") + 1).alias("adjacent"))
    return (ordered.filter(F.col("adjacent") & F.col("code").isNotNull() & F.col("next_code").isNotNull())
            .select(F.col("code").alias("src"), F.col("next_code").alias("dst")))


def network_components(line_clusters: DataFrame) -> DataFrame:
    """Clusters linked by consecutive positions on any line, grouped into components."""
    nodes = (line_clusters.filter(F.col("code").isNotNull())
             .select(F.col("code").alias("node")).distinct())
    labels = connected_components(nodes, _links(line_clusters))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("cluster_code"), F.col("label").alias("component"), "component_size")


def min_transfers(line_clusters: DataFrame, origin: str = CENTRAL_STATION) -> DataFrame:
    """Fewest line boardings from ``origin`` to every reachable cluster."""
    membership = (line_clusters.filter(F.col("code").isNotNull())
                  .select(F.col("line_id").alias("group"), F.col("code").alias("member")))
    return hops_from(origin, membership).select(
        F.col("member").alias("cluster_code"), F.col("hops").cast("int").alias("lines_needed"))


def network_flow_assignment(od: DataFrame, feed_lines: DataFrame, line_clusters: DataFrame) -> DataFrame:
    """Surveyed passengers on each link of the network if all took the fewest links, on any lines.

    Only flows over all directions, time bands and purposes count, so nobody counts twice.
    A place is the cluster of that name on the surveyed line, the smallest code of several;
    flows with a place that the line doesn't know are left out.
    """
    name = lambda c: F.lower(F.trim(F.col(c)))
    lines = feed_lines.select(F.col("id").alias("line_id"), F.col("shortname").alias("line")).distinct()
    places = (line_clusters.where("code is not null").join(lines, "line_id")
              .groupBy("line", name("name").alias("place")).agg(F.min("code").alias("code")))
    ends = lambda place, code: places.select("line", F.col("place").alias(place), F.col("code").alias(code))
    flows = (od.where((F.col("line_direction") == ALL) & (F.col("timelaps") == ALL) & (F.col("goal") == ALL)
                      & (F.col("passengers_count") > 0))
             .groupBy("line", name("up_cluster_name").alias("up"), name("down_cluster_name").alias("down"))
             .agg(F.sum("passengers_count").alias("amount"))
             .join(ends("up", "origin"), ["line", "up"]).join(ends("down", "node"), ["line", "down"]))
    return shortest_way_loads(_links(line_clusters), flows.select("origin", "node", "amount")).select(
        F.col("src").alias("from_cluster"), F.col("dst").alias("to_cluster"), F.col("amount").alias("passengers"))


# Reference SQL (DuckDB dialect) used by the tests: plain recursive closure.

NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT code AS node FROM line_clusters WHERE code IS NOT NULL),
o AS (SELECT way_order, code,
             lead(code) OVER (PARTITION BY line_id ORDER BY way_order) AS nxt,
             lead(way_order) OVER (PARTITION BY line_id ORDER BY way_order) AS nwo
      FROM line_clusters),
e AS (SELECT code AS a, nxt AS b FROM o
      WHERE nwo = way_order + 1 AND code IS NOT NULL AND nxt IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, r) AS (SELECT node, node FROM nodes
                   UNION SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.r),
comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node)
SELECT node AS cluster_code, component, count(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""

MIN_TRANSFERS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT line_id, code FROM line_clusters WHERE code IS NOT NULL),
bfs(code, d) AS (
  SELECT DISTINCT code, 0 FROM m WHERE code = 'SEM:GENGARECENTRALE'
  UNION
  SELECT m2.code, bfs.d + 1 FROM bfs JOIN m m1 ON m1.code = bfs.code
  JOIN m m2 ON m2.line_id = m1.line_id WHERE bfs.d < 64)
SELECT code AS cluster_code, CAST(min(d) AS INTEGER) AS lines_needed FROM bfs GROUP BY code
"""
