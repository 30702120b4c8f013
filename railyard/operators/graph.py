"""Graph traversals written as repeated joins and aggregations over edge tables.

Each round is one distributed join plus one aggregation; the label table is
checkpointed to the shared checkpoint folder after every round so lineage
stays short, and only a count of changed labels reaches the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (undirected).
    Each round takes the smallest label among a node and its neighbours, then
    jumps each label to its own label (pointer jumping), which roughly halves
    the remaining distance on long chains such as transit lines.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr"))
             .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("nbr")))
             .filter(F.col("node") != F.col("nbr")).distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:  # ends: labels only fall
        offered = links.join(labels.withColumnRenamed("node", "nbr"), "nbr").select("node", "label")
        best = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        jumps = best.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        new = (best.join(jumps, "label", "left")
               .select("node", F.least("label", F.coalesce("_next", "label")).alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def hops_from(origin: str, membership: DataFrame) -> DataFrame:
    """Fewest groups needed to chain from ``origin`` to each member.

    ``membership`` has ``group, member`` rows (a line and a cluster it
    serves).  Riding one group links all its members, so this is a
    breadth-first search over the bipartite member-group graph; it returns
    ``member, hops`` with 0 for the origin, for members reachable only.
    """
    ensure_checkpoint_dir(membership.sparkSession)
    pairs = membership.select("group", "member").distinct().checkpoint()
    reached = (pairs.filter(F.col("member") == origin).select("member").distinct()
               .withColumn("hops", F.lit(0))).checkpoint()
    frontier = reached
    used = pairs.filter(F.lit(False)).select("group")
    for level in count(1):  # ends: the reached set only grows
        groups = (pairs.join(frontier.select("member"), "member").select("group").distinct()
                  .join(used, "group", "left_anti")).checkpoint()
        if groups.limit(1).count() == 0:
            return reached
        used = used.unionByName(groups).checkpoint()
        fresh = (pairs.join(groups, "group").select("member").distinct()
                 .join(reached.select("member"), "member", "left_anti")
                 .withColumn("hops", F.lit(level))).checkpoint()
        if fresh.limit(1).count() == 0:
            return reached
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh


def shortest_way_loads(edges: DataFrame, flows: DataFrame) -> DataFrame:
    """What each edge carries when every flow takes its shortest ways, shared equally among them.

    ``edges`` has ``src, dst`` and runs both ways; ``flows`` has ``origin, node, amount``. Returns
    ``src, dst, amount`` per direction used. A flow without a way, or to its own origin,
    loads nothing.

    Every end of a flow is the centre of a search that counts the ways to each node. All
    searches advance together, and of a flow's two ends the one whose next edges are fewer
    goes on. So they meet before either crosses a hub that most of the network hangs on. The
    amounts then run back from the nodes where the ends met; each node splits what passes
    it by the ways through its predecessors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where("src != dst").distinct().checkpoint())
    degrees = pairs.groupBy("dst").agg(F.count("*").alias("degree"))
    links = pairs.join(degrees, "dst").checkpoint()
    waiting = (flows.where("origin != node").groupBy("origin", F.col("node").alias("goal"))
               .agg(F.sum("amount").alias("amount")).where("amount > 0").checkpoint())
    # The last two levels of each search: age 0 is the outer one.
    near = (waiting.select(F.explode(F.array("origin", "goal")).alias("dst")).distinct().join(degrees, "dst")
            .select(F.col("dst").alias("centre"), F.col("dst").alias("node"), F.lit(1.0).alias("ways"), "degree", F.lit(0).alias("age"))
            .checkpoint())
    rounds = []
    while True:  # ends: each search meets a node once
        ahead = near.where("age = 0").groupBy("centre").agg(F.sum("degree").alias("ahead"))
        cost = lambda end: ahead.select(F.col("centre").alias(end), F.col("ahead").alias(f"{end}_ahead"))
        # A search that found nothing new has no outer level, and its flows have no way.
        waiting = waiting.join(cost("origin"), "origin").join(cost("goal"), "goal").checkpoint()
        if waiting.isEmpty():
            break
        end = lambda a, b: F.struct(F.col(a).alias("centre"), (F.col(f"{a}_ahead") <= F.col(f"{b}_ahead")).alias("grows"))
        ends = (waiting.select(F.inline(F.array(end("origin", "goal"), end("goal", "origin"))))
                .groupBy("centre").agg(F.max("grows").alias("grows")))
        known = near.select("centre", "node", "ways", "degree", "age").join(ends, "centre")
        # Edges run both ways, so a node met before lies on one of the last two levels.
        fresh = (known.where("grows and age = 0").select("centre", F.col("node").alias("src"), "ways").join(links, "src")
                 .groupBy("centre", F.col("dst").alias("node"))
                 .agg(F.sum("ways").alias("ways"), F.first("degree").alias("degree"), F.lit(0).alias("age"),
                      F.collect_list(F.struct("src", "ways")).alias("before"))
                 .join(near.select("centre", "node"), ["centre", "node"], "left_anti"))
        near = (known.withColumn("age", F.col("age") + F.col("grows").cast("int")).where("age < 2").drop("grows")
                .unionByName(fresh, allowMissingColumns=True).checkpoint())
        # Every shortest way crosses the origin's outer level once, at the nodes nearest to the goal.
        flow = Window.partitionBy("origin", "goal")
        both = F.col("ways") * F.col("goal_ways")
        met = (waiting.select("origin", "goal", "amount")
               .join(near.where("age = 0").select(F.col("centre").alias("origin"), "node", "ways"), "origin")
               .join(near.select(F.col("centre").alias("goal"), "node", F.col("ways").alias("goal_ways"), "age"), ["goal", "node"])
               .withColumn("nearest", F.max("age").over(flow)).where("age = nearest")
               .select("origin", "goal", "node", (F.col("amount") * (both / F.sum(both).over(flow))).alias("amount")).checkpoint())
        rounds.append((near.where("before is not null").select("centre", "node", F.col("ways").alias("all_ways"), "before"), met))
        waiting = waiting.select("origin", "goal", "amount").join(met, ["origin", "goal"], "left_anti")
    carried = waiting.where("false").select(F.col("origin").alias("centre"), F.lit(True).alias("outward"), F.col("goal").alias("node"), "amount")
    moves = [waiting.where("false").select(F.col("origin").alias("src"), F.col("goal").alias("dst"), "amount")]
    for level, met in reversed(rounds):
        half = lambda end, outward: met.select(F.col(end).alias("centre"), F.lit(outward).alias("outward"), "node", "amount")
        through = (carried.unionByName(half("origin", True)).unionByName(half("goal", False)).where("node != centre")
                   .groupBy("centre", "outward", "node").agg(F.sum("amount").alias("load")))
        # What lies on a level found in an earlier round stays where it is.
        moved = (through.join(level, ["centre", "node"], "left")
                 .select("centre", "outward", "node", "load", "all_ways", F.inline_outer("before"))
                 .select("centre", "outward", "node", "src",
                         F.coalesce(F.col("load") * F.col("ways") / F.col("all_ways"), "load").alias("amount")).checkpoint())
        carried = moved.select("centre", "outward", F.coalesce("src", "node").alias("node"), "amount")
        moves.append(moved.where("src is not null").select(
            F.when(F.col("outward"), F.col("src")).otherwise(F.col("node")).alias("src"),
            F.when(F.col("outward"), F.col("node")).otherwise(F.col("src")).alias("dst"), "amount"))
    return reduce(DataFrame.unionByName, moves).groupBy("src", "dst").agg(F.sum("amount").alias("amount"))
