"""Transitive closure of a directed edge set by path doubling.

After round ``r`` all pairs up to ``2 ** r`` links apart are known.  The next round joins the
pairs that are exactly that far apart with everything known, so the number of rounds grows
with the logarithm of the longest shortest path.  Every round is cut from its lineage, which
keeps the plan small.

Most people can descend from a few shared ancestors, and whatever lies above those is then
above everyone.  Such ways are found once for each shared ancestor instead of once a person:
doubling stops at shared ancestors, and the rows beyond them are only written out at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import hot_keys, join_small, salted_join
from linework.session import cut_lineage

# From this many links on, shared ancestors are looked for.
SHARED_MIN_LINKS = 500_000


def transitive_closure(edges: DataFrame, src: str = "child", dst: str = "parent",
                       max_depth: int | None = None, min_links: int = SHARED_MIN_LINKS) -> DataFrame:
    """All pairs (descendant, ancestor) joined by a path, with its shortest depth.

    ``edges`` is taken as a set.  A node on a cycle is its own ancestor at the
    length of the shortest cycle through it.  ``max_depth`` keeps the pairs up to
    that many links apart; by default all are found.
    """
    links = edges.select(F.col(src).alias("descendant"), F.col(dst).alias("ancestor")).distinct()
    links = cut_lineage(links.withColumn("depth", F.lit(1)))
    if max_depth is not None and max_depth < 1:
        return links.where("false")
    often = [node for node in hot_keys(links, "ancestor", min_rows=min_links) if node is not None]
    above = links.where(F.col("descendant").isin(often)) if often else links.where("false")
    shared = [r[0] for r in above.select("descendant").distinct().collect()]
    if not shared:
        return _doubled(links, max_depth)
    near = _doubled(links.where(F.col("descendant").isNull() | ~F.col("descendant").isin(shared)), max_depth)
    return _beyond_shared(near, above, shared, max_depth)


def _doubled(known: DataFrame, max_depth: int | None) -> DataFrame:
    reach = 1
    while max_depth is None or reach < max_depth:
        # A shortest path longer than ``reach`` passes a node exactly that far from its start.
        farthest = known.where(F.col("depth") == reach).select("descendant", F.col("ancestor").alias("_via"))
        rest = known.select(F.col("descendant").alias("_via"), "ancestor", F.col("depth").alias("_more"))
        if max_depth is not None:
            rest = rest.where(F.col("_more") <= max_depth - reach)
        # Nodes that very many paths end at (shared ancestors) are spread over several tasks.
        longer = salted_join(farthest, rest, "_via", hot_keys(farthest, "_via")).groupBy("descendant", "ancestor").agg(
            (F.min("_more") + reach).alias("depth"))
        new = cut_lineage(longer.join(known.select("descendant", "ancestor"), ["descendant", "ancestor"], "left_anti"))
        if new.isEmpty():
            break
        known, reach = known.unionByName(new), 2 * reach
    return known


def _above_shared(near: DataFrame, above: DataFrame, shared: list) -> DataFrame:
    """All ancestors of the ``shared`` nodes, whose own links are ``above``."""
    parents = above.select("descendant", F.col("ancestor").alias("_via"))
    further = join_small(near.withColumnRenamed("descendant", "_via"), parents, "_via").select("descendant", "ancestor", F.col("depth") + 1)

    def shortest(ways: DataFrame) -> DataFrame:
        return cut_lineage(ways.groupBy("descendant", "ancestor").agg(F.min("depth").alias("depth")))

    found, before = shortest(above.union(further)), None
    # Ways from one shared node over others double in every round.
    while (size := found.agg(F.count("*"), F.sum("depth")).first()) != before:
        first = found.where(F.col("ancestor").isin(shared)).select("descendant", F.col("ancestor").alias("_via"), F.col("depth").alias("_d"))
        then = found.select(F.col("descendant").alias("_via"), "ancestor", "depth")
        longer = first.join(then, "_via").select("descendant", "ancestor", F.col("_d") + F.col("depth"))
        found, before = shortest(found.union(longer)), size
    return found


def _beyond_shared(near: DataFrame, above: DataFrame, shared: list, max_depth: int | None) -> DataFrame:
    """Complete ``near``, all pairs on ways that end at the first ``shared`` node, with the ways beyond."""
    top = _above_shared(near, above, shared)
    # People as far below the same shared nodes have the same ancestors beyond them.
    ways = near.where(F.col("ancestor").isin(shared)).groupBy("descendant").agg(
        F.sort_array(F.collect_list(F.struct("ancestor", "depth"))).alias("_ways"))
    ways = cut_lineage(ways.withColumn("_group", F.to_json("_ways")))
    groups = ways.select("_group", "_ways").distinct().select("_group", F.inline("_ways").alias("_via", "_d"))
    beyond = groups.join(F.broadcast(top.withColumnRenamed("descendant", "_via")), "_via").groupBy("_group", "ancestor").agg(
        F.min(F.col("_d") + F.col("depth")).alias("_beyond"))
    if max_depth is not None:
        beyond, top = beyond.where(F.col("_beyond") <= max_depth), top.where(F.col("depth") <= max_depth)
    beyond, ways = cut_lineage(beyond), ways.select("descendant", "_group")
    near = cut_lineage(join_small(near.join(ways, "descendant", "left"), beyond, ["_group", "ancestor"], "left"))
    twice = near.where("_beyond is not null").groupBy("descendant").agg(F.collect_list("ancestor").alias("_twice"))
    rest = join_small(ways.join(twice, "descendant", "left"), beyond, "_group").where(
        F.col("_twice").isNull() | ~F.array_contains("_twice", F.col("ancestor")))
    return near.select("descendant", "ancestor", F.least("depth", "_beyond").alias("depth")).union(
        rest.select("descendant", "ancestor", F.col("_beyond").alias("depth"))).union(top.select("descendant", "ancestor", "depth"))
