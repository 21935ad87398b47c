"""Splitting an undirected multigraph into as few trails as possible.

A trail uses each of its roads once.  The steps:

1. Vertices of odd degree are joined in pairs by extra roads, so that every degree is even.
2. The road ends at each vertex are paired: who arrives by one leaves by the other.  This
   alone splits all roads into closed trails.
3. Closed trails that meet at a vertex are merged there by exchanging partners, until no two
   trails meet.
4. The trails are cut at the extra roads, and steps are numbered by pointer doubling.

A road ``r`` has the ends ``2r`` and ``2r + 1``; the same numbers stand for its two directions
of travel, by the end that is left first.  Extra roads have negative numbers.  All steps are
joins and aggregates of roads; nothing gathers a vertex or a component in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import join_small
from linework.operators.ordering import numbered
from linework.session import cut_lineage


def _road(end: str):
    return F.shiftright(end, 1)


def _other(end: str):
    return F.col(end).bitwiseXOR(F.lit(1).cast("long"))


def _ends(roads: DataFrame) -> DataFrame:
    """Both ends of each road: vertex, end."""
    first = F.col("road") * 2
    both = F.array(F.struct(F.col("src").alias("vertex"), first.alias("end")), F.struct(F.col("dst").alias("vertex"), (first + 1).alias("end")))
    return roads.select(F.inline(both))


def pair_ends(roads: DataFrame) -> DataFrame:
    """Pair all road ends vertex by vertex: vertex, a, b.

    Degrees are even once odd vertices are joined, so in the order of vertices every second
    end begins a pair, and no pair has two vertices.
    """
    odd = _ends(roads).groupBy("vertex").agg(F.count("*").alias("degree")).where("degree % 2 = 1").select("vertex")
    extra = numbered(odd, "vertex").groupBy(_road("n").alias("k")).agg(F.min("vertex").alias("src"), F.max("vertex").alias("dst"))
    extra = extra.select((-1 - F.col("k")).alias("road"), "src", "dst")
    every = numbered(_ends(roads.select("road", "src", "dst").unionByName(extra)), "vertex", "end")
    return cut_lineage(every.groupBy(_road("n").alias("k")).agg(F.min("vertex").alias("vertex"), F.min("end").alias("a"), F.max("end").alias("b")).drop("k"))


def _roots(joins: DataFrame) -> DataFrame:
    """Follow ``joins`` (trail, into) to the end: each trail and the one that takes it up at last."""
    while True:
        further = joins.select(F.col("trail").alias("into"), F.col("into").alias("then"))
        joins = cut_lineage(joins.select("trail", "into").join(further, "into", "left").select(
            "trail", F.coalesce("then", "into").alias("into"), F.col("then").isNotNull().alias("moved")))
        if joins.where("moved").isEmpty():
            return joins.drop("moved")


def merge_trails(pairs: DataFrame) -> DataFrame:
    """Exchange partners until trails that share a vertex are one: vertex, a, b, trail.

    In each round trails get ranks.  Every trail that does not rank first wherever it meets
    others joins a better one at one vertex.  Such joins never close a ring, so each exchange
    joins different closed trails into one.  At first the longest trails lead, as most others
    meet them; later ranks are random, so that at least half of the trails left go each round.
    """
    step = 0
    while True:
        touch = cut_lineage(pairs.groupBy("vertex", "trail").agg(F.min(F.struct("a", "b")).alias("pair")))
        if step == 0:
            touch = join_small(touch, touch.groupBy("trail").agg((-F.count("*")).alias("size")), "trail")
        rank = F.struct(F.col("size") if step == 0 else F.xxhash64("trail", F.lit(step)), "trail")
        first = touch.groupBy("vertex").agg(F.min(rank)["trail"].alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        meets = cut_lineage(touch.select("vertex", "trail", "pair").join(first, "vertex"))
        if meets.isEmpty():
            return pairs
        joins = cut_lineage(meets.where("first != trail").groupBy("trail").agg(F.min(F.struct("vertex", "pair", "first")).alias("at")).select(
            "at.vertex", "at.pair", "trail", F.col("at.first").alias("into")))
        hosts = meets.where("first = trail").join(joins.select("vertex").distinct(), "vertex", "left_semi")
        exchanged = _exchange(pairs, joins.drop("into").unionByName(hosts.drop("first")))
        pairs = cut_lineage(join_small(exchanged, _roots(joins), "trail", "left").select(
            "vertex", "a", "b", F.coalesce("into", "trail").alias("trail")))
        step += 1


def _exchange(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Give each member's second end to the next member at its vertex, the last one's to the first."""
    ring = cut_lineage(numbered(members.select("vertex", "trail", "pair.a", "pair.b"), "vertex", "a"))
    after = ring.select((F.col("n") - 1).alias("n"), F.col("vertex").alias("vertex_after"), F.col("a").alias("a_after"))
    linked = ring.join(after, "n", "left")
    inner = linked.where("vertex = vertex_after").select("vertex", F.col("a_after").alias("a"), "b", "trail")
    begins = ring.groupBy("vertex").agg(F.min("a").alias("a"))
    last = linked.where("vertex_after is null or vertex != vertex_after").select("vertex", "b", "trail").join(begins, "vertex")
    rest = pairs.join(ring.select("a"), "a", "left_anti").select("vertex", "a", "b", "trail")
    return rest.unionByName(inner).unionByName(last.select("vertex", "a", "b", "trail"))


def _successors(pairs: DataFrame) -> DataFrame:
    """What follows each direction of travel: arc, next (NULL at the end of a trail)."""
    roads = F.array(_road("a"), _road("b"))
    closed = pairs.groupBy("trail").agg(F.min(F.array_min(roads)).alias("least")).where("least >= 0").select((F.col("least") * 2).alias("cut"))
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    real = both.where("a >= 0")
    # A trail without extra roads is cut before its first road.
    cut = closed.withColumn("is_cut", F.lit(True))
    for side in ("a", "b"):
        real = real.join(cut.select(F.col("cut").alias(side), F.col("is_cut").alias(f"cut_{side}")), side, "left")
    ends = F.col("cut_a").isNotNull() | F.col("cut_b").isNotNull() | (F.col("b") < 0)
    return real.select(_other("a").alias("arc"), F.when(~ends, F.col("b")).alias("next"))


def number_steps(successors: DataFrame) -> DataFrame:
    """The last arc of each arc's trail and how many steps remain: arc, last, left.

    Each round doubles the reach of every pointer.
    """
    reached = F.when(F.col("next").isNull(), F.col("arc"))
    state = cut_lineage(successors.select("arc", "next", reached.alias("last"), F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("left")))
    while not (going := state.where("next is not null")).isEmpty():
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("last").alias("end"), F.col("left").alias("more"))
        moved = going.join(ahead, "next").select("arc", F.col("then").alias("next"), F.col("end").alias("last"), (F.col("left") + F.col("more")).alias("left"))
        state = cut_lineage(state.where("next is null").unionByName(moved))
    return state.drop("next")


def trails(roads: DataFrame, label: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Split ``roads`` (road, src, dst) into trails: road, trip, step, backwards.

    ``road`` holds different whole numbers from 0 to 2**61.  A component with ``n`` vertices of
    odd degree gives ``n / 2`` trails, or a closed one if it has none.  ``backwards`` tells that
    a road is travelled from ``dst`` to ``src``.  ``label(edges, vertices)`` finds connected
    components: id, component.
    """
    pairs = pair_ends(roads)
    edges = pairs.select(_road("a").alias("src"), _road("b").alias("dst"))
    found = label(edges, edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    named = found.select(F.col("id").alias("road"), F.col("component").alias("trail"))
    pairs = merge_trails(cut_lineage(pairs.withColumn("road", _road("a")).join(named, "road").drop("road")))
    steps = number_steps(_successors(pairs))
    # Each trail was numbered both ways; the way with the smaller last arc counts.
    back = steps.select(_other("arc").alias("arc"), F.col("last").alias("back_last"), F.col("left").alias("before"))
    one_way = steps.join(back, "arc").where(F.col("last") < F.col("back_last"))
    return one_way.select(
        _road("arc").alias("road"), _road("last").alias("trip"), (F.col("before") + 1).alias("step"), (F.col("arc") % 2 == 1).alias("backwards"))
