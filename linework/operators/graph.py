"""Undirected graphs: edge sets, degrees and connected components.

Connected components use the large-star / small-star contraction of Kiveris
et al. ("Connected Components in MapReduce and Beyond", SoCC 2014).  Each
pair of steps is two joins of the edge set with a per-vertex minimum, and the
number of rounds grows with the logarithm of the graph size rather than its
diameter, which matters for graphs of long paths.  Every round's edge set is
written out, which cuts the lineage and lets a stopped job resume.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import hot_keys, salted_join


def symmetric_edges(adjacency: DataFrame, vertex: str = "vertex", neighbours: str = "neighbours",
                    loops_for_heads: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` in both directions, plus ``(v, v)`` for every line head."""
    pairs = adjacency.select(F.col(vertex).alias("src"), F.explode(neighbours).alias("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    if loops_for_heads:
        both = both.unionByName(adjacency.select(F.col(vertex).alias("src"), F.col(vertex).alias("dst")))
    return both.distinct()


def adjacency_vertices(adjacency: DataFrame, vertex: str = "vertex", neighbours: str = "neighbours") -> DataFrame:
    """Every id heading a line or listed as a neighbour: id, heads_line."""
    both = adjacency.select(F.col(vertex).alias("id"), F.lit(True).alias("_head")).unionByName(
        adjacency.select(F.explode(neighbours).alias("id"), F.lit(False).alias("_head"))
    )
    return both.groupBy("id").agg(F.max("_head").alias("heads_line"))


def min_label_round(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """One round of smallest-label propagation from each vertex's own id: id, label."""
    nearest = edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("_m"))
    return vertices.select("id").join(nearest, "id", "left").select(
        "id", F.least(F.col("id"), F.coalesce(F.col("_m"), F.col("id"))).alias("label")
    )


def end_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Road ends per vertex of a multigraph: id, degree.  A loop adds 2."""
    ends = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias("degree"))


# --- connected components ----------------------------------------------------


def _oriented(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(hi, lo)`` with ``lo < hi``; loops dropped."""
    return edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def large_star(e: DataFrame, hot: list | None = None) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest of ``u`` and its neighbours.

    ``hot`` vertices (very high degree) are salted across tasks in the join.
    """
    both = _both_ways(e)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        salted_join(both.where(F.col("v") > F.col("u")), m, "u", hot or [])
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def small_star(e: DataFrame, hot: list | None = None) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = salted_join(e, m, "hi", hot or []).select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return (
        spokes.unionByName(centre)
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Exact set equality of two oriented edge sets, with one full outer join."""
    joined = a.select("hi", "lo", F.lit(1).alias("_a")).join(
        b.select("hi", "lo", F.lit(1).alias("_b")), ["hi", "lo"], "full"
    )
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(edges: DataFrame, vertices: DataFrame,
                         save_round: Callable[[int, DataFrame], DataFrame],
                         start: tuple[int, DataFrame] | None = None,
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest id of its component: id, component.

    ``save_round(r, edges)`` must store round ``r``'s edge set durably and
    return a scan of it; ``start`` resumes from a stored round.  Reaching
    ``max_rounds`` raises an error instead of returning partial labels.
    """
    if start is None:
        r, e = 0, save_round(0, _oriented(edges))
    else:
        r, e = start
    while True:
        if r >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        r += 1
        hot = hot_keys(_both_ways(e), "u")
        nxt = save_round(r, small_star(large_star(e, hot), hot))
        if _same_edges(e, nxt):
            e = nxt
            break
        e = nxt
    roots = e.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("_root"))
    return vertices.select("id").join(roots, "id", "left").select(
        "id", F.coalesce(F.col("_root"), F.col("id")).alias("component")
    )


def propagate_min(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round of label propagation: each vertex takes the least of its label and its neighbours'.

    ``edges`` (src, dst) should be symmetric; ``labels`` is (id, component).
    """
    sent = edges.join(labels.withColumnRenamed("id", "src"), "src").groupBy(
        F.col("dst").alias("id")).agg(F.min("component").alias("_in"))
    return labels.join(sent, "id", "left").select(
        "id", F.least(F.col("component"), F.coalesce(F.col("_in"), F.col("component"))).alias("component"))


def compare_snapshots(old: DataFrame, new: DataFrame, key: str, value: str, tol: float | None = None) -> DataFrame:
    """n_rows (keys in either) and n_unchanged (equal, or moved by less than ``tol``).

    A key present in only one snapshot counts as changed.
    """
    joined = old.select(key, F.col(value).alias("_old")).join(new.select(key, F.col(value).alias("_new")), key, "full")
    same = (F.col("_old") == F.col("_new")) if tol is None else (F.abs(F.col("_new") - F.col("_old")) < F.lit(tol))
    return joined.agg(F.count("*").alias("n_rows"), F.count_if(F.coalesce(same, F.lit(False))).alias("n_unchanged"))


def euler_circuit(edges: DataFrame, components: DataFrame) -> DataFrame:
    """n_odd, all_even, connected and has_circuit of a multigraph and its component labels."""
    parity = end_degrees(edges).agg(F.count_if(F.col("degree") % 2 != 0).alias("n_odd"))
    comps = components.agg(F.count_distinct("component").alias("n_components"))
    stacked = parity.select("n_odd", F.lit(None).cast("bigint").alias("n_components")).unionByName(
        comps.select(F.lit(None).cast("bigint").alias("n_odd"), "n_components"))
    row = stacked.agg(F.coalesce(F.max("n_odd"), F.lit(0)).alias("n_odd"),
                      F.coalesce(F.max("n_components"), F.lit(0)).alias("n_components"))
    return row.select(
        "n_odd",
        (F.col("n_odd") == 0).alias("all_even"),
        (F.col("n_components") <= 1).alias("connected"),
        ((F.col("n_odd") == 0) & (F.col("n_components") <= 1)).alias("has_circuit"),
    )
