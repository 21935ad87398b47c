"""PageRank over a ranked graph of ``(page, rank, links)`` rows.

Each round explodes every page's link list into ``(target, rank / out_degree)``
shares, sums them per target with partial aggregation, and joins the sums
back onto the graph.  Link lists are dealt by page once and stay in place, so only
ranks and per-target sums cross the shuffle.  Each round reports one scalar, the
largest change, to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linework.session import cut_lineage

DAMPING = 0.85
TELEPORT = 0.15  # 1 - DAMPING, as the update rule states it


def out_edges(graph: DataFrame, page: str = "page", links: str = "links") -> DataFrame:
    """One row per link occurrence: src, dst and the source's out_degree."""
    return graph.select(
        F.col(page).alias("src"),
        F.explode(links).alias("dst"),
        F.size(links).cast("int").alias("out_degree"),
    )


def rank_join(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Full outer join of link lists and initial ranks: page, rank, links.

    A page without a rank line gets a NULL rank; one without a link line an
    empty list.  Pages only named as link targets get no row.
    """
    joined = links.select("page", "links").join(ranks.select("page", "rank"), "page", "full")
    return joined.select(
        "page",
        F.col("rank").cast("double").alias("rank"),
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
    )


def ranked_vertices(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every page with a link or rank line, plus every link target.

    Returns page, links (empty when none), rank (NULL when no rank line),
    has_link_line and has_rank_line.  Targets are first reduced to distinct
    names inside each task, so a hub linked from everywhere costs one row per
    task before the shuffle.
    """
    heads = links.select("page", "links", F.lit(True).alias("has_link_line")).join(
        ranks.select("page", "rank", F.lit(True).alias("has_rank_line")), "page", "full"
    )
    targets = links.select(F.explode("links").alias("page")).distinct()
    every = heads.join(targets, "page", "full")
    return every.select(
        "page",
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
        F.col("rank").cast("double").alias("rank"),
        F.coalesce("has_link_line", F.lit(False)).alias("has_link_line"),
        F.coalesce("has_rank_line", F.lit(False)).alias("has_rank_line"),
    )


def initial_graph(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Starting ranked graph: page, links, rank (0 for a vertex with no rank line).

    A page that heads a link line but has no rank line fails the job.  The
    graph is hash-partitioned by page, the layout every round keeps.
    """
    every = ranked_vertices(links, ranks)
    missing = F.col("has_link_line") & F.col("rank").isNull()
    rank = F.when(
        missing, F.raise_error(F.concat(F.lit("page has links but no initial rank: "), F.col("page")))
    ).otherwise(F.coalesce("rank", F.lit(0.0)))
    return every.select("page", "links", rank.alias("rank")).repartition("page")


def shares(graph: DataFrame) -> DataFrame:
    """What each link hands on: page (its target), share."""
    return graph.where(F.size("links") > 0).select(
        F.explode("links").alias("page"), (F.col("rank") / F.size("links")).alias("share"))


def step(graph: DataFrame, n_vertices: int, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """One round: page, links, rank (new) and delta (absolute change)."""
    sums = shares(graph).groupBy("page").agg(F.sum("share").alias("_in"))
    new_rank = F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(teleport) / F.lit(float(n_vertices))
    return graph.join(sums, "page", "left").select(
        "page", "links", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("delta")
    )


@dataclass
class RankState:
    graph: DataFrame
    rounds: int
    converged: bool


def iterate(graph: DataFrame, n_vertices: int, start_round: int = 0, max_rounds: int = 20,
            tol: float = 1e-6, damping: float = DAMPING,
            save_round: Callable[[int, DataFrame], DataFrame] | None = None, teleport: float = TELEPORT) -> RankState:
    """Run rounds ``start_round + 1 ..`` until every vertex moves by less than ``tol``.

    The link lists are dealt by page once and stay where they are; only ranks and per-page
    sums move between tasks.

    ``save_round(round_number, graph)`` must store a round's graph (page, links, rank, delta)
    durably and return a scan of it with page, links and rank, from which the next round
    starts.  The largest change is observed while it writes, so a round is one job.
    Without it, rounds are checkpointed.
    """
    rounds, converged = start_round, False
    links = placed_links(graph)
    try:
        while rounds < max_rounds and not converged:
            rounds += 1
            moved = next_ranks(links, graph, n_vertices, damping, teleport)
            if save_round is None:
                graph = cut_lineage(moved)
                largest = graph.agg(F.max("delta")).first()[0]
            else:
                seen = Observation(f"pagerank-{uuid.uuid4().hex}")
                graph = save_round(rounds, moved.observe(seen, F.max("delta").alias("largest")))
                largest = seen.get["largest"]
            converged = largest is None or largest < tol
        return RankState(graph, rounds, converged)
    finally:
        links.unpersist()


def next_ranks(links: DataFrame, graph: DataFrame, n_vertices: int, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """One round as :func:`step` does it, with link lists taken from ``links``, which is not shuffled."""
    ranks = shares(graph).unionByName(graph.select("page", F.col("rank").alias("_old")), allowMissingColumns=True)
    ranks = ranks.groupBy("page").agg(F.max("_old").alias("_old"), F.sum("share").alias("_in"))
    new_rank = F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(teleport) / F.lit(float(n_vertices))
    return links.join(ranks.hint("shuffle_hash"), "page").select(
        "page", "links", new_rank.alias("rank"), F.abs(new_rank - F.col("_old")).alias("delta"))


def placed_links(graph: DataFrame) -> DataFrame:
    """The link lists, kept by page in as many partitions as a shuffle has.

    The fixed number keeps adaptive execution from dealing them anew for each join.
    """
    parts = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return graph.select("page", "links").repartition(parts, "page").persist()


def ranked_graph_line(page: str = "page", rank: str = "rank", links: str = "links"):
    """``page rank target ...`` with single spaces; a NULL rank is written ``null``.

    Ranks use Spark's double-to-text cast, which reads back as the same double,
    written without an exponent down to 1e-20.
    """
    short = F.col(rank).cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,20)").cast("string"), "(\\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, "\\.$", ".0")
    same = plain.try_cast("double") == F.col(rank)
    rank_text = F.coalesce(F.when(short.contains("E") & same, plain), short, F.lit("null"))
    return F.concat_ws(" ", F.col(page), rank_text, F.col(links))


def parse_ranked_graph(lines: DataFrame, col: str = "line") -> DataFrame:
    """Read ``page rank target ...`` lines back into page, rank, links."""
    parts = F.split(F.col(col), " ")
    rank_text = F.get(parts, 1)
    return lines.select(
        F.get(parts, 0).alias("page"),
        F.when(rank_text == "null", F.lit(None)).otherwise(rank_text.cast("double")).cast("double").alias("rank"),
        F.slice(parts, 3, 1 << 30).alias("links"),
    )


def pagerank(links: DataFrame, ranks: DataFrame | None = None, n_pages: int | None = None,
             damping: float = DAMPING, tol: float = 1e-6, max_iter: int = 20) -> RankState:
    """PageRank from link lists (page, links) and optional initial ranks (page, rank).

    Without ``ranks`` every page with a link line starts at 1.0; ``n_pages``
    defaults to the number of vertices.
    """
    if ranks is None:
        ranks = links.select("page", F.lit(1.0).alias("rank"))
    graph = cut_lineage(initial_graph(links, ranks))
    n = n_pages if n_pages is not None else graph.count()
    teleport = TELEPORT if damping == DAMPING else 1.0 - damping
    return iterate(graph, n, 0, max_iter, tol, damping, teleport=teleport)
