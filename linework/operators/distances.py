"""Shortest distances from several sources at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import cut_lineage


def nearest_sources(edges: DataFrame, vertices: DataFrame, sources: DataFrame) -> DataFrame:
    """The nearest source of every vertex: id, source, hops.

    ``edges`` (src, dst) has every edge both ways; ``vertices`` and ``sources`` have ``id``.
    Of several equally near sources the smallest counts; a vertex that none reaches has
    NULLs.  Each round sends only the vertices found in the round before.  Their neighbours
    are new unless they were found in this round or the last one, so a round never reads what
    was found earlier.
    """
    edges = edges.where("src != dst").select("src", "dst").distinct().repartition("src").persist()
    try:
        newest = cut_lineage(sources.join(vertices.select("id"), "id", "left_semi").select("id").distinct().select("id", F.col("id").alias("source"), F.lit(0).alias("hops")))
        found, before, hops = newest, newest, 0
        while not newest.isEmpty():
            hops += 1
            reached = edges.join(newest.select(F.col("id").alias("src"), "source"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("source").alias("source"))
            recent = newest.select("id").unionByName(before.select("id"))
            before, newest = newest, cut_lineage(reached.join(recent, "id", "left_anti").withColumn("hops", F.lit(hops)))
            found = found.unionByName(newest)
            if hops % 50 == 0:
                found = cut_lineage(found)
    finally:
        edges.unpersist()
    return vertices.select("id").join(found, "id", "left").select("id", "source", "hops")
