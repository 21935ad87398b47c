"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    around = both.join(least, "high").where("low > high")
    return around.select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` of every linked vertex; the component is its smallest vertex.

    ``links`` has two columns of comparable vertex ids; direction, repeats and
    loops do not matter, and rows with a null are ignored.  Each round is written to
    the shared folder, so a lost executor never reaches further back than one round.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    state, step = None, 0
    while True:
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            break
        state, step = tuple(row), step + 1
        edges = _small_star(_large_star(edges))
    roots = edges.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(roots)
