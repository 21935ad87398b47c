"""Groups of similar vectors, without labels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.vectors import euclidean
from linework.session import cut_lineage


def group_vectors(points: DataFrame, k: int, dim: int, starts: int = 4, max_rounds: int = 200) -> DataFrame:
    """Put each row of ``points`` (id, features) into one of at most ``k`` clusters: id, cluster, distance.

    k-means runs from several starts until nothing moves, and the start with the smallest sum
    of squared distances counts.  Equal vectors are one weighted row, so they stay together.
    ``distance`` is that to the mean of the cluster's rows.
    """
    key = F.array(*[F.col("features")[i] + F.lit(0.0) for i in range(dim)])  # -0.0 becomes 0.0
    points = cut_lineage(points.select("id", key.alias("features")))
    distinct = points.groupBy("features").agg(F.count("*").cast("double").alias("weight"))
    distinct = cut_lineage(distinct.withColumn("vector", array_to_vector("features")))
    if distinct.isEmpty():
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    settings = {"k": k, "featuresCol": "vector", "weightCol": "weight", "predictionCol": "cluster", "maxIter": max_rounds, "tol": 0.0}
    cached = distinct.persist()
    try:
        models = [KMeans(seed=seed, **settings).fit(cached) for seed in range(1, starts + 1)]
    finally:
        cached.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = cut_lineage(best.transform(distinct).select("features", "weight", "cluster"))
    mean = F.array(*[F.sum(F.col("features")[i] * F.col("weight")) / F.sum("weight") for i in range(dim)])
    centres = placed.groupBy("cluster").agg(mean.alias("centre"))
    placed = placed.join(F.broadcast(centres), "cluster").select(
        "features", "cluster", euclidean(F.col("features"), F.col("centre"), dim).alias("distance"))
    return points.join(placed, "features").select("id", "cluster", "distance")
