"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered in ``rank`` from 1.

    ``order`` should be total (end with a unique column) for a deterministic
    result.  Filtering on a literal ``k`` lets Spark cut each group to ``k``
    rows inside every task before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
