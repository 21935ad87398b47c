"""Join helpers that pick a broadcast only for a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a build side may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    The row count of ``small`` is measured first (one aggregate); above
    ``limit`` the join is left to a shuffle, so the plan stays valid however
    large ``small`` turns out to be.
    """
    if small.count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


# Below this many rows a single task handles any key comfortably, so hot-key
# detection (one extra aggregation) is skipped.
SKEW_MIN_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, share: float = 0.001, min_rows: int | None = None) -> list:
    """Keys holding more than ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can pass, so the list is bounded whatever the
    data; it is found with one partially aggregated count per key.  Inputs
    under ``min_rows`` rows (default ``SKEW_MIN_ROWS``) have no hot keys.
    """
    total = df.count()
    if total < (SKEW_MIN_ROWS if min_rows is None else min_rows):
        return []
    threshold = max(int(total * share), 1)
    counts = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > threshold)
    return [r[0] for r in counts.select(key).collect()]


def salted_join(big: DataFrame, other: DataFrame, on: str, hot: list, salts: int = 32,
                how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` that spreads the rows of each hot key over ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of the whole row;
    rows of ``other`` with a hot key are repeated once per salt.  Other keys
    join normally.  ``how`` may be ``inner`` or ``left_semi``/``left_anti``
    with ``big`` on the left.
    """
    if not hot:
        return big.join(other, on, how)
    is_hot = F.col(on).isin(*hot)
    cold = big.where(~is_hot).join(other.where(~is_hot), on, how)
    salted = big.where(is_hot).withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    copies = other.where(is_hot).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    warm = salted.join(copies, [on, "_salt"], how).drop("_salt")
    return cold.unionByName(warm)
