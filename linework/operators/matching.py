"""Pairing of opening and closing events, such as borrowing and returning a book."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_first_opened(events: DataFrame, keys: Sequence[str], opens: Column, order: Sequence[Column],
                       carry: Sequence[str]) -> DataFrame:
    """Let each closing event end the oldest one still open under the same keys.

    Returns one row per opening event: ``keys``, ``opened`` and ``closed``, both structs of the
    ``carry`` columns; ``closed`` is null while it is open.  A closing event that finds nothing
    open ends nothing, later ones included.  ``order`` must leave no ties.  Everything happens
    behind one shuffle by ``keys``; the events of one key are sorted together and may spill.
    """
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = events.withColumn("_opens", opens).withColumn("_event", F.struct(*carry))
    steps = steps.withColumn("_balance", F.sum(F.when(F.col("_opens"), 1).otherwise(-1)).over(so_far))
    steps = steps.withColumn("_n_opened", F.count_if("_opens").over(so_far))
    # Each new low of the balance below zero is a closing event that found nothing open.
    steps = steps.withColumn("_n_idle", F.greatest(-F.min("_balance").over(so_far), F.lit(0)))
    steps = steps.withColumn("_before", F.coalesce(F.lag("_n_idle").over(Window.partitionBy(*keys).orderBy(*order)), F.lit(0)))
    n_closed = F.col("_n_opened") - F.col("_balance") - F.col("_n_idle")
    used = steps.where(F.col("_opens") | (F.col("_n_idle") == F.col("_before")))
    # The n-th closing event that counts belongs to the n-th opening one.
    numbered = used.withColumn("_nth", F.when(F.col("_opens"), F.col("_n_opened")).otherwise(n_closed))
    return numbered.groupBy(*keys, "_nth").agg(
        F.max(F.when(F.col("_opens"), F.col("_event"))).alias("opened"),
        F.max(F.when(~F.col("_opens"), F.col("_event"))).alias("closed"),
    ).drop("_nth")
