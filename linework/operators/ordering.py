"""Numbering the rows of a large table in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.session import cut_lineage

# ``monotonically_increasing_id`` keeps the partition above this many bits.
_ROW_BITS = 33


def numbered(df: DataFrame, *order: str, name: str = "n") -> DataFrame:
    """Add ``name``: the place of each row in ``order``, from 0.

    Rows are dealt to tasks by ranges and sorted there, so no task sees them all and a
    frequent value can be spread over several.  Only one count per task is brought together.
    """
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(dealt.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    base = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    row = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(F.broadcast(base), "_part").select(*df.columns, (F.col("_base") + row).alias(name))
