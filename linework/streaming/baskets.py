"""Per-day item counts over the till landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.time import utc_date
from linework.sources.parse import basket_items
from linework.streaming.state import keep_state_on_disk
from linework.streaming.store import ChangeLog


def start_daily_item_counts(stream: DataFrame, checkpoint: str, log_path: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Baskets per UTC sale day and item, each transaction counted once.

    Late sales update their day, however late: no watermark is set.
    """
    keep_state_on_disk(stream.sparkSession)
    baskets = stream.dropDuplicates(["txn_id"])
    items = baskets.select(
        utc_date(F.col("sold_at")).alias("day"),
        F.explode(F.array_distinct(basket_items(F.col("line")))).alias("item"),
    )
    counts = items.groupBy("day", "item").agg(F.count("*").alias("n_baskets"))
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ChangeLog(log_path, ["day", "item"]).writer())
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_item_counts(spark: SparkSession, log_path: str) -> DataFrame:
    return ChangeLog(log_path, ["day", "item"]).current(spark, ["n_baskets"]).select("day", "item", "n_baskets")
