"""Degree parity of the road multigraph, maintained as road lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.sources.parse import parse_road_edges
from linework.streaming.store import ChangeLog


def start_degree_parity(stream: DataFrame, checkpoint: str, log_path: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running road-end count per college; malformed lines are set aside.

    The stateful aggregate keeps one count per college; the parity verdict is
    read from the current counts.
    """
    roads = parse_road_edges(stream).valid
    ends = roads.select(F.explode(F.array("src", "dst")).alias("id"))
    degrees = ends.groupBy("id").agg(F.count("*").alias("degree"))
    return (
        degrees.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(ChangeLog(log_path, ["id"]).writer())
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def degree_parity_verdict(spark: SparkSession, log_path: str) -> DataFrame:
    """n_odd and verdict (Yes when no college has odd degree) from the current counts."""
    degrees = ChangeLog(log_path, ["id"]).current(spark, ["degree"], "id bigint, degree bigint")
    return degrees.agg(F.count_if(F.col("degree") % 2 != 0).alias("n_odd")).select(
        "n_odd", F.when(F.col("n_odd") == 0, "Yes").otherwise("No").alias("verdict")
    )
