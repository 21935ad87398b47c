"""Loading the raw landing tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLES = (
    "corpus_lines",
    "loan_lines",
    "kinship_lines",
    "basket_lines",
    "link_lines",
    "rank_lines",
    "adjacency_lines",
    "road_lines",
    "vector_lines",
    "signal_lines",
)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
