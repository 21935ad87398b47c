"""Typed readers for the plain-text line formats.

Each reader scans text files with ``spark.read.text`` and applies the same
parser the landing tables use, so a folder of text files and a landing table
give the same typed rows.  Lines get a ``line_id`` from their file and
position-independent row id, which parsers use only to report rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources import parse
from linework.sources.text import read_lines


def _lines(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    df = read_lines(spark, path, with_source)
    return df.withColumn("line_id", F.monotonically_increasing_id())


def read_pairs(spark: SparkSession, path: str, header: str | None = "child",
               id_type: str = "string") -> DataFrame:
    """Two-column relation (``a b`` per line, blanks between): src, dst.

    Lines whose first field equals ``header`` are skipped wherever they occur; with
    ``header=None`` no line is a header.  Lines without exactly two fields of
    ``id_type`` are set aside.
    """
    fields = F.split(F.regexp_replace("line", "^[ \\t]+|[ \\t]+\\z", ""), "[ \\t]+")
    pairs = read_lines(spark, path).select(fields.alias("f")).where(F.size("f") == 2)
    if header is not None:
        pairs = pairs.where(F.col("f")[0] != header)
    src, dst = (F.col("f")[k].try_cast(id_type) for k in (0, 1))
    return pairs.select(src.alias("src"), dst.alias("dst")).where("src is not null and dst is not null")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated adjacency lists of 64-bit ids: vertex, neighbours."""
    return parse.parse_vertex_adjacency(_lines(spark, path)).valid.select("vertex", "neighbours")


def read_page_links(spark: SparkSession, path: str) -> DataFrame:
    """``page target ...`` lines: page, links, out_degree."""
    return parse.parse_page_links(_lines(spark, path))


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Initial ``page rank`` lines: page, rank."""
    return parse.parse_initial_ranks(_lines(spark, path))


def read_ranked_graph(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``page rank target ...`` lines (a PageRank round): page, rank, links."""
    from linework.operators.pagerank import parse_ranked_graph

    return parse_ranked_graph(read_lines(spark, path))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """One comma-separated transaction per line: txn_id, items (distinct, sorted)."""
    lines = _lines(spark, path).select(F.col("line_id").alias("txn_id"), "line",
                                       F.lit(None).cast("string").alias("store_code"),
                                       F.lit(None).cast("timestamp").alias("sold_at"))
    return parse.parse_baskets(lines).select("txn_id", "items")


def read_vectors(spark: SparkSession, path: str, role: str, dim: int) -> DataFrame:
    """Vectors ``id class x1..xD`` (role ``train``) or ``id x1..xD`` (``query``): id, label, features."""
    lines = _lines(spark, path).withColumn("file_name", F.lit(role))
    return parse.parse_labelled_vectors(lines, dim).valid.select("id", "label", "features")


def read_points(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Signed points ``label x1..xD``: label, features."""
    return parse.parse_signed_points(_lines(spark, path), dim).valid.select("label", "features")
