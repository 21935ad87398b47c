"""Line-quality report over all ten landing tables.

Each table's counts come from one aggregate over the table, using the same
parse rules as its jobs, so the report costs one scan and one small
aggregation per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources import parse
from linework.sources.tables import LINE_TABLES, load_table

FIRST_COLUMN = {
    "corpus_lines": "line_id",
    "loan_lines": "entry_id",
    "kinship_lines": "line_id",
    "basket_lines": "txn_id",
    "link_lines": "line_id",
    "rank_lines": "line_id",
    "adjacency_lines": "line_id",
    "road_lines": "line_id",
    "vector_lines": "line_id",
    "signal_lines": "line_id",
}


def _malformed_ids(name: str, table: DataFrame) -> DataFrame | None:
    """Ids of rows the table's parser rejects for their content (not for NULL)."""
    if name == "loan_lines":
        tagged = parse.parse_loan_records(table).tagged
        return tagged.where(F.col("reason").isNotNull() & (F.col("reason") != "null line")).select(
            F.col("entry_id").alias("_id"))
    parsers = {
        "kinship_lines": parse.parse_kinship_pairs,
        "link_lines": parse.parse_link_lines,
        "rank_lines": parse.parse_rank_lines,
        "adjacency_lines": parse.parse_vertex_adjacency,
        "road_lines": parse.parse_road_edges,
        "vector_lines": parse.parse_labelled_vectors,
        "signal_lines": parse.parse_signed_points,
    }
    if name not in parsers:
        return None
    tagged = parsers[name](table).tagged
    return tagged.where(F.col("reason").isNotNull() & (F.col("reason") != "null line")).select(
        F.col(FIRST_COLUMN[name]).alias("_id"))


def table_quality(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One row of counts for table ``name``."""
    table = load_table(spark, tables_dir, name)
    key = FIRST_COLUMN[name]
    has_line = "line" in table.columns
    flags = [
        F.lit(name).alias("table_name"),
        F.col(key).alias("_id"),
        (F.col("line").isNull() if has_line else F.lit(False)).alias("_null"),
    ]
    if name == "kinship_lines":
        fields = F.split(F.regexp_replace("line", "^[ \\t]+|[ \\t]+$", ""), "[ \\t]+")
        flags.append(F.coalesce(parse.is_kinship_header(fields), F.lit(False)).alias("_header"))
    else:
        flags.append(F.lit(False).alias("_header"))
    if name == "loan_lines":
        flags.append((~F.col("file_name").isin(*parse.LOAN_SIDES)).alias("_ignored"))
    else:
        flags.append(F.lit(False).alias("_ignored"))
    rows = table.select(*flags)
    counts = rows.groupBy("table_name").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("_id")).alias("n_repeated"),
        F.count_if("_null").alias("n_null"),
        F.count_if("_header").alias("n_header"),
        F.count_if("_ignored").alias("n_ignored"),
    )
    bad = _malformed_ids(name, table)
    if bad is None:
        return counts.withColumn("n_malformed", F.lit(0).cast("bigint"))
    n_bad = bad.agg(F.count_distinct("_id").alias("n_malformed")).withColumn("table_name", F.lit(name))
    return counts.join(n_bad, "table_name")


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: n_rows, n_repeated, n_null, n_header, n_ignored, n_malformed."""
    parts = [table_quality(spark, tables_dir, name) for name in LINE_TABLES]
    cols = ["table_name", "n_rows", "n_repeated", "n_null", "n_header", "n_ignored", "n_malformed"]
    return reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in parts])
