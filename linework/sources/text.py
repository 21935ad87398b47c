"""Plain-text files: reading lines and writing result tables as lines.

Writers build each output line with Spark expressions and write a folder of
part files, one per partition, so output never passes through one task.
NULL fields are rejected or spelled out rather than skipped, because skipping
them would shift the remaining fields of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (a file or a folder).

    With ``with_source`` the base name of each line's file is added as
    ``source``, so one folder can hold several tables.
    """
    df = spark.read.text(path)
    if with_source:
        return df.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("source"))
    return df.select(F.col("value").alias("line"))


def _require(value: Column, what: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(f"NULL {what} cannot be written"))).otherwise(value)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write the expression ``line`` of every row of ``df`` as a text file folder."""
    df.select(_require(line, "line").alias("value")).write.mode("errorifexists").text(path)


def delimited(cols: list[Column | str], sep: str) -> Column:
    """``c1<sep>c2...`` where a NULL field fails instead of being skipped."""
    fields = [_require(F.col(c) if isinstance(c, str) else c, "field").cast("string") for c in cols]
    return F.concat_ws(sep, *fields)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", cols: list[str] | None = None) -> None:
    """Write rows as ``sep``-separated lines of the given (or all) columns."""
    write_lines(df, delimited(cols or df.columns, sep), path)


def tuple_line(key: Column, value: Column) -> Column:
    """``(key,value)`` text, the layout of a written key-value pair."""
    return F.format_string("(%s,%s)", _require(key, "key").cast("string"), _require(value, "value").cast("string"))


def write_tuples(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write two columns as ``(key,value)`` lines."""
    write_lines(df, tuple_line(F.col(key), F.col(value)), path)
