"""Jobs from a folder of plain text files to a folder of plain text.

Each line is one record; a carriage return, a line feed or both end it.  The results are
written to the output folder and returned as they were written, one row per ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import itemsets, text
from linework.operators.relational import difference, two_hop
from linework.session import cut_lineage
from linework.sources import parse, readers
from linework.sources.text import delimited, read_lines, tuple_line, write_lines


def _written(result: DataFrame, line: Column, output_dir: str) -> DataFrame:
    write_lines(result, line, output_dir)
    return read_lines(result.sparkSession, output_dir)


def word_count_clean(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``word<TAB>n`` for the words of all files."""
    return _written(text.word_count(read_lines(spark, input_dir), mode="clean"), delimited(["word", "n"], "\t"), output_dir)


def word_count_space(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``(word,n)`` for the tokens of all files, cut at single spaces."""
    return _written(text.word_count(read_lines(spark, input_dir), mode="space"), tuple_line(F.col("word"), F.col("n")), output_dir)


def loan_difference(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Lines of the file (or folder) ``R`` that ``S`` does not have."""
    borrowed, returned = (read_lines(spark, f"{input_dir.rstrip('/')}/{side}") for side in parse.LOAN_SIDES)
    return _written(difference(borrowed, returned), F.col("line"), output_dir)


def grandparent_pairs(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``grandchild<TAB>grandparent`` for every path of two ``child parent`` lines."""
    pairs = cut_lineage(readers.read_pairs(spark, input_dir).distinct())
    return _written(two_hop(pairs, "src", "dst"), delimited(["grandchild", "grandparent"], "\t"), output_dir)


def _fields(spark: SparkSession, input_dir: str) -> DataFrame:
    return cut_lineage(read_lines(spark, input_dir).select(F.monotonically_increasing_id().alias("txn_id"), parse.basket_items(F.col("line")).alias("fields")))


def frequent_itemsets(spark: SparkSession, input_dir: str, output_dir: str, n: int = 2, min_support: float = 0.01) -> DataFrame:
    """Comma-joined sets of ``n`` different items in at least ``min_support`` of the lines."""
    baskets = _fields(spark, input_dir).select("txn_id", F.array_sort(F.array_distinct("fields")).alias("items"))
    return _written(itemsets.itemset_support(baskets, n, min_support=min_support), F.array_join("itemset", ","), output_dir)


def frequent_itemsets_raw(spark: SparkSession, input_dir: str, output_dir: str, n: int = 3, min_support: float = 0.002,
                          total: int | None = None) -> DataFrame:
    """Comma-joined sets of ``n`` fields, repeated fields counted again, by their share of ``total``."""
    fields = _fields(spark, input_dir)
    found = itemsets.raw_itemsets(fields, n, min_support, fields.count() if total is None else total)
    return _written(found, F.array_join("itemset", ","), output_dir)
