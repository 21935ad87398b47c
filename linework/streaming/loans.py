"""Outstanding loan lines kept up to date as daily borrow and return entries arrive.

Two stored sets are versioned per batch: every return line seen so far, and
the borrow lines seen so far that are not among them.  A return that arrives
before its borrow stays in the return set and cancels the borrow later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.time import utc_date
from linework.streaming.store import IncrementalSet, VersionedTable

LINES_SCHEMA = "line string"


def loan_store(spark: SparkSession, store_path: str) -> tuple[VersionedTable, IncrementalSet]:
    """The stored outstanding lines and return lines."""
    return (VersionedTable(spark, f"{store_path}/outstanding", LINES_SCHEMA),
            IncrementalSet(spark, f"{store_path}/returned", LINES_SCHEMA))


def merge_loan_batch(spark: SparkSession, batch: DataFrame, version: str, store_path: str,
                     store: tuple[VersionedTable, IncrementalSet] | None = None) -> bool:
    """Merge one batch of loan rows; returns False when the batch was merged before.

    Return lines are kept as one increment per batch; the outstanding lines
    as a full version per batch, written after the batch's return increment.
    """
    outstanding, returned = store or loan_store(spark, store_path)
    if outstanding.has(version):
        return False
    lines = batch.where(F.col("line").isNotNull())
    borrowed = lines.where(F.col("file_name") == "R").select("line")
    returns = lines.where(F.col("file_name") == "S").select("line").distinct()
    if not returned.has(version):
        returned.add(version, returns)
    all_returns = returned.current()
    kept = outstanding.latest().unionByName(borrowed).distinct().join(all_returns, "line", "left_anti")
    outstanding.write(version, kept)
    return True


def stored_outstanding(spark: SparkSession, store_path: str) -> DataFrame:
    return VersionedTable(spark, f"{store_path}/outstanding", LINES_SCHEMA).latest()


# Version name of the batch of entries with no logging time.
UNDATED = "undated"


def outstanding_loans_merge(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the loan logs one UTC day of ``logged_at`` at a time, undated entries last.

    Returns the stored outstanding lines after the last batch: line.
    """
    from linework.plans.common import output_folder
    from linework.sources.tables import load_table
    from linework.streaming.words import utc_days

    store_path = output_folder(spark, "outstanding_loans", store_path)
    rows = load_table(spark, tables_dir, "loan_lines").where(F.col("file_name").isin("R", "S"))
    rows = rows.select("file_name", "line", "logged_at")
    store = loan_store(spark, store_path)
    for day in utc_days(rows.where(F.col("logged_at").isNotNull()), "logged_at"):
        merge_loan_batch(spark, rows.where(utc_date(F.col("logged_at")) == F.lit(day)), day.isoformat(), store_path, store)
    merge_loan_batch(spark, rows.where(F.col("logged_at").isNull()), UNDATED, store_path, store)
    return stored_outstanding(spark, store_path)
