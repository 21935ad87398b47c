"""Library loan logs: borrow lines (file ``R``) never matched by a return (``S``).

Lines compare whole and untrimmed; only files named exactly ``R`` and ``S``
take part, and NULL lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import text_before_tab
from linework.operators.matching import match_first_opened
from linework.operators.relational import difference
from linework.plans.common import output_folder, quarantine, store
from linework.sources import parse
from linework.sources.tables import load_table
from linework.sources.text import write_lines


def parse_loan_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed loan entries: entry_id, side, name, book_id, logged_at; the other lines go to ``<output_dir>/rejects``."""
    return quarantine(spark, parse.parse_loan_records(load_table(spark, tables_dir, "loan_lines")), "parse_loan_records", output_dir)


def side_lines(loan_lines: DataFrame, side: str) -> DataFrame:
    return loan_lines.where((F.col("file_name") == side) & F.col("line").isNotNull()).select("line")


def outstanding_lines(loan_lines: DataFrame) -> DataFrame:
    """Distinct borrow lines with no identical return line."""
    return difference(side_lines(loan_lines, "R"), side_lines(loan_lines, "S"))


def loan_difference_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Outstanding loan lines, written unchanged as a text folder; returns (line)."""
    out = output_folder(spark, "loan_difference", output_dir)
    lines = store(outstanding_lines(load_table(spark, tables_dir, "loan_lines")), f"{out}/table")
    write_lines(lines, F.col("line"), f"{out}/text")
    return lines


def outstanding_loans_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding loan lines per student name (text before the first tab)."""
    lines = outstanding_lines(load_table(spark, tables_dir, "loan_lines"))
    return lines.groupBy(text_before_tab(F.col("line")).alias("name")).agg(
        F.count("*").alias("n_outstanding")
    )


def loan_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each borrowing with the return that ended it: entry_id, name, book_id, borrowed_at, return_id, returned_at.

    A return ends the oldest open loan of that name and book.  Entries are read by time, those
    without one last; at equal times borrowings come first.  Without a return the book is still
    out.  The table is stored, and malformed lines go to ``<output_dir>/rejects``.
    """
    out = output_folder(spark, "loan_history", output_dir)
    entries = parse_loan_records(spark, tables_dir, out)
    order = [F.col("logged_at").asc_nulls_last(), F.col("side").asc(), F.col("entry_id").asc()]
    loans = match_first_opened(entries, ["name", "book_id"], F.col("side") == "R", order, ["entry_id", "logged_at"])
    return store(loans.select(
        "opened.entry_id", "name", "book_id", F.col("opened.logged_at").alias("borrowed_at"),
        F.col("closed.entry_id").alias("return_id"), F.col("closed.logged_at").alias("returned_at")), f"{out}/table")


LOAN_DIFFERENCE_SQL = """
SELECT line FROM loan_lines WHERE file_name = 'R' AND line IS NOT NULL
EXCEPT
SELECT line FROM loan_lines WHERE file_name = 'S' AND line IS NOT NULL
"""

OUTSTANDING_LOANS_PER_STUDENT_SQL = f"""
SELECT split_part(line, chr(9), 1) AS name, count(*)::BIGINT AS n_outstanding
FROM ({LOAN_DIFFERENCE_SQL}) GROUP BY 1
"""

PARSE_LOAN_RECORDS_SQL = """
WITH rows AS (SELECT DISTINCT ON (entry_id) * FROM loan_lines WHERE file_name IN ('R', 'S')),
parts AS (SELECT *, string_split(line, chr(9)) AS p FROM rows WHERE line IS NOT NULL)
SELECT entry_id, file_name AS side, p[1] AS name, TRY_CAST(rtrim(p[2], ' ') AS BIGINT) AS book_id,
       logged_at::TIMESTAMP AS logged_at
FROM parts
WHERE len(p) = 2 AND p[1] <> '' AND regexp_full_match(rtrim(p[2], ' '), '[+-]?[0-9]+')
  AND TRY_CAST(rtrim(p[2], ' ') AS BIGINT) IS NOT NULL
"""


def outstanding_loans_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outstanding loan lines per book id, for lines whose book id parses.

    The book id is the text after the single tab, trailing spaces removed;
    lines without a valid id are left out.  Course textbooks, borrowed
    everywhere, are the hot keys here, and the count is partially aggregated.
    """
    from linework.functions.numbers import as_long

    lines = outstanding_lines(load_table(spark, tables_dir, "loan_lines"))
    parts = F.split(F.col("line"), "\t")
    book = F.when(F.size(parts) == 2, as_long(F.regexp_replace(F.get(parts, 1), " +\\z", "")))
    return lines.select(book.alias("book_id")).where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count("*").alias("n_outstanding"))


OUTSTANDING_LOANS_PER_BOOK_SQL = f"""
WITH d AS ({LOAN_DIFFERENCE_SQL}), p AS (SELECT string_split(line, chr(9)) AS p FROM d)
SELECT CAST(rtrim(p[2], ' ') AS BIGINT) AS book_id, count(*)::BIGINT AS n_outstanding FROM p
WHERE len(p) = 2 AND regexp_full_match(rtrim(p[2], ' '), '[+-]?[0-9]+') AND TRY_CAST(rtrim(p[2], ' ') AS BIGINT) IS NOT NULL
GROUP BY 1
"""
