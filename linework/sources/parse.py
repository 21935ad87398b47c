"""Typed parsers for the raw line tables.

Each parser makes one pass over its table and tags every row with a
``reason``: NULL for a valid row, otherwise why the row was set aside.
``Parsed.valid`` holds the typed rows and ``Parsed.rejects`` the quarantine
(id and reason), which callers may write out next to the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import (
    DECIMAL_PATTERN,
    RANK_PATTERN,
    all_longs,
    as_double,
    as_int,
    as_long,
)


@dataclass(frozen=True)
class Parsed:
    """Typed rows of a table and the rows set aside, with their reasons."""

    tagged: DataFrame
    columns: tuple[str, ...]
    id_column: str

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNotNull()).select(
            F.col(self.id_column).alias("id"), "reason"
        )


def _reason(*checks: tuple[Column, str]) -> Column:
    """First failing check's label, or NULL when every check passes."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def distinct_on(df: DataFrame, key: str) -> DataFrame:
    """Keep one of the re-delivered copies of each ``key``: one scan and one shuffle.

    Rows without a key are not copies of each other and all stay.
    """
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return df.withColumn("_alone", alone).dropDuplicates([key, "_alone"]).drop("_alone")


def _strip_blanks(line: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(line, "^[ \\t]+|[ \\t]+\\z", "")


def _fields_at_blank_runs(line: Column) -> Column:
    """Strip spaces and tabs at both ends, then cut at runs of them."""
    return F.split(_strip_blanks(line), "[ \\t]+")


# --- loans -------------------------------------------------------------------

LOAN_SIDES = ("R", "S")


def loan_side_rows(loan_lines: DataFrame) -> DataFrame:
    """Rows from the borrow log ``R`` and the return log ``S``; other files are ignored."""
    return loan_lines.where(F.col("file_name").isin(*LOAN_SIDES))


def parse_loan_records(loan_lines: DataFrame) -> Parsed:
    """``name<TAB>book id`` entries of the R and S logs as typed records."""
    rows = distinct_on(loan_side_rows(loan_lines), "entry_id")
    parts = F.split(F.col("line"), "\t")
    book_text = F.regexp_replace(F.get(parts, 1), " +\\z", "")
    tagged = rows.select(
        "entry_id",
        F.col("file_name").alias("side"),
        F.get(parts, 0).alias("name"),
        as_long(book_text).alias("book_id"),
        "logged_at",
        F.size(parts).alias("_n"),
        F.col("line").isNull().alias("_null"),
    ).withColumn(
        "reason",
        _reason(
            (F.col("_null"), "null line"),
            (F.col("_n") != 2, "needs exactly one tab"),
            (F.col("name") == "", "empty name"),
            (F.col("book_id").isNull(), "book id is not a 64-bit integer"),
        ),
    )
    return Parsed(tagged, ("entry_id", "side", "name", "book_id", "logged_at"), "entry_id")


# --- kinship -----------------------------------------------------------------

HEADER_FIRST_FIELD = "child"


def kinship_fields(kinship_lines: DataFrame) -> DataFrame:
    return kinship_lines.withColumn("_f", _fields_at_blank_runs(F.col("line")))


def is_kinship_header(fields: Column) -> Column:
    return F.get(fields, 0) == HEADER_FIRST_FIELD


def parse_kinship_pairs(kinship_lines: DataFrame) -> Parsed:
    """``child parent`` lines as typed pairs; header lines are skipped anywhere."""
    rows = kinship_fields(kinship_lines).where(
        F.col("line").isNull() | ~F.coalesce(is_kinship_header(F.col("_f")), F.lit(False))
    )
    tagged = rows.select(
        "line_id",
        "file_name",
        F.get("_f", 0).alias("child"),
        F.get("_f", 1).alias("parent"),
        _reason(
            (F.col("line").isNull(), "null line"),
            (F.size("_f") != 2, "needs exactly two fields"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("line_id", "file_name", "child", "parent"), "line_id")


# --- baskets -----------------------------------------------------------------


def basket_items(line: Column) -> Column:
    """Fields of a comma-separated till line, trailing empty fields dropped.

    Fields are not trimmed.  An inner empty field is the empty item and an
    empty line is one empty item; a line of only commas has no fields.
    """
    only_commas = line.rlike("^,+\\z")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(line, ",+\\z", ""), ",")
    )


def parse_baskets(basket_lines: DataFrame) -> DataFrame:
    """One basket per transaction: its distinct items in binary order."""
    rows = distinct_on(basket_lines, "txn_id")
    items = F.array_sort(F.array_distinct(basket_items(F.col("line"))))
    return rows.select(
        "txn_id",
        "store_code",
        items.alias("items"),
        F.size(items).cast("int").alias("n_items"),
        "sold_at",
    ).where(F.col("items").isNotNull())


# --- pages and ranks ---------------------------------------------------------


def link_fields(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda f: f != "")


def parse_link_lines(link_lines: DataFrame) -> Parsed:
    """``page target ...`` lines as (line_id, page, links), one row per line."""
    tagged = link_lines.select(
        "line_id",
        F.get(link_fields(F.col("line")), 0).alias("page"),
        F.slice(link_fields(F.col("line")), 2, 1 << 30).alias("links"),
    ).withColumn(
        "reason", _reason((F.col("page").isNull(), "no page name"))
    )
    return Parsed(tagged, ("line_id", "page", "links"), "line_id")


def parse_page_links(link_lines: DataFrame) -> DataFrame:
    """One link list per page; a page given two different lists fails the job.

    Identical lines collapse.  The check is part of the plan: the aggregate
    raises an error when a page's smallest and largest lists differ, so no
    separate pass over the data is needed.
    """
    lines = parse_link_lines(link_lines).valid
    per_page = lines.groupBy("page").agg(
        F.min("links").alias("links"), F.max("links").alias("_other")
    )
    links = F.when(
        F.col("links") != F.col("_other"),
        F.raise_error(F.concat(F.lit("page has two different link lists: "), F.col("page"))),
    ).otherwise(F.col("links"))
    return per_page.select(
        "page", links.alias("links"), F.size(links).cast("int").alias("out_degree")
    )


def parse_rank_lines(rank_lines: DataFrame) -> Parsed:
    """``page rank`` lines as (line_id, page, rank), one row per line."""
    parts = F.split(F.col("line"), " ")
    tagged = rank_lines.select(
        "line_id",
        F.get(parts, 0).alias("page"),
        as_double(F.get(parts, 1), RANK_PATTERN).alias("rank"),
        _reason(
            (F.col("line").isNull(), "null line"),
            (F.size(parts) != 2, "needs exactly two fields"),
            (as_double(F.get(parts, 1), RANK_PATTERN).isNull(), "rank is not a number"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("line_id", "page", "rank"), "line_id")


def parse_initial_ranks(rank_lines: DataFrame) -> DataFrame:
    """One initial rank per page; a page with two rank lines fails the job."""
    per_page = parse_rank_lines(rank_lines).valid.groupBy("page").agg(
        F.count("*").alias("_n"), F.first("rank").alias("rank")
    )
    rank = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit("page has two rank lines: "), F.col("page"))),
    ).otherwise(F.col("rank"))
    return per_page.select("page", rank.cast("double").alias("rank"))


# --- graphs ------------------------------------------------------------------


def parse_vertex_adjacency(adjacency_lines: DataFrame) -> Parsed:
    """``vertex<TAB>neighbour...`` lines as typed ids; a vertex may head several lines."""
    fields = F.filter(F.split(F.col("line"), "\t"), lambda f: f != "")
    tagged = adjacency_lines.select(
        "line_id",
        F.get(fields, 0).alias("_head"),
        fields.alias("_f"),
        F.col("line").isNull().alias("_null"),
    ).select(
        "line_id",
        as_long(F.col("_head")).alias("vertex"),
        F.transform(F.slice("_f", 2, 1 << 30), lambda f: as_long(f)).alias("neighbours"),
        _reason(
            (F.col("_null"), "null line"),
            (F.size("_f") == 0, "no vertex"),
            (~all_longs(F.col("_f")), "id is not a 64-bit integer"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("line_id", "vertex", "neighbours"), "line_id")


def parse_road_edges(road_lines: DataFrame) -> Parsed:
    """``a b`` road lines as typed undirected edges between college ids."""
    fields = _fields_at_blank_runs(F.col("line"))
    tagged = road_lines.select(
        "line_id",
        as_long(F.get(fields, 0)).alias("src"),
        as_long(F.get(fields, 1)).alias("dst"),
        _reason(
            (F.col("line").isNull(), "null line"),
            (F.size(fields) != 2, "needs exactly two fields"),
            (~all_longs(fields), "id is not a 64-bit integer"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("line_id", "src", "dst"), "line_id")


# --- vectors and points ------------------------------------------------------


def parse_labelled_vectors(vector_lines: DataFrame, dim: int = 8) -> Parsed:
    """Training lines ``id class x1..xD`` and query lines ``id x1..xD``.

    Fields beyond the first ``dim`` features are ignored.
    """
    parts = F.split(F.col("line"), " ")
    is_train = F.col("file_name") == "train"
    first_feature = F.when(is_train, F.lit(3)).otherwise(F.lit(2))
    feature_text = F.slice(parts, first_feature, dim)
    features = F.transform(feature_text, lambda f: as_double(f, DECIMAL_PATTERN))
    tagged = vector_lines.select(
        "line_id",
        as_long(F.get(parts, 0)).alias("id"),
        F.col("file_name").alias("role"),
        F.when(is_train, as_int(F.get(parts, 1))).alias("label"),
        features.alias("features"),
        _reason(
            (F.col("line").isNull(), "null line"),
            (~F.col("file_name").isin("train", "query"), "unknown file"),
            (F.size(parts) < first_feature + dim - 1, "too few fields"),
            (as_long(F.get(parts, 0)).isNull(), "id is not an integer"),
            (is_train & as_int(F.get(parts, 1)).isNull(), "class is not an integer"),
            (~F.forall(features, lambda x: x.isNotNull()), "feature is not a number"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("id", "role", "label", "features"), "line_id")


# Labels of a signed point, as written: +1 or 1 for the positive class, -1 for
# the negative one.
POSITIVE_LABELS = ("+1", "1")
NEGATIVE_LABELS = ("-1",)


def parse_signed_points(signal_lines: DataFrame, dim: int = 3) -> Parsed:
    """``label x1..xD`` lines with labels +1 or -1 and numeric features."""
    parts = F.split(F.col("line"), " ")
    label_text = F.get(parts, 0)
    label = (
        F.when(label_text.isin(*POSITIVE_LABELS), F.lit(1.0))
        .when(label_text.isin(*NEGATIVE_LABELS), F.lit(-1.0))
    )
    features = F.transform(F.slice(parts, 2, dim), lambda f: as_double(f, DECIMAL_PATTERN))
    tagged = signal_lines.select(
        "line_id",
        label.alias("label"),
        features.alias("features"),
        _reason(
            (F.col("line").isNull(), "null line"),
            (F.size(parts) != dim + 1, "wrong number of fields"),
            (label.isNull(), "label is not +1 or -1"),
            (~F.forall(features, lambda x: x.isNotNull()), "feature is not a number"),
        ).alias("reason"),
    )
    return Parsed(tagged, ("line_id", "label", "features"), "line_id")
