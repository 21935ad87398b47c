"""Tokens and word counts over text lines.

Counting uses Spark's partial aggregation: each task sums its own words before
the shuffle, so a very common word costs one row per task, not one per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import clean_word, clean_words, raw_tokens, space_tokens
from linework.operators.ranking import top_k
from linework.session import cut_lineage

TOKENIZERS = {"clean": clean_words, "space": space_tokens}


def _token_rows(df: DataFrame, col: str, mode: str, keep: tuple[str, ...], with_pos: bool) -> DataFrame:
    """One row per token: ``keep`` columns, optionally ``pos`` (0-based), and ``word``.

    Clean words are made after the explode, so the character deletion runs on
    a plain column inside generated code rather than in a per-line lambda.
    """
    present = df.where(F.col(col).isNotNull())
    tokens = raw_tokens(F.col(col)) if mode == "clean" else TOKENIZERS[mode](F.col(col))
    exploded = F.posexplode(tokens).alias("pos", "_t") if with_pos else F.explode(tokens).alias("_t")
    rows = present.select(*keep, exploded)
    word = clean_word(F.col("_t")) if mode == "clean" else F.col("_t")
    return rows.select(*keep, *(["pos"] if with_pos else []), word.alias("word"))


def tokenize(df: DataFrame, col: str = "line", mode: str = "clean", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``col``: the ``keep`` columns, ``pos`` (1-based) and ``word``.

    ``mode="clean"`` cuts at whitespace runs and deletes non-word characters;
    ``mode="space"`` cuts at single spaces and keeps punctuation.  NULL lines
    give no rows.
    """
    rows = _token_rows(df, col, mode, keep, with_pos=True)
    return rows.withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(df: DataFrame, col: str = "line", mode: str = "clean", by: tuple[str, ...] = ()) -> DataFrame:
    """``by`` columns, ``word`` and ``n``: the number of tokens giving each word."""
    words = _token_rows(df, col, mode, by, with_pos=False)
    return words.groupBy(*by, "word").agg(F.count("*").alias("n"))


def top_words(counts: DataFrame, k: int = 100, include_empty: bool = False) -> DataFrame:
    """The ``k`` most frequent words, by ``n`` descending then word in binary order.

    A global top-k: each task keeps its own best ``k`` before a single final
    merge of at most ``k`` rows per task.
    """
    if not include_empty:
        counts = counts.where(F.col("word") != "")
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), "word", "n")


def vocabulary_stats(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines, tokens, distinct clean words and empty words of a de-duplicated corpus.

    ``lines`` must hold one row per line (copies already removed).
    """
    present = lines.where(F.col(col).isNotNull())
    counts = word_count(present, col)
    # Two one-row aggregates, stacked and folded into one row.
    per_word = counts.agg(
        F.lit(None).cast("bigint").alias("n_lines"),
        F.sum("n").alias("n_tokens"),
        F.count("*").alias("n_words"),
        F.sum(F.when(F.col("word") == "", F.col("n"))).alias("n_empty"),
    )
    per_line = present.agg(
        F.count("*").alias("n_lines"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("n_tokens", "n_words", "n_empty")],
    )
    stacked = per_line.unionByName(per_word)
    return stacked.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "n_tokens", "n_words", "n_empty")]
    )


def _common_base(n_groups: Column, n_holding: Column) -> tuple[Column, Column]:
    """``n_groups / n_holding`` as ``base ** power`` with the largest whole ``power``.

    Two multiples of logarithms are equal exactly if their bases and the products with the
    powers are.
    """
    step = F.struct(n_groups.alias("a"), n_holding.alias("b"))
    divisor = F.aggregate(F.sequence(F.lit(1), F.lit(90)), step, lambda s, _: F.when(s["b"] == 0, s).otherwise(
        F.struct(s["b"].alias("a"), (s["a"] % F.greatest(s["b"], F.lit(1).cast("long"))).alias("b"))))["a"]

    def root(value: Column, power: Column) -> Column:
        return F.round(F.pow((value / divisor).cast("double"), F.lit(1.0) / power))

    def whole(value: Column, power: Column) -> Column:
        return F.pow(root(value, power), power) == value / divisor

    power = F.array_max(F.filter(F.sequence(F.lit(1), F.lit(62)), lambda e: whole(n_groups, e) & whole(n_holding, e)))
    return root(n_groups, power) / root(n_holding, power), power


def keywords(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each group ``by`` apart: by, position, word, n, n_files, score.

    ``counts`` has ``by, word, n``.  ``score`` is ``n * ln(groups / groups with the word)``;
    a word of all groups is left out.  Equal scores, such as 2 ln 4 and 4 ln 2, tie and are
    ordered by word.
    """
    counts = cut_lineage(counts)
    groups = counts.select(by).distinct().count()
    spread = cut_lineage(counts.groupBy("word").agg(F.count("*").alias("n_files")).where(F.col("n_files") < groups))
    base, power = _common_base(F.lit(groups).cast("long"), F.col("n_files"))
    weights = spread.select("n_files").distinct().select("n_files", F.log(base).alias("_log"), power.alias("_power"))
    scored = counts.join(spread, "word").join(weights, "n_files").withColumn("score", F.col("n") * F.col("_power") * F.col("_log"))
    best = top_k(scored, [by], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select(by, F.col("rank").cast("int").alias("position"), "word", "n", "n_files", "score")
