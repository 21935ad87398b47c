"""Word counts and tokens against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.operators import text as ops
from linework.plans import text as jobs
from tests.conftest import assert_matches_sql, bag


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id bigint, line string")


def test_classic_example_counts_both_ways(spark):
    text = ["apple pen applepen pineapple pineapplepen boy cat dog boy cat", "dog cat dog dog"]
    want = {"dog": 4, "cat": 3, "boy": 2, "apple": 1, "pen": 1, "applepen": 1, "pineapple": 1, "pineapplepen": 1}
    for mode, second in (("clean", "dog cat dog dog."), ("space", "dog cat dog dog")):
        df = lines_df(spark, [text[0], second])
        got = {r.word: r.n for r in ops.word_count(df, mode=mode).collect()}
        assert got == want


def test_clean_words_delete_non_word_characters(spark):
    df = lines_df(spark, ["Dog dog. été *** it-s", None, "", "  \t "])
    got = bag((r.word, r.n) for r in ops.word_count(df).collect())
    assert got == bag([("Dog", 1), ("dog", 1), ("t", 1), ("", 1), ("its", 1)])


def test_space_tokens_follow_single_space_cuts(spark):
    df = lines_df(spark, [" a  b  ", "", "  ", "x\ty　z"])
    got = bag((r.word, r.n) for r in ops.word_count(df, mode="space").collect())
    assert got == bag([("a", 1), ("b", 1), ("", 3), ("x\ty　z", 1)])
    toks = ops.tokenize(df, mode="space", keep=("line_id",)).where("line_id = 0").orderBy("pos").collect()
    assert [(t.pos, t.word) for t in toks] == [(1, ""), (2, "a"), (3, ""), (4, "b")]


@pytest.mark.parametrize("name", ["clean_tokens", "space_tokens", "word_counts_per_file", "top_words", "vocabulary_stats"])
def test_text_queries_match_sql(spark, medium, name):
    sql = {
        "clean_tokens": jobs.CLEAN_TOKENS_SQL,
        "space_tokens": jobs.SPACE_TOKENS_SQL,
        "word_counts_per_file": jobs.WORD_COUNTS_PER_FILE_SQL,
        "top_words": jobs.TOP_WORDS_SQL,
        "vocabulary_stats": jobs.VOCABULARY_STATS_SQL,
    }[name]
    assert_matches_sql(getattr(jobs, name)(spark, medium), medium, sql)


def test_word_count_jobs_write_text(spark, medium, odd, tmp_path):
    for tables in (medium, odd):
        out = str(tmp_path / f"clean-{len(tables)}")
        counts = jobs.word_count_clean_job(spark, tables, out)
        assert_matches_sql(counts, tables, jobs.WORD_COUNT_CLEAN_SQL)
        back = spark.read.text(f"{out}/text")
        assert back.count() == counts.count()
        out2 = str(tmp_path / f"space-{len(tables)}")
        spaced = jobs.word_count_space_job(spark, tables, out2)
        assert_matches_sql(spaced, tables, jobs.WORD_COUNT_SPACE_SQL)
        first = spark.read.text(f"{out2}/text").first().value
        assert first.startswith("(") and first.endswith(")")


def test_approximate_words(spark, medium):
    exact = jobs.vocabulary_stats(spark, medium).first().n_words
    est = jobs.approx_vocabulary_size(spark, medium).first().n_words_estimate
    assert abs(est - exact) <= 0.02 * exact
    top = jobs.approx_top_words(spark, medium)
    ref = jobs.top_words(spark, medium)
    assert bag(top.collect()) == bag(ref.select("word", F.col("n").alias("n_estimate")).collect())
