"""Word-count jobs over the corpus of text lines.

Rows of ``corpus_lines`` that repeat a ``line_id`` are re-delivered copies and
count once; NULL lines are skipped.  The copies are removed with one
aggregation on ``line_id`` that also collapses them inside each task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import text as ops
from linework.operators.typos import likely_typos
from linework.plans.common import output_folder, store
from linework.session import cut_lineage
from linework.sources.parse import distinct_on
from linework.sources.tables import load_table
from linework.sources.text import delimited, tuple_line, write_lines


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus lines (one row per ``line_id``), NULL lines included."""
    return distinct_on(load_table(spark, tables_dir, "corpus_lines"), "line_id")


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per clean token: line_id, 1-based pos and word."""
    return ops.tokenize(corpus(spark, tables_dir), mode="clean", keep=("line_id",))


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token cut at single spaces: line_id, 1-based pos and word."""
    return ops.tokenize(corpus(spark, tables_dir), mode="space", keep=("line_id",))


def word_counts(spark: SparkSession, tables_dir: str, mode: str = "clean") -> DataFrame:
    return ops.word_count(corpus(spark, tables_dir), mode=mode)


def word_count_clean_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count clean words and write ``word<TAB>n`` lines; returns (word, n)."""
    out = output_folder(spark, "word_count_clean", output_dir)
    counts = store(word_counts(spark, tables_dir, "clean"), f"{out}/table")
    write_lines(counts, delimited(["word", "n"], "\t"), f"{out}/text")
    return counts


def word_count_space_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count space-cut tokens and write ``(word,n)`` lines; returns (word, n)."""
    out = output_folder(spark, "word_count_space", output_dir)
    counts = store(word_counts(spark, tables_dir, "space"), f"{out}/table")
    write_lines(counts, tuple_line(F.col("word"), F.col("n")), f"{out}/text")
    return counts


def word_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-word counts per source file: file_name, word, n."""
    return ops.word_count(corpus(spark, tables_dir), by=("file_name",))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty clean words: position, word, n."""
    return ops.top_words(word_counts(spark, tables_dir), k)


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: n_lines, n_tokens, n_words (distinct, empty word included), n_empty."""
    return ops.vocabulary_stats(corpus(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct clean words.

    Copies of a line do not change the set of words, so no de-duplication
    shuffle is needed: each task folds its words into a fixed-size sketch and
    only the sketches are merged.  ``rsd`` 0.004 keeps a 2% error five
    standard deviations away.
    """
    lines = load_table(spark, tables_dir, "corpus_lines")
    words = ops.tokenize(lines, mode="clean").select("word")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_estimate"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty clean words with their counts.

    The counts come from the partially aggregated word count, so they are
    exact and meet any error bound; the report keeps at most ``k`` words.
    """
    best = ops.top_words(word_counts(spark, tables_dir), k)
    return best.select("word", F.col("n").alias("n_estimate"))


def file_keywords_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others: file_name, position, word, n, n_files, score."""
    out = output_folder(spark, "file_keywords", output_dir)
    return store(ops.keywords(word_counts_per_file(spark, tables_dir).where("word != ''"), "file_name", k), f"{out}/table")


# DuckDB statements of the same results, used by the tests as oracles.
def likely_typos_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     min_length: int = 5, ratio: int = 10) -> DataFrame:
    """Likely misspellings and their corrections, case ignored: word, n, correction, n_correction."""
    out = output_folder(spark, "likely_typos", output_dir)
    counts = word_counts(spark, tables_dir, "clean").where("word != ''").groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    return store(likely_typos(cut_lineage(counts), min_length, ratio), f"{out}/table")


CORPUS_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, file_name, line FROM corpus_lines WHERE line IS NOT NULL
"""

CLEAN_WORDS_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
tokens AS (SELECT line_id, file_name, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS token FROM lines)
SELECT line_id, file_name, regexp_replace(token, '[^A-Za-z0-9_]+', '', 'g') AS word FROM tokens
"""

WORD_COUNT_CLEAN_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({CLEAN_WORDS_SQL}) GROUP BY word
"""

LIKELY_TYPOS_SQL = f"""
WITH c AS MATERIALIZED (SELECT lower(word) AS word, count(*)::BIGINT AS n FROM ({CLEAN_WORDS_SQL}) WHERE word <> '' GROUP BY 1)
SELECT w.word, any_value(w.n) AS n, arg_min(k.word, (-k.n, k.word)) AS correction, max(k.n) AS n_correction
FROM c w JOIN c k ON k.n >= 10 * w.n AND abs(length(k.word) - length(w.word)) <= 1
WHERE length(w.word) >= 5 AND damerau_levenshtein(w.word, k.word) = 1 GROUP BY w.word
"""

WORD_COUNTS_PER_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS n FROM ({CLEAN_WORDS_SQL}) GROUP BY file_name, word
"""

CLEAN_TOKENS_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
tokens AS (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS ts FROM lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, regexp_replace(ts[i], '[^A-Za-z0-9_]+', '', 'g') AS word
FROM tokens, range(1, len(ts) + 1) AS r(i)
"""

SPACE_TOKENS_SQL = f"""
WITH lines AS ({CORPUS_LINES_SQL}),
tokens AS (
  SELECT line_id,
         CASE WHEN length(line) > 0 AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ts
  FROM lines)
SELECT line_id, CAST(i AS INTEGER) AS pos, ts[i] AS word FROM tokens, range(1, len(ts) + 1) AS r(i)
"""

WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({SPACE_TOKENS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM ({WORD_COUNT_CLEAN_SQL}) WHERE word <> '' ORDER BY n DESC, word LIMIT 100
"""

VOCABULARY_STATS_SQL = f"""
SELECT (SELECT count(*) FROM ({CORPUS_LINES_SQL}))::BIGINT AS n_lines,
       count(*)::BIGINT AS n_tokens,
       count(DISTINCT word)::BIGINT AS n_words,
       count(*) FILTER (WHERE word = '')::BIGINT AS n_empty
FROM ({CLEAN_WORDS_SQL})
"""
