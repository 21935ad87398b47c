"""Quality rules whose thresholds follow the data.

Fixed rules reject only texts that are bad in any corpus.  All other limits come from
mergeable quantile sketches of each language and source: a text is rejected if a measure
lies far above what is usual there.  Sources with few texts use their language's merged
sketch.  A sketch counts values in bins that grow by two percent, so it is the same however
the texts are dealt to tasks.  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Documents a source needs for limits of its own.
OWN_LIMITS = 200
#: Distances between the median and the upper decile that a text may lie above the upper decile.
SPREADS = 3
#: Measures with what they may exceed that by, so that one symbol or line does not decide on a short text.
SLACK = {"symbols_per_word": 0.05, "repeated_lines": 0.2, "word_length": 0.5}
#: Growth from one bin of a sketch to the next, and the bin of the value 0.
GROWTH, ZERO = 1.02, -100_000


def _quantiles(bins: DataFrame, group: list[str], shares: tuple[float, ...]) -> DataFrame:
    """Per ``group`` and measure: ``n`` and the array ``at`` of its quantiles, from counts per bin."""
    by = Window.partitionBy(*group, "measure")
    up_to = F.sum("n").over(by.orderBy("bin"))
    counted = bins.withColumn("up_to", up_to).withColumn("all", F.sum("n").over(by))
    value = F.when(F.col("bin") == ZERO, 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bin") + 0.5))
    return counted.groupBy(*group, "measure").agg(
        F.max("all").alias("n"), F.array(*(F.min(F.when(F.col("up_to") >= F.col("all") * q, value)) for q in shares)).alias("at"))


def _repeated_words(words: Column) -> Column:
    """Count the words inside five-word windows that occur twice or more."""

    def covered(marks: Column) -> Column:
        """``marks`` are ``(hash, first word)`` of all windows, sorted."""

        def near(mark: Column, k: Column) -> Column:
            before = (k > 0) & (F.get(marks, F.greatest(k - 1, F.lit(0)))["h"] == mark["h"])
            return before | F.coalesce(F.get(marks, k + 1)["h"] == mark["h"], F.lit(False))

        starts = F.array_sort(F.array_compact(F.transform(marks, lambda m, k: F.when(near(m, k), m["i"]))))
        first = F.struct(F.lit(-5).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, first, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(5), i - s["last"])).alias("n")), lambda s: s["n"])

    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(5)))

    def counted(hashes: Column) -> Column:
        marks = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(F.transform(F.array(marks), covered)[0])

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 5), window)
    return F.when(F.size(words) < 5, F.lit(0)).otherwise(F.transform(F.array(hashes), counted)[0]).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    def repeats(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    bare = F.length(F.translate(text, BLANKS, "")).cast("long")
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
    return docs.select(
        "doc_id", "lang", "source", bare.alias("word_chars"), symbols.alias("n_symbols"),
        F.inline(F.transform(F.array(words), counts)), F.transform(F.array(lines), repeats)[0].alias("lines"),
    ).select("*", "lines.*").drop("lines")


def apply_rules(docs: DataFrame) -> DataFrame:
    """Return the counts, ``base_failed`` and ``kept`` for each row of ``docs``.

    A text fails the base rules with fewer than ten words or with over a fifth of its
    words in repeated windows.  Such texts do not shape the limits.  A null language or
    source is a group of its own.  Repeated rows count each time.
    """
    path = work_dir(docs.sparkSession, "quality")
    n = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures(docs).select(
        "*", failed.alias("base_failed"), (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"), (F.col("word_chars") / n).alias("word_length"),
    ).write.parquet(f"{path}/measures")
    measured = docs.sparkSession.read.parquet(f"{path}/measures")

    def binned(measure: str) -> Column:
        place = F.floor(F.log(measure) / F.log(F.lit(GROWTH))).cast("int")
        return F.struct(F.lit(measure).alias("measure"), F.when(F.col(measure) > 0, place).otherwise(ZERO).alias("bin"))

    values = measured.where("not base_failed").select("lang", "source", F.inline(F.array(*map(binned, SLACK))))
    sketches = values.groupBy("lang", "source", "measure", "bin").agg(F.count("*").alias("n"))
    merged = sketches.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))
    own, all_sources = (_quantiles(bins, group, (0.5, 0.9)) for bins, group in ((sketches, ["lang", "source"]), (merged, ["lang"])))
    same = F.col("s.lang").eqNullSafe(F.col("l.lang")) & (F.col("s.measure") == F.col("l.measure"))
    at = F.when(F.col("s.n") >= OWN_LIMITS, F.col("s.at")).otherwise(F.col("l.at"))
    slack = F.create_map(*(F.lit(x) for pair in SLACK.items() for x in pair))[F.col("s.measure")]
    both = own.alias("s").join(all_sources.alias("l"), same)
    most = both.select(F.col("s.lang").alias("for_lang"), F.col("source").alias("for_source"), "s.measure", (at[1] + SPREADS * (at[1] - at[0]) + slack).alias("most"))
    # Stored, so that a repeated task compares with the same limits.
    most.groupBy("for_lang", "for_source").agg(*(F.max(F.when(F.col("measure") == m, F.col("most"))).alias(f"most_{m}") for m in SLACK)).write.parquet(f"{path}/limits")
    limits = docs.sparkSession.read.parquet(f"{path}/limits")
    own = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    usual = F.lit(True)
    for measure in SLACK:
        usual = usual & (F.col(measure) <= F.col(f"most_{measure}"))
    return measured.join(limits, own, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
    )
