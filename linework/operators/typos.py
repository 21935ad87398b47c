"""Words one typing slip away from a far more frequent word.

A slip is one character inserted, deleted or replaced, or two neighbours swapped.  Two short
words one slip apart are equal after deleting at most one character of each; two long ones
have the same first or the same last half.  Such keys make candidates by an ordinary join,
and every candidate is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Corrections from this length on are looked up by halves, so that long words get few keys.
LONG_WORD = 32

_WITHOUT_ONE = "transform(sequence(1, length(word)), i -> concat(left(word, i - 1), substr(word, i + 1)))"
# The halves leave out at least one character, so a slip cannot touch both.
_HALVES = "array(concat(m, '<', left(word, (m - 2) div 2)), concat(m, '>', right(word, (m - 2) div 2)))"


def _keys(lengths: str, longest_short: int) -> str:
    """Keys of a word; ``lengths`` are those of the corrections it is compared with."""
    short = f"if(length(word) between 1 and {longest_short}, array_append({_WITHOUT_ONE}, word), array())"
    return f"array_distinct(concat({short}, flatten(transform(filter({lengths}, m -> m >= {LONG_WORD}), m -> {_HALVES}))))"


def likely_typos(counts: DataFrame, min_length: int = 5, ratio: int = 10) -> DataFrame:
    """Return ``word, n, correction, n_correction`` for each likely typo in ``counts`` (word, n).

    A word of at least ``min_length`` characters is one if a word one slip away occurs at least
    ``ratio`` times as often.  The most frequent such word is the correction, then the first in
    binary order.
    """
    typed = counts.where(F.length("word") >= min_length)
    known = counts.where((F.length("word") >= min_length - 1) & (F.col("n") >= ratio))
    typed = typed.select("word", "n", F.explode(F.expr(_keys("array(length(word) - 1, length(word), length(word) + 1)", LONG_WORD))).alias("_key"))
    known = known.select(F.col("word").alias("correction"), F.col("n").alias("n_correction"),
                         F.explode(F.expr(_keys("array(length(word))", LONG_WORD - 1))).alias("_key"))
    near = typed.join(known, "_key").where(F.col("n_correction") >= F.col("n") * ratio).where("word != correction")
    differs = F.array_position(F.zip_with(F.split("word", ""), F.split("correction", ""), lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    swapped = F.expr("concat(left(word, _at - 1), substr(word, _at + 1, 1), substr(word, _at, 1), substr(word, _at + 2)) = correction")
    near = near.withColumn("_at", differs).where((F.levenshtein("word", "correction", 1) == 1) | swapped)
    best = near.groupBy("word", "n").agg(F.min(F.struct((-F.col("n_correction")).alias("less"), "correction")).alias("_best"))
    return best.select("word", "n", "_best.correction", (-F.col("_best.less")).alias("n_correction"))
