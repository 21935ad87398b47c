"""Item combinations and frequent itemsets over baskets.

Counting explodes each basket's ``n``-item subsets (one element per explode
level, so no row holds more than the basket) and then runs a partially
aggregated ``groupBy``, so a very popular itemset is summed inside each task
before the shuffle.  Before subsets are generated, items that cannot
be part of a frequent set (support below the threshold on their own) are
removed; the rare-item filter is a broadcast join whose build side is bounded
by the threshold, and it runs on data already partitioned by transaction, so
re-grouping the pruned baskets costs no extra shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import join_small
from linework.session import cut_lineage


def combinations(items: Column, n: int) -> Column:
    """Array of every ``n``-element combination of positions of ``items``, as one column value.

    Meant for short arrays: the whole C(m, n) result sits in one row.  The
    operators below use ``explode_combinations``, which never builds it.
    Elements keep their array order, so a sorted array gives sorted subsets.
    Positions, not values, are combined: ``[a, a, b]`` gives ``[a, a]`` once
    and ``[a, b]`` twice for ``n = 2``.
    """
    if n == 1:
        return F.transform(items, lambda x: F.array(x))
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                combinations(F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))), n - 1),
                lambda rest: F.concat(F.array(x), rest),
            ),
        )
    )


def explode_combinations(df: DataFrame, n: int, items: str = "items", keep: tuple[str, ...] = (),
                         out: str = "itemset") -> DataFrame:
    """One row per ``n``-combination of positions of ``items``, with the ``keep`` columns.

    Subsets are built one element at a time by successive explodes, so no
    row ever holds more than the basket itself: a basket of ``m`` items never
    materialises an array of C(m, n) subsets.  Element order follows the
    array, so sorted baskets give sorted subsets.
    """
    cur = df.select(*keep, F.col(items).alias("_items"), F.lit(0).alias("_next"),
                    F.array().cast(df.schema[items].dataType).alias("_prefix"))
    for level in range(n):
        last = level == n - 1
        rest = F.slice("_items", F.col("_next") + 1, F.greatest(F.size("_items") - F.col("_next"), F.lit(0)))
        cur = cur.select(*keep, *([] if last else ["_items"]), "_prefix", "_next",
                         F.posexplode(rest).alias("_p", "_x"))
        cur = cur.select(*keep, *([] if last else ["_items"]),
                         F.concat("_prefix", F.array("_x")).alias("_prefix"),
                         (F.col("_next") + F.col("_p") + 1).alias("_next"))
    return cur.select(*keep, F.col("_prefix").alias(out))


def basket_total(baskets: DataFrame) -> int:
    """Number of baskets, the denominator of support."""
    return baskets.count()


def item_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Per item: ``freq``, the number of baskets holding it (items are distinct per basket)."""
    return baskets.select(F.explode(items).alias("item")).groupBy("item").agg(F.count("*").alias("freq"))


def prune_rare_items(baskets: DataFrame, min_freq: int, key: str = "txn_id", items: str = "items") -> DataFrame:
    """Drop items held by fewer than ``min_freq`` baskets from every basket.

    The kept items number at most ``sum of basket sizes / min_freq``; the join
    broadcasts them only when that count is under the broadcast limit.
    """
    frequent = item_counts(baskets, items).where(F.col("freq") >= min_freq).select("item")
    exploded = baskets.select(key, F.explode(items).alias("item"))
    kept = join_small(exploded, frequent, "item", "left_semi")
    return kept.groupBy(key).agg(F.array_sort(F.collect_list("item")).alias(items))


# Above this many generated n-subsets, finding the frequent (n - 1)-sets first
# (one more counting pass) costs less than counting every subset.
APRIORI_MIN_SUBSETS = 20_000_000


def subset_count(baskets: DataFrame, n: int, items: str = "items") -> int:
    """How many ``n``-subsets the baskets would generate: the sum of C(size, n)."""
    m = F.size(items).cast("double")
    ways = reduce(lambda acc, i: acc * (m - F.lit(i)) / F.lit(i + 1), range(n), F.lit(1.0))
    total = baskets.agg(F.sum(F.when(F.size(items) >= n, ways).otherwise(F.lit(0.0)))).first()[0]
    return int(round(total or 0))


def prune_by_subsets(baskets: DataFrame, frequent: DataFrame, n: int, key: str = "txn_id",
                     items: str = "items") -> DataFrame:
    """Keep only items that occur in one of the basket's frequent ``n - 1``-item subsets.

    Every item of a frequent ``n``-set lies in one of its frequent
    ``n - 1``-subsets, all of which the basket holds, so no frequent set is
    lost.  ``frequent`` (itemset) is joined by a size-checked broadcast; the
    re-grouping by basket reuses the partitioning by transaction.
    """
    subsets = explode_combinations(baskets, n - 1, items, keep=(key,))
    kept = join_small(subsets, frequent.select("itemset"), "itemset", "left_semi")
    return kept.groupBy(key).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("itemset")))).alias(items))


def basket_combinations(baskets: DataFrame, n: int, key: str = "txn_id", items: str = "items") -> DataFrame:
    """One row per basket and ``n``-subset of its (sorted, distinct) items."""
    return explode_combinations(baskets, n, items, keep=(key,))


def itemset_support(baskets: DataFrame, n: int, total: int | None = None, min_support: float | None = None,
                    items: str = "items", key: str = "txn_id") -> DataFrame:
    """``itemset``, ``freq`` and ``support`` for every ``n``-subset held by some basket.

    With ``min_support`` only sets with ``freq / total >= min_support`` are
    kept (double division, boundary included), and rare items are pruned
    before subsets are generated.
    """
    total = basket_total(baskets) if total is None else total
    source = baskets
    if min_support is not None and total > 0:
        min_freq = _min_freq(min_support, total)
        source = prune_rare_items(baskets, min_freq, key, items)
        if n >= 3 and subset_count(source, n, items) > APRIORI_MIN_SUBSETS:
            # Apriori: the frequent (n - 1)-sets at the same threshold bound the candidates.
            smaller = itemset_support(baskets, n - 1, total, min_support, items, key)
            source = prune_by_subsets(source, smaller, n, key, items)
    counts = explode_combinations(source, n, items).groupBy("itemset").agg(F.count("*").alias("freq"))
    support = F.col("freq").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    result = counts.select("itemset", "freq", support.alias("support"))
    if min_support is not None:
        result = result.where(F.col("support") >= F.lit(float(min_support)))
    return result


def _min_freq(min_support: float, total: int) -> int:
    """Smallest count whose support reaches ``min_support``, computed as the filter does."""
    import math

    guess = max(int(math.floor(min_support * total)) - 1, 0)
    while guess / total < min_support:
        guess += 1
    return max(guess, 1)


def association_rules(baskets: DataFrame, min_support: float, min_confidence: float, largest: int = 3,
                      items: str = "items", key: str = "txn_id") -> DataFrame:
    """Rules ``antecedent -> consequent`` from frequent sets of two up to ``largest`` items.

    Each item of a set is the consequent once, and the rest is the antecedent.  Returns
    antecedent, consequent, freq (of the whole set), support, confidence and lift.  Both
    limits are inclusive, in double arithmetic.
    """
    total = basket_total(baskets)
    levels = [cut_lineage(itemset_support(baskets, n, total, min_support, items, key)) for n in range(1, largest + 1)]
    sets = reduce(DataFrame.unionByName, levels[1:])
    # Every subset of a frequent set is frequent, so all counts a rule needs are at hand.
    parts = reduce(DataFrame.unionByName, levels[:-1])
    rules = sets.select("itemset", "freq", "support", F.posexplode("itemset").alias("_at", "consequent")).select(
        F.concat(F.slice("itemset", F.lit(1), F.col("_at")), F.slice("itemset", F.col("_at") + 2, F.size("itemset"))).alias("antecedent"),
        "consequent", "freq", "support")
    rules = rules.join(parts.select(F.col("itemset").alias("antecedent"), F.col("freq").alias("_given")), "antecedent")
    rules = rules.withColumn("confidence", F.col("freq") / F.col("_given")).where(F.col("confidence") >= F.lit(float(min_confidence)))
    alone = levels[0].select(F.col("itemset")[0].alias("consequent"), F.col("support").alias("_usual"))
    return rules.join(alone, "consequent").select(
        "antecedent", "consequent", "freq", "support", "confidence", (F.col("confidence") / F.col("_usual")).alias("lift"))


def suggestions(baskets: DataFrame, rules: DataFrame, items: str = "items", key: str = "txn_id") -> DataFrame:
    """Items that a basket lacks and its contents make likely: key, item, confidence.

    A rule applies to baskets with its whole antecedent and without its consequent; the highest
    confidence counts.  Rules meet baskets at their first item alone, so no subsets are formed.
    """
    rules = rules.select(F.col("antecedent")[0].alias("_first"), "antecedent", "consequent", "confidence")
    held = baskets.select(key, F.col(items).alias("_items"), F.explode(items).alias("_first"))
    applies = F.forall("antecedent", lambda x: F.array_contains("_items", x)) & ~F.array_contains("_items", F.col("consequent"))
    return join_small(held, rules, "_first").where(applies).groupBy(key, F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"))


def _common_sets(sets: DataFrame, size: int, n: int, least: int) -> DataFrame:
    """Drop sets of ``size`` fields that no set of ``n`` fields with ``least`` occurrences can hold.

    In one line, each field added multiplies the occurrences by at most the line's most repeated field.
    """
    sets = sets.withColumn("_key", F.concat("_prefix", F.array("_last.x")))
    bound = F.sum(F.col("_last.w") * F.pow(F.col("_most").cast("double"), F.lit(float(n - size))))
    common = cut_lineage(sets.groupBy("_key").agg(bound.alias("_bound")).where(F.col("_bound") >= least).select("_key"))
    return join_small(sets, common, "_key", "left_semi").drop("_key")


def _one_more(sets: DataFrame) -> DataFrame:
    """Join the sets of each line that differ in their last field alone to sets with one more field."""
    alike = sets.groupBy("_line", "_most", "_prefix").agg(F.array_sort(F.collect_list("_last")).alias("_lasts"))
    firsts = alike.select("_line", "_most", "_prefix", "_lasts", F.posexplode("_lasts").alias("_at", "_a"))
    pairs = firsts.select("_line", "_most", "_prefix", "_a", F.explode(F.slice("_lasts", F.col("_at") + 1, F.size("_lasts"))).alias("_b"))
    again = F.col("_a.x") == F.col("_b.x")
    m = F.when(again, F.col("_a.m") + 1).otherwise(F.lit(1).cast("long"))
    # Choosing m of c equal fields: each further one multiplies the ways by what is left and divides them by m.
    ways = F.when(again, F.expr("_a.w * (_a.c - _a.m) div (_a.m + 1)")).otherwise(F.col("_a.w") * F.col("_b.c"))
    last = F.struct(F.col("_b.x").alias("x"), F.col("_b.c").alias("c"), m.alias("m"), ways.alias("w"))
    return pairs.where(~again | (F.col("_a.c") > F.col("_a.m"))).select(
        "_line", "_most", F.concat("_prefix", F.array("_a.x")).alias("_prefix"), last.alias("_last"))


def raw_itemsets(lines: DataFrame, n: int, min_support: float, total: int, fields: str = "fields") -> DataFrame:
    """Sets of ``n`` fields counted by position, so that repeated fields count again: itemset, freq, support.

    ``[a, a, b]`` holds ``(a, b)`` twice.  Above one field, sets of empty fields alone are left
    out.  ``support`` is ``freq / total`` and may exceed 1.

    A line keeps each field once, with its count, and sets grow by one field at a time from
    those that can still be frequent.
    """
    least = _min_freq(min_support, total) if total > 0 else 1
    lines = cut_lineage(lines.select(F.monotonically_increasing_id().alias("_line"), F.col(fields).alias("_f")))
    held = lines.select("_line", F.explode("_f").alias("x")).groupBy("_line", "x").agg(F.count("*").alias("c"))
    # ``_last`` is the last field of a set, its count in the line and in the set, and the set's occurrences in the line.
    last = F.struct("x", "c", F.lit(1).cast("long").alias("m"), F.col("c").alias("w"))
    sets = held.groupBy("_line").agg(F.max("c").alias("_most"), F.collect_list(last).alias("_lasts")).select(
        "_line", "_most", F.array().cast("array<string>").alias("_prefix"), F.explode("_lasts").alias("_last"))
    for size in range(1, n):
        sets = _one_more(_common_sets(sets, size, n, least))
    counts = sets.groupBy(F.concat("_prefix", F.array("_last.x")).alias("itemset")).agg(F.sum("_last.w").alias("freq"))
    if n > 1:
        counts = counts.where(F.exists("itemset", lambda x: x != ""))
    support = F.col("freq").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("itemset", "freq", support.alias("support")).where(F.col("support") >= F.lit(float(min_support)))
