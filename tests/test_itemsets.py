"""Basket parsing, item combinations and frequent itemsets."""

from __future__ import annotations

from itertools import combinations as py_combinations

import pytest
from pyspark.sql import functions as F

from linework.operators import itemsets as ops
from linework.plans import baskets
from linework.sources.parse import basket_items, parse_baskets
from tests.conftest import assert_matches_sql, bag, duck


def baskets_df(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "txn_id bigint, items array<string>")


CLASSIC_BASKETS = [
    ["crackers", "bread", "banana"], ["crackers", "coke", "butter", "coffee"], ["crackers", "bread"],
    ["crackers", "bread"], ["crackers", "bread", "coffee"], ["butter", "coke"],
    ["butter", "coke", "bread", "crackers"],
]


def test_classic_frequent_pairs(spark):
    df = baskets_df(spark, [sorted(b) for b in CLASSIC_BASKETS])
    got = ops.itemset_support(df, 2, total=7, min_support=0.5).collect()
    assert [(r.itemset, r.freq) for r in got] == [(["bread", "crackers"], 5)]
    singles = ops.itemset_support(df, 1, total=7, min_support=0.5).collect()
    assert bag(r.itemset for r in singles) == bag([["bread"], ["crackers"]])
    assert ops.itemset_support(df, 3, total=7, min_support=0.5).count() == 0


def test_support_boundary_is_inclusive(spark):
    rows = [["x", "y"] if i < 7 else ["y"] for i in range(100)]
    got = ops.itemset_support(baskets_df(spark, rows), 1, min_support=0.07).collect()
    assert bag(r.itemset for r in got) == bag([["x"], ["y"]])


def test_combinations_by_position(spark):
    df = spark.createDataFrame([(["a", "a", "b"],), (["c"],), ([],), (["a", "b", "c", "d"],)], "items array<string>")
    got = df.select(ops.combinations(F.col("items"), 2).alias("c"), ops.combinations(F.col("items"), 3).alias("t")).collect()
    assert got[0].c == [["a", "a"], ["a", "b"], ["a", "b"]]
    assert got[1].c == [] and got[2].c == []
    assert got[3].t == [list(t) for t in py_combinations("abcd", 3)]


def test_basket_fields_follow_split_rules(spark):
    lines = ["a,,b", "", ",,,", "a,b,", " a,A,a", "x, "]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r.f for r in df.select(basket_items(F.col("line")).alias("f")).collect()]
    assert got == [["a", "", "b"], [""], [], ["a", "b"], [" a", "A", "a"], ["x", " "]]


@pytest.mark.parametrize("name", ["parse_baskets", "basket_item_combinations", "itemset_support", "item_baskets_raw_count"])
def test_basket_queries_match_sql(spark, medium, odd, name):
    sql = {"parse_baskets": baskets.PARSE_BASKETS_SQL, "basket_item_combinations": baskets.BASKET_PAIRS_SQL,
           "itemset_support": baskets.ITEMSET_SUPPORT_SQL, "item_baskets_raw_count": baskets.ITEM_BASKETS_RAW_COUNT_SQL}[name]
    for tables in (medium, odd):
        assert_matches_sql(getattr(baskets, name)(spark, tables), tables, sql)


def test_frequent_job_and_levels(spark, medium, tmp_path):
    out = str(tmp_path / "fi")
    got = baskets.frequent_itemsets_job(spark, medium, out)
    assert_matches_sql(got, medium, baskets.FREQUENT_ITEMSETS_SQL)
    assert spark.read.text(f"{out}/text").count() == got.count()
    levels = baskets.frequent_itemsets_levels(spark, medium)
    # Brute force over all subsets of each basket, without pruning.
    rows = [r.items for r in baskets.parse_baskets(spark, medium).collect()]
    total = len(rows)
    want = []
    for n, s in baskets.LEVEL_THRESHOLDS:
        counts = {}
        for items in rows:
            for c in py_combinations(items, n):
                counts[c] = counts.get(c, 0) + 1
        want += [(n, list(c), f, f / total) for c, f in counts.items() if f / total >= s]
    assert bag(levels.collect()) == bag(want)


def test_approx_frequent_items(spark, medium):
    got = {r.item: r.support_estimate for r in baskets.approx_frequent_items(spark, medium).collect()}
    _, rows = duck(medium, f"SELECT unnest(items) AS item, count(*) FROM ({baskets.BASKETS_SQL}) GROUP BY 1")
    total = baskets.parse_baskets(spark, medium).count()
    exact = {i: c / total for i, c in rows}
    assert {i for i, s in exact.items() if s >= 0.055} <= set(got)
    assert all(exact[i] >= 0.045 and abs(exact[i] - s) <= 0.005 for i, s in got.items())


def test_apriori_pruning_keeps_every_frequent_triple(spark, monkeypatch):
    import random

    from linework.operators import itemsets
    from linework.operators.itemsets import itemset_support

    monkeypatch.setattr(itemsets, "APRIORI_MIN_SUBSETS", 0)

    rnd = random.Random(3)
    # Random baskets over a skewed item list, a few of them very large.
    names = [f"i{j:02d}" for j in range(30)]
    rows = []
    for t in range(400):
        size = 25 if t % 50 == 0 else rnd.randint(1, 6)
        rows.append(sorted({names[min(int(rnd.expovariate(0.15)), 29)] for _ in range(size)}))
    df = baskets_df(spark, rows)
    for s in (0.01, 0.03):
        got = itemset_support(df, 3, min_support=s).collect()
        counts = {}
        for items in rows:
            for c in py_combinations(items, 3):
                counts[c] = counts.get(c, 0) + 1
        want = [(list(c), f, f / len(rows)) for c, f in counts.items() if f / len(rows) >= s]
        assert bag(got) == bag(want)


def test_subset_count(spark):
    from linework.operators.itemsets import subset_count

    df = baskets_df(spark, [["a", "b", "c", "d"], ["a"], [], ["a", "b", "c"]])
    assert subset_count(df, 3) == 4 + 1
    assert subset_count(df, 2) == 6 + 3


def test_explode_combinations_matches_positions(spark):
    from linework.operators.itemsets import explode_combinations

    rows = [(1, ["a", "a", "b"]), (2, ["c"]), (3, []), (4, ["a", "b", "c", "d", "e"])]
    df = spark.createDataFrame(rows, "txn_id long, items array<string>")
    for n in (1, 2, 3):
        got = bag((r.txn_id, r.itemset) for r in explode_combinations(df, n, keep=("txn_id",)).collect())
        want = bag((t, list(c)) for t, items in rows for c in py_combinations(items, n))
        assert got == want
