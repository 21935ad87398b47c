"""Loan difference, two-hop pairs and ancestor closure."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from linework.operators.closure import transitive_closure
from linework.operators.relational import difference, two_hop
from linework.plans import kinship, loans
from tests.conftest import assert_matches_sql, bag


def test_difference_collapses_duplicates(spark):
    r = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "line string")
    s = spark.createDataFrame([("a",), (None,)], "line string")
    assert bag(difference(r, s).collect()) == [("b",)]


def test_classic_difference_example(spark):
    r = spark.createDataFrame([("Alice", 1), ("Bob", 2), ("Sam", 3), ("Alice", 7)], "name string, book_id long")
    s = spark.createDataFrame([("Alice", 1), ("Bob", 2), ("Alice", 7)], "name string, book_id long")
    assert bag(difference(r, s).collect()) == [("Sam", 3)]


def pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "child string, parent string")


def test_two_hop_examples(spark):
    ref = pairs_df(spark, [("Jack", "Philip"), ("Jack", "Jesse"), ("Philip", "Terry"), ("Philip", "Alma")])
    assert bag(two_hop(ref).collect()) == bag([("Jack", "Alma"), ("Jack", "Terry")])
    diamond = pairs_df(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")])
    assert bag(two_hop(diamond).collect()) == bag([("a", "d"), ("a", "d"), ("b", "e"), ("c", "e")])
    cycle = pairs_df(spark, [("a", "b"), ("b", "a")])
    assert bag(two_hop(cycle).collect()) == bag([("a", "a"), ("b", "b")])


def brute_closure(pairs):
    out = defaultdict(list)
    for c, p in set(pairs):
        out[c].append(p)
    result = {}
    for start in list(out):
        seen, queue = {}, deque((p, 1) for p in out[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((p, d + 1) for p in out.get(node, ()))
        for node, d in seen.items():
            result[(start, node)] = d
    return bag((a, b, d) for (a, b), d in result.items())


def test_closure_small_cases(spark):
    diamond = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")]
    got = bag(transitive_closure(pairs_df(spark, diamond)).collect())
    assert len(got) == 9 and ("a", "e", 3) in got
    assert got == brute_closure(diamond)
    cycle = [("a", "b"), ("b", "a")]
    assert bag(transitive_closure(pairs_df(spark, cycle)).collect()) == brute_closure(cycle)


def test_closure_matches_breadth_first_search(spark, small):
    pairs = [tuple(r) for r in kinship.kinship_pairs(spark, small).collect()]
    got = bag(kinship.ancestor_closure(spark, small).collect())
    assert got == brute_closure(pairs)


def test_closure_beyond_shared_ancestors(spark):
    # Made-up families: many people below two old ones, who have ancestors themselves and lie on cycles.
    rng = random.Random(5)
    pairs = [(f"p{i}", f"p{i + rng.randrange(1, 9)}") for i in range(60)] + [(f"p{i}", rng.choice(["old", "older"])) for i in range(0, 60, 4)]
    pairs += [("old", "older"), ("older", "p50"), ("old", "top0"), ("older", "top2")] + [(f"top{i}", f"top{i + 1}") for i in range(6)]
    edges = pairs_df(spark, pairs)
    every = brute_closure(pairs)
    assert bag(transitive_closure(edges, min_links=1).collect()) == every
    assert bag(transitive_closure(edges, max_depth=5, min_links=1).collect()) == [row for row in every if row[2] <= 5]


@pytest.mark.parametrize("name", ["outstanding_loans_per_student", "outstanding_loans_per_book", "parse_loan_records"])
def test_loan_queries_match_sql(spark, medium, odd, name):
    sql = {"outstanding_loans_per_student": loans.OUTSTANDING_LOANS_PER_STUDENT_SQL,
           "outstanding_loans_per_book": loans.OUTSTANDING_LOANS_PER_BOOK_SQL,
           "parse_loan_records": loans.PARSE_LOAN_RECORDS_SQL}[name]
    for tables in (medium, odd):
        assert_matches_sql(getattr(loans, name)(spark, tables), tables, sql)


def test_loan_difference_job_writes_lines(spark, odd, tmp_path):
    out = str(tmp_path / "loans")
    got = loans.loan_difference_job(spark, odd, out)
    assert_matches_sql(got, odd, loans.LOAN_DIFFERENCE_SQL)
    assert bag(spark.read.text(f"{out}/text").collect()) == bag(got.collect())


@pytest.mark.parametrize("name", ["parse_kinship_pairs", "distinct_grandparent_pairs", "grandparent_counts",
                                  "reversed_kinship_pairs"])
def test_kinship_queries_match_sql(spark, medium, name):
    sql = {"parse_kinship_pairs": kinship.KINSHIP_PAIRS_SQL,
           "reversed_kinship_pairs": kinship.REVERSED_KINSHIP_PAIRS_SQL,
           "distinct_grandparent_pairs": kinship.DISTINCT_GRANDPARENT_PAIRS_SQL,
           "grandparent_counts": kinship.GRANDPARENT_COUNTS_SQL}[name]
    assert_matches_sql(getattr(kinship, name)(spark, medium), medium, sql)


def test_grandparent_job_and_closure_sql(spark, small, tmp_path):
    got = kinship.grandparent_pairs_job(spark, small, str(tmp_path / "gp"))
    assert_matches_sql(got, small, kinship.GRANDPARENT_PATHS_SQL)
    assert_matches_sql(kinship.ancestor_closure(spark, small), small, kinship.ANCESTOR_CLOSURE_SQL)
    assert_matches_sql(kinship.ancestor_depth_profile(spark, small), small, kinship.ANCESTOR_DEPTH_PROFILE_SQL)


def test_hot_middle_node_is_salted_and_exact(spark, monkeypatch):
    from linework.operators import joins
    from linework.operators.joins import hot_keys

    monkeypatch.setattr(joins, "SKEW_MIN_ROWS", 0)
    # A third of all pairs share one parent, which also has parents of its own.
    pairs = [(f"c{i}", "root") for i in range(300)] + [("root", "g1"), ("root", "g2")]
    pairs += [(f"x{i}", f"c{i % 50}") for i in range(600)]
    df = pairs_df(spark, pairs)
    assert "root" in hot_keys(df, "parent")
    want = [(a, c) for a, b in pairs for b2, c in pairs if b == b2]
    assert bag(two_hop(df).collect()) == bag(want)
    assert bag(transitive_closure(df).collect()) == brute_closure(pairs)


def test_salted_two_hop_on_tables(spark, medium, monkeypatch):
    from linework.operators import joins

    monkeypatch.setattr(joins, "SKEW_MIN_ROWS", 0)
    pairs = kinship.kinship_pairs(spark, medium)
    assert joins.hot_keys(pairs, "parent")
    assert_matches_sql(kinship.distinct_grandparent_pairs(spark, medium), medium, kinship.DISTINCT_GRANDPARENT_PAIRS_SQL)
    assert_matches_sql(kinship.grandparent_counts(spark, medium), medium, kinship.GRANDPARENT_COUNTS_SQL)
