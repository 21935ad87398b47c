"""Rules, raw itemsets, file keywords and the choice of k, on made-up rows and on the tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from linework.operators import itemsets, text
from linework.plans import baskets
from linework.plans import text as text_jobs
from tests.conftest import assert_matches_sql


def basket_df(spark, rows):
    return spark.createDataFrame([(i, sorted(set(r))) for i, r in enumerate(rows)], "txn_id long, items array<string>")


def test_rules_include_both_limits(spark):
    rows = [["a", "b"]] * 2 + [["a"]] * 2 + [["b", "c"]] + [["a", "b", "c"]] + [["d"]] * 2
    got = {(tuple(r.antecedent), r.consequent): r for r in itemsets.association_rules(basket_df(spark, rows), 0.25, 0.6).collect()}
    # {b, c} is in exactly a quarter of the baskets; a is in five and with b in three of them.
    assert set(got) == {(("a",), "b"), (("b",), "a"), (("c",), "b")}
    rule = got[("a",), "b"]
    assert (rule.freq, rule.support, rule.confidence, rule.lift) == (3, 3 / 8, 3 / 5, (3 / 5) / (4 / 8))
    assert got[("b",), "a"].lift == pytest.approx(rule.lift)


def test_rules_and_raw_itemsets_of_tables_match_sql(spark, small, odd):
    for tables in (small, odd):
        assert_matches_sql(baskets.association_rules_job(spark, tables), tables, baskets.ASSOCIATION_RULES_SQL)
        assert_matches_sql(baskets.frequent_itemsets_raw_job(spark, tables), tables, baskets.FREQUENT_ITEMSETS_RAW_SQL)


def test_raw_itemsets_count_positions(spark, tmp_path):
    rng = random.Random(3)
    lines = [",".join(rng.choices(["a", "b", "", "A", " a", "rare"], [9, 5, 3, 2, 2, 1], k=rng.randint(0, 7))) for _ in range(60)] + ["", ",,", "x," * 9 + "x", "a,a,b"]
    table = spark.createDataFrame([(s,) for s in lines], "line string")
    for n, least, total in ((1, 0.05, 64), (2, 0.2, 64), (3, 0.5, 100), (3, 84 / 64, 64)):
        want = Counter()
        for line in lines:
            fields = line.split(",")
            while len(fields) > (0 if "," in line else 1) and fields[-1] == "":
                fields.pop()
            want.update(tuple(sorted(c)) for c in combinations(fields, n))
        want = {k: (f, f / total) for k, f in want.items() if f / total >= least and (n == 1 or set(k) != {""})}
        got = baskets.write_raw_itemsets(table, str(tmp_path / f"{n}-{total}-{least}"), n, least, total).collect()
        assert {tuple(r.itemset): (r.freq, r.support) for r in got} == want and want


def test_keywords_tie_when_scores_are_mathematically_equal(spark):
    # Eight files: "two" is in two of them (ln 4), "four" in four (ln 2); 2 ln 4 = 4 ln 2.
    rows = [("f1", "two", 2), ("f2", "two", 1), ("f1", "four", 4), *[(f"f{i}", "four", 1) for i in (2, 3, 4)], ("f1", "zeta", 1), ("f1", "alone", 3)]
    rows += [(f"f{i}", "all", 50) for i in range(1, 9)]
    got = text.keywords(spark.createDataFrame(rows, "file_name string, word string, n long"), "file_name", 3).collect()
    first = sorted((r.position, r.word) for r in got if r.file_name == "f1")
    assert first == [(1, "alone"), (2, "four"), (3, "two")]
    assert len({r.score for r in got if r.file_name == "f1" and r.word in ("two", "four")}) == 1
    for r in got:
        assert r.score == pytest.approx(r.n * math.log(8 / r.n_files))
    assert {r.file_name for r in got} == {"f1", "f2", "f3", "f4"}


def test_file_keywords_of_tables(spark, small):
    per_file = {}
    for r in text_jobs.word_counts_per_file(spark, small).where("word != ''").collect():
        per_file.setdefault(r.file_name, Counter())[r.word] = r.n
    files = Counter(w for c in per_file.values() for w in c)
    got = text_jobs.file_keywords_job(spark, small).collect()
    for name, counts in per_file.items():
        scores = {w: n * math.log(len(per_file) / files[w]) for w, n in counts.items() if files[w] < len(per_file)}
        best = sorted(scores, key=lambda w: (-round(scores[w], 9), w))[:10]
        assert [r.word for r in sorted((r for r in got if r.file_name == name), key=lambda r: r.position)] == best


def plain_choice(rows, largest):
    out = {k: 0 for k in range(1, largest + 1)}
    for i, label, x in rows:
        near = sorted((sum((Decimal(str(a)) - Decimal(str(b))) ** 2 for a, b in zip(x, y)), lab, j) for j, lab, y in rows if j % 5 != i % 5)
        for k in out:
            votes = Counter(lab for _, lab, _ in near[:k])
            out[k] += bool(votes) and min(votes, key=lambda v: (-votes[v], v)) == label
    return out


def test_raw_itemsets_of_a_line_with_many_repeats(spark):
    # 40 fields, 30 times each: 287 million choices of three positions, but only 11,480 different sets.
    line = [f"f{i:02d}" for i in range(40)] * 30
    got = itemsets.raw_itemsets(spark.createDataFrame([(line,), (["f00", "x"],)], "fields array<string>"), 3, 1.0, 2)
    freq = {tuple(r.itemset): r.freq for r in got.collect()}
    assert len(freq) == 11480
    assert freq["f00", "f01", "f02"] == 27000 and freq["f00", "f00", "f01"] == 435 * 30 and freq["f07", "f07", "f07"] == 4060
