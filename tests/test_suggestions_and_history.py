"""Loan histories, typos, basket suggestions and vector clusters, on made-up rows and on the tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from linework.operators.clusters import group_vectors
from linework.operators.matching import match_first_opened
from linework.operators.typos import likely_typos
from linework.plans import baskets, loans, text
from tests.conftest import assert_matches_sql


def replayed(entries):
    """Match loans one entry at a time: entry_id -> return_id."""
    ended, queues = {}, defaultdict(deque)
    for e in sorted(entries, key=lambda e: (e[4] is None, e[4] or 0, e[1], e[0])):
        queue = queues[e[2], e[3]]
        if e[1] == "R":
            ended[e[0]] = None
            queue.append(e[0])
        elif queue:
            ended[queue.popleft()] = e[0]
    return ended


def test_returns_end_the_oldest_open_loan(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("RS"), rng.choice(["Ada", "ada"]), rng.randint(1, 4), rng.choice([None, *range(40)])) for i in range(400)]
    table = spark.createDataFrame(rows, "entry_id long, side string, name string, book_id long, at int")
    order = [F.col("at").asc_nulls_last(), F.col("side").asc(), F.col("entry_id").asc()]
    got = match_first_opened(table, ["name", "book_id"], F.col("side") == "R", order, ["entry_id"]).collect()
    assert {r.opened.entry_id: r.closed and r.closed.entry_id for r in got} == replayed(rows)
    assert len(got) == sum(r[1] == "R" for r in rows)


def test_loan_history_of_tables(spark, small, odd):
    for tables in (small, odd):
        entries = [tuple(r) for r in loans.parse_loan_records(spark, tables).select("entry_id", "side", "name", "book_id", F.unix_micros("logged_at")).collect()]
        got = loans.loan_history_job(spark, tables).collect()
        assert {r.entry_id: r.return_id for r in got} == replayed(entries) and len(got) == sum(e[1] == "R" for e in entries)


def one_slip(word):
    letters = sorted(set("abz_" + word))
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + x + b[k:] for a, b in cuts for x in letters for k in (0, 1)} | {
        a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_typos_of_short_and_long_words(spark):
    rng = random.Random(8)
    counts = Counter({"abba": 100, "aabba": 10, "abbaz": 11, "baba": 100, "ab": 900, "abbbb": 1})
    for size in (4, 5, 6, 29, 30, 31, 32, 33, 34, 35, 90):
        word = "".join(rng.choices("ab", k=size))
        counts[word] = max(counts[word], 50)
        for near in rng.sample(sorted(one_slip(word)), 12):
            counts[near] = max(counts[near], rng.choice([1, 5, 6, 70]))
    want = {}
    for word, n in counts.items():
        near = [(-counts[w], w) for w in counts if w != word and abs(len(w) - len(word)) < 2 and counts[w] >= 10 * n and word in one_slip(w)]
        if len(word) >= 5 and near:
            want[word] = (n, min(near)[1], -min(near)[0])
    got = likely_typos(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.correction, r.n_correction) for r in got} == want and len(want) > 40


def test_typos_and_suggestions_of_tables_match_sql(spark, small, odd):
    for tables in (small, odd):
        assert_matches_sql(text.likely_typos_job(spark, tables), tables, text.LIKELY_TYPOS_SQL)
        assert_matches_sql(baskets.basket_suggestions_job(spark, tables), tables, baskets.BASKET_SUGGESTIONS_SQL)


def assert_cluster_laws(rows, features, k):
    x = np.array([features[r.id] for r in rows])
    cluster, distance = np.array([r.cluster for r in rows]), np.array([r.distance for r in rows])
    assert set(cluster) <= set(range(k))
    centres = np.array([x[cluster == c].mean(axis=0) for c in sorted(set(cluster))])
    every = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert np.allclose(distance, every[np.arange(len(x)), np.searchsorted(sorted(set(cluster)), cluster)], atol=1e-6)
    assert (distance <= 1.01 * every.min(axis=1) + 1e-6).all()
    assert len({(tuple(f), c) for f, c in zip(x.tolist(), cluster)}) == len({tuple(f) for f in x.tolist()})
    return float((distance**2).sum())


def test_clusters_of_separate_clouds(spark):
    rng = np.random.default_rng(6)
    clouds = rng.uniform(-50, 50, (5, 2))
    x = np.round(clouds[np.arange(500) % 5] + rng.normal(0, 1, (500, 2)), 1)
    table = spark.createDataFrame([(i, f) for i, f in enumerate(x.tolist())], "id long, features array<double>")
    cost = assert_cluster_laws(group_vectors(table, 5, 2).collect(), x, 5)
    own = sum(((x[i::5] - x[i::5].mean(axis=0)) ** 2).sum() for i in range(5))
    assert cost <= 1.1 * own
    assert group_vectors(table.where("false"), 5, 2).count() == 0
    assert {r.distance for r in group_vectors(table.limit(3), 5, 2).collect()} == {0.0}
