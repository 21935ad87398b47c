"""Rank join, PageRank rounds, resume and the link reports."""

from __future__ import annotations

import pytest

from linework.operators import pagerank as pr
from tests.conftest import bag


def links_ranks(spark, links, ranks):
    l = spark.createDataFrame(list(links.items()), "page string, links array<string>")
    r = spark.createDataFrame(list(ranks.items()), "page string, rank double")
    return l, r


def run(spark, links, ranks, max_rounds=20):
    l, r = links_ranks(spark, links, ranks)
    graph = pr.initial_graph(l, r)
    n = graph.count()
    state = pr.iterate(graph, n, max_rounds=max_rounds)
    return {row.page: row.rank for row in state.graph.collect()}, state


def test_classic_pagerank_example(spark):
    links = {"A": ["B", "D"], "B": ["C"], "C": ["A", "B"], "D": ["B", "C"]}
    ranks = {p: 1.0 for p in links}
    got, state = run(spark, links, ranks)
    want = {"A": 0.21436248817266176, "B": 0.3633209225962085, "C": 0.40833002013844744, "D": 0.1302651623462253}
    assert state.rounds == 20 and not state.converged
    for p, v in want.items():
        assert abs(got[p] - v) < 1e-12


def test_dangling_target_and_early_stop(spark):
    got, state = run(spark, {"A": ["B"]}, {"A": 1.0, "B": 1.0}, max_rounds=1)
    assert got == pytest.approx({"A": 0.075, "B": 0.925})
    got, state = run(spark, {"A": ["B"]}, {"A": 1.0, "B": 1.0})
    assert got == pytest.approx({"A": 0.075, "B": 0.13875}) and state.rounds == 3 and state.converged


def test_rank_join_keeps_missing_sides(spark):
    l, r = links_ranks(spark, {"A": ["B"]}, {"B": 1.0})
    assert bag(pr.rank_join(l, r).collect()) == bag([("A", None, ["B"]), ("B", 1.0, [])])
    with pytest.raises(Exception, match="no initial rank"):
        pr.initial_graph(l, r).collect()


def _unfinished(path) -> None:
    """Leave what a stopped write leaves: a part file and no success marker."""
    path.mkdir(parents=True)
    (path / "part-00000").write_text("half a li")


def test_small_and_large_ranks_are_written_as_plain_decimals(spark):
    graph = spark.createDataFrame([("a", 0.0001, ["b"]), ("b", 12345678.0, []), ("c", 0.15, [])], "page string, rank double, links array<string>")
    lines = [r[0] for r in graph.select(pr.ranked_graph_line()).collect()]
    assert lines == ["a 0.0001 b", "b 12345678.0", "c 0.15"]
