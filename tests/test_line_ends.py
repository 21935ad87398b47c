"""A line break inside a value is not the end of a field."""

from __future__ import annotations

import pytest

from linework.sources import parse


@pytest.mark.parametrize("parser, extra, bad", [
    (parse.parse_road_edges, {}, ["1 2\n", "1 2 \n", "1\n 2"]),
    (parse.parse_signed_points, {}, ["+1 1 2 3\n"]),
    (parse.parse_rank_lines, {}, ["p 1.5\n"]),
    (parse.parse_vertex_adjacency, {}, ["1\t2\n"]),
    (parse.parse_labelled_vectors, {"file_name": "query"}, ["1 " + "1 " * 7 + "1\n"]),
    (parse.parse_loan_records, {"file_name": "R", "entry_id": 1, "logged_at": None}, ["An Bo\t7\n", "An Bo\t7 \n"]),
])
def test_lines_with_a_break_at_the_end_are_set_aside(spark, parser, extra, bad):
    for line in bad:
        row = {"line_id": 1, "line": line, **extra}
        kinds = "line_id long, line string" + "".join(f", {c} {k}" for c, k in (("file_name", "string"), ("entry_id", "long"), ("logged_at", "timestamp")) if c in extra)
        for text, valid in ((line, 0), (line.replace("\n", ""), 1)):
            parsed = parser(spark.createDataFrame([{**row, "line": text}], kinds))
            assert (parsed.valid.count(), parsed.rejects.count()) == (valid, 1 - valid), repr(text)


def test_breaks_belong_to_names_and_items(spark):
    pairs = spark.createDataFrame([(1, "t", "a b\n"), (2, "t", "a b \n")], "line_id long, file_name string, line string")
    assert [(r.child, r.parent) for r in parse.parse_kinship_pairs(pairs).valid.collect()] == [("a", "b\n")]
    lines = spark.createDataFrame([(1, "a,,\n"), (2, ",,\n"), (3, ",,"), (4, "a,,")], "txn_id long, line string")
    baskets = lines.selectExpr("*", "null store_code", "null sold_at")
    got = {r.txn_id: r["items"] for r in parse.parse_baskets(baskets).collect()}
    assert got == {1: ["", "\n", "a"], 2: ["", "\n"], 3: [], 4: ["a"]}
