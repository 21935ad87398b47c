"""The classic examples run from text files to text files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linework.operators import graph, itemsets, pagerank, relational, text
from linework.sources import readers
from linework.sources.text import read_lines, write_delimited, write_tuples
from tests.conftest import bag


def put(tmp_path, name, lines, final_newline=False):
    path = os.path.join(tmp_path, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + ("\n" if final_newline else ""))
    return path


def read_back(spark, path):
    return sorted(r.line for r in read_lines(spark, path).collect())


def test_word_count_files(spark, tmp_path):
    src = put(tmp_path, "in", ["apple pen applepen pineapple pineapplepen boy cat dog boy cat", "dog cat dog dog."])
    counts = text.word_count(read_lines(spark, src))
    write_delimited(counts, str(tmp_path / "clean"), "\t")
    assert "dog\t4" in read_back(spark, str(tmp_path / "clean"))
    spaced = text.word_count(read_lines(spark, src), mode="space")
    write_tuples(spaced, "word", "n", str(tmp_path / "space"))
    assert "(dog.,1)" in read_back(spark, str(tmp_path / "space"))


def test_difference_files(spark, tmp_path):
    os.makedirs(tmp_path / "rel")
    put(tmp_path / "rel", "R", ["Alice\t1", "Bob\t2", "Sam\t3", "Alice\t7"])
    put(tmp_path / "rel", "S", ["Alice\t1", "Bob\t2", "Alice\t7"])
    lines = read_lines(spark, str(tmp_path / "rel"), with_source=True)
    r = lines.where(F.col("source") == "R").select("line")
    s = lines.where(F.col("source") == "S").select("line")
    out = str(tmp_path / "out")
    write_delimited(relational.difference(r, s), out)
    assert read_back(spark, out) == ["Sam\t3"]


def test_two_hop_files(spark, tmp_path):
    src = put(tmp_path, "in", ["child\tparent", "Jack Philip", "Jack Jesse", "Philip Terry", "Philip Alma"])
    pairs = readers.read_pairs(spark, src).withColumnRenamed("src", "child").withColumnRenamed("dst", "parent")
    out = str(tmp_path / "out")
    write_delimited(relational.two_hop(pairs), out)
    assert read_back(spark, out) == ["Jack\tAlma", "Jack\tTerry"]


def test_itemset_files(spark, tmp_path):
    src = put(tmp_path, "in", ["crackers,bread,banana", "crackers,coke,butter,coffee", "crackers,bread",
                               "crackers,bread", "crackers,bread,coffee", "butter,coke", "butter,coke,bread,crackers"])
    baskets = readers.read_baskets(spark, src)
    result = itemsets.itemset_support(baskets, 2, total=7, min_support=0.5)
    out = str(tmp_path / "out")
    write_delimited(result.select(F.array_join("itemset", ",").alias("s")), out)
    assert read_back(spark, out) == ["bread,crackers"]


def test_pagerank_files(spark, tmp_path):
    links = readers.read_page_links(spark, put(tmp_path, "pages", ["A B D", "B C", "C A B", "D B C"]))
    ranks = readers.read_ranks(spark, put(tmp_path, "ranks", ["A 1", "B 1", "C 1", "D 1"]))
    state = pagerank.pagerank(links, ranks)
    out = str(tmp_path / "out")
    state.graph.select(pagerank.ranked_graph_line().alias("v")).write.text(out)
    back = {r.page: r.rank for r in readers.read_ranked_graph(spark, out).collect()}
    assert back["A"] == pytest.approx(0.21436248817266176, abs=1e-12)
    assert back["D"] == pytest.approx(0.1302651623462253, abs=1e-12)


def test_components_and_euler_files(spark, tmp_path):
    adj = readers.read_adjacency(spark, put(tmp_path, "adj", ["1\t2\t3", "2\t1", "3\t1\t4", "4\t6\t3", "5\t6", "6\t4\t5", "7"]))
    labels = graph.min_label_round(graph.symmetric_edges(adj), graph.adjacency_vertices(adj))
    for _ in range(6):
        labels = graph.propagate_min(graph.symmetric_edges(adj), labels.withColumnRenamed("label", "component")
                                     if "label" in labels.columns else labels)
    out = str(tmp_path / "cc")
    write_tuples(labels, "id", "component", out)
    assert read_back(spark, out) == sorted([f"({i},1)" for i in range(1, 7)] + ["(7,7)"])
    roads = readers.read_pairs(spark, put(tmp_path, "roads", ["1 2", "2 3", "3 4", "4 1"]), header=None, id_type="long")
    comps = graph.adjacency_vertices(roads.select(F.col("src").alias("vertex"), F.array("dst").alias("neighbours")))
    verdict = graph.euler_circuit(roads, comps.select("id", F.lit(1).alias("component"))).first()
    assert verdict.all_even and verdict.has_circuit


def test_null_fields_fail_and_headers_skip_anywhere(spark, tmp_path):
    df = spark.createDataFrame([("a", None)], "k string, v string")
    with pytest.raises(Exception, match="NULL"):
        write_delimited(df, str(tmp_path / "bad"))
    src = put(tmp_path, "pairs", ["child parent", "a b", "child\tparent", "b  c ", "x"])
    got = bag(tuple(r) for r in readers.read_pairs(spark, src).collect())
    assert got == bag([("a", "b"), ("b", "c")])
