"""Adjacency graphs, components and road closed-walk tests."""

from __future__ import annotations

import pytest

from linework.operators import graph as ops
from linework.plans import graphs, roads
from tests.conftest import assert_matches_sql, bag


def union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def adjacency_df(spark, rows):
    return spark.createDataFrame([(v, n) for v, n in rows], "vertex long, neighbours array<long>")


def components(spark, rows, tmp_path):
    adj = adjacency_df(spark, rows)
    labels = graphs.components_in(spark, ops.symmetric_edges(adj, loops_for_heads=False),
                                  ops.adjacency_vertices(adj), str(tmp_path))
    return {r.id: r.component for r in labels.collect()}


def test_classic_components(spark, tmp_path):
    rows = [(1, [2, 3]), (2, [1]), (3, [1, 4]), (4, [6, 3]), (5, [6]), (6, [4, 5]), (7, [])]
    assert components(spark, rows, tmp_path / "a") == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 7}
    assert components(spark, [(10, [9])], tmp_path / "b") == {10: 9, 9: 9}


def test_long_path_and_negative_ids(spark, tmp_path):
    rows = [(i, [i + 1]) for i in range(-5, 60)] + [(100, [101]), (102, [])]
    got = components(spark, rows, tmp_path)
    verts = {v for v, n in rows} | {x for _, n in rows for x in n}
    pairs = [(v, x) for v, n in rows for x in n]
    assert got == union_find(pairs, verts)


def test_components_job_matches_union_find_and_resumes(spark, medium, tmp_path):
    adj = graphs.parse_vertex_adjacency(spark, medium).collect()
    verts = {r.vertex for r in adj} | {x for r in adj for x in r.neighbours}
    want = union_find([(r.vertex, x) for r in adj for x in r.neighbours], verts)
    out = str(tmp_path / "cc")
    got = graphs.connected_components_job(spark, medium, out)
    assert {r.id: r.component for r in got.collect()} == want
    lines = {r.value for r in spark.read.text(f"{out}/text").collect()}
    assert lines == {f"({k},{v})" for k, v in want.items()}
    sizes = {r.component: r.n_vertices for r in graphs.component_sizes(spark, medium).collect()}
    assert sum(sizes.values()) == len(want) and set(sizes) == set(want.values())


@pytest.mark.parametrize("name", ["parse_vertex_adjacency", "undirected_edges", "graph_vertices", "min_label_round"])
def test_graph_queries_match_sql(spark, medium, odd, name):
    sql = {"parse_vertex_adjacency": graphs.ADJACENCY_SQL, "undirected_edges": graphs.UNDIRECTED_EDGES_SQL,
           "graph_vertices": graphs.GRAPH_VERTICES_SQL, "min_label_round": graphs.MIN_LABEL_ROUND_SQL}[name]
    for tables in (medium, odd):
        assert_matches_sql(getattr(graphs, name)(spark, tables), tables, sql)


def test_euler_examples(spark, tmp_path):
    def verdicts(edges):
        df = spark.createDataFrame(edges, "src long, dst long")
        labels = roads.road_components(spark, df)
        deg = ops.end_degrees(df)
        n_odd = roads.degree_parity(deg).first().n_odd
        n_comp = labels.select("component").distinct().count()
        return n_odd == 0, n_odd == 0 and n_comp <= 1

    assert verdicts([(1, 2), (2, 3), (3, 4), (4, 1)]) == (True, True)
    assert verdicts([(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)]) == (True, False)
    assert verdicts([(1, 2)]) == (False, False)
    assert verdicts([(1, 2), (1, 2)]) == (True, True)
    assert verdicts([(1, 1)]) == (True, True)


def test_road_queries(spark, medium, odd, tmp_path):
    for tables in (medium, odd):
        assert_matches_sql(roads.parse_road_edges(spark, tables), tables, roads.ROADS_SQL)
        assert_matches_sql(roads.road_degrees(spark, tables), tables, roads.ROAD_DEGREES_SQL)
        assert_matches_sql(roads.euler_circuit_job(spark, tables, str(tmp_path / str(len(tables)))), tables,
                           roads.EULER_CIRCUIT_SQL)
    edges = [(r.src, r.dst) for r in roads.parse_road_edges(spark, medium).collect()]
    verts = {x for e in edges for x in e}
    comp = union_find(edges, verts)
    strict = roads.euler_circuit_strict(spark, medium).first()
    deg = {}
    for a, b in edges:
        deg[a] = deg.get(a, 0) + 1
        deg[b] = deg.get(b, 0) + 1
    n_odd = sum(d % 2 for d in deg.values())
    assert (strict.n_odd, strict.connected) == (n_odd, len(set(comp.values())) <= 1)
    per = {r.component: r for r in roads.road_component_euler(spark, medium).collect()}
    assert set(per) == set(comp.values())
    for c, r in per.items():
        members = {v for v in verts if comp[v] == c}
        assert r.n_colleges == len(members)
        assert r.n_roads == sum(1 for a, _ in edges if a in members)
        assert r.n_odd == sum(deg[v] % 2 for v in members)


def test_components_with_a_hub_vertex(spark, tmp_path, monkeypatch):
    from linework.operators import joins

    monkeypatch.setattr(joins, "SKEW_MIN_ROWS", 0)
    # Vertex 1 is a neighbour of a third of all vertices; the rest form long paths.
    rows = [(v, [1, v + 1]) if v % 3 == 0 else (v, [v + 1]) for v in range(2, 400)] + [(500, [501]), (502, [])]
    got = components(spark, rows, tmp_path)
    verts = {v for v, n in rows} | {x for _, n in rows for x in n}
    assert got == union_find([(v, x) for v, n in rows for x in n], verts)


def test_propagation_and_snapshot_comparison(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src long, dst long")
    labels = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id long, component long")
    one = ops.propagate_min(edges, labels)
    assert bag(one.collect()) == bag([(1, 1), (2, 1), (3, 2)])
    two = ops.propagate_min(edges, one)
    assert bag(two.collect()) == bag([(1, 1), (2, 1), (3, 1)])
    cmp = ops.compare_snapshots(one, two, "id", "component").first()
    assert (cmp.n_rows, cmp.n_unchanged) == (3, 2)
    extra = two.unionByName(spark.createDataFrame([(4, 4)], "id long, component long"))
    cmp = ops.compare_snapshots(two, extra, "id", "component", tol=0.5).first()
    assert (cmp.n_rows, cmp.n_unchanged) == (4, 3)


def test_grouped_top_k(spark):
    from pyspark.sql import functions as F

    from linework.operators.ranking import top_k

    df = spark.createDataFrame([("a", 3, 1), ("a", 1, 2), ("a", 2, 3), ("b", 5, 4)], "g string, v int, id int")
    got = top_k(df, ["g"], [F.col("v").asc(), F.col("id").asc()], 2)
    assert bag((r.g, r.v, r.rank) for r in got.collect()) == bag([("a", 1, 1), ("a", 2, 2), ("b", 5, 1)])


def test_salted_paths_match_unsalted_results(spark, medium, monkeypatch):
    from linework.operators import joins

    plain = bag(roads.road_component_euler(spark, medium).collect())
    monkeypatch.setattr(joins, "SKEW_MIN_ROWS", 0)
    assert bag(roads.road_component_euler(spark, medium).collect()) == plain


def test_components_job_resumes_past_unfinished_folders(spark, small, tmp_path):
    want = {r.id: r.component for r in graphs.connected_components_job(spark, small, str(tmp_path / "full")).collect()}
    out = tmp_path / "stopped"
    for name in ("rounds/round-0001", "table", "text"):
        (out / name).mkdir(parents=True)
        (out / name / "part-00000").write_text("half a li")
    got = graphs.connected_components_job(spark, small, str(out))
    assert {r.id: r.component for r in got.collect()} == want
    lines = {r.line for r in graphs.component_tuple_export(spark, small, str(out)).collect()}
    assert lines == {f"({k},{v})" for k, v in want.items()}


def test_malformed_lines_are_set_aside_with_a_reason(spark, tmp_path):
    rows = [(1, "1 2"), (2, ""), (3, "1"), (4, "a b"), (5, None)]
    spark.createDataFrame(rows, "line_id long, line string").write.parquet(str(tmp_path / "road_lines.parquet"))
    assert [r.src for r in roads.parse_road_edges(spark, str(tmp_path), str(tmp_path / "out")).collect()] == [1]
    rejects = {r.id: r.reason for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()}
    assert set(rejects) == {2, 3, 4, 5} and all(rejects.values())
