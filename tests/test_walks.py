"""Road trips, nearest hubs and bounded closures on small made-up graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

from linework.operators import graph as ops
from linework.operators import trails as trail_ops
from linework.operators.closure import transitive_closure
from linework.operators.distances import nearest_sources
from linework.operators.ordering import numbered
from linework.plans import graphs, kinship, roads


def check_trips(lines: dict, rows) -> None:
    """``lines`` maps line ids to the two ends of valid roads."""
    assert sorted(r.line_id for r in rows) == sorted(lines)
    trips = defaultdict(list)
    for r in rows:
        assert sorted((r.from_id, r.to_id)) == sorted(lines[r.line_id])
        trips[r.trip].append(r)
    degree, group = Counter(), {}
    for a, b in lines.values():
        degree[a] += 1
        degree[b] += 1
    beside = defaultdict(set)
    for a, b in lines.values():
        beside[a].add(b)
        beside[b].add(a)
    for v in beside:
        if v not in group:
            group[v], todo = v, [v]
            while todo:
                new = [w for w in beside[todo.pop()] if w not in group]
                group.update(dict.fromkeys(new, v))
                todo += new
    odd = Counter(group[v] for v, d in degree.items() if d % 2)
    found = Counter()
    for trip in trips.values():
        trip.sort(key=lambda r: r.step)
        assert [r.step for r in trip] == list(range(1, len(trip) + 1))
        assert all(a.to_id == b.from_id for a, b in zip(trip, trip[1:]))
        home = group[trip[0].from_id]
        found[home] += 1
        assert odd[home] or trip[0].from_id == trip[-1].to_id
    assert found == {c: odd[c] // 2 or 1 for c in set(group.values())}


def road_table(spark, tmp_path, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(str(tmp_path / "road_lines.parquet"))
    return str(tmp_path)


def test_trips_keep_their_laws_on_loops_repeats_and_components(spark, tmp_path):
    rng = random.Random(4)
    pairs = [(1, 1), (2, 3), (3, 2), (4, 5), (5, 5), (5, 5), (6, 7), (7, 8), (8, 6), (8, 9), (9, 10), (10, 8)]
    # A chain of triangles that touch in one college each, and a dense part with many odd colleges.
    pairs += [p for i in range(100, 160, 2) for p in ((i, i + 1), (i + 1, i + 2), (i + 2, i))]
    pairs += [(rng.randint(1000, 1030), rng.randint(1000, 1060)) for _ in range(300)] + [(-5, 1 << 40)]
    lines = [f"{a} {b}" for a, b in pairs] + ["", "1", "1 2 3", "a b", None]
    rows = roads.road_trips_job(spark, road_table(spark, tmp_path, lines), str(tmp_path / "out")).collect()
    check_trips(dict(enumerate(pairs)), rows)
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == 5


def test_trips_over_tables(spark, small, tmp_path):
    valid = {r.line_id: (r.src, r.dst) for r in roads.parse_road_edges(spark, small).collect()}
    check_trips(valid, roads.road_trips_job(spark, small).collect())
    assert roads.road_trips_job(spark, road_table(spark, tmp_path, ["x"])).count() == 0


def plain_distances(edges, vertices, hubs):
    beside = defaultdict(set)
    for a, b in edges:
        beside[a].add(b)
        beside[b].add(a)
    found = {v: (None, None) for v in vertices}
    for hub in sorted(hubs & set(vertices), reverse=True):
        hops, todo = {hub: 0}, deque([hub])
        while todo:
            v = todo.popleft()
            for w in beside[v] - hops.keys():
                hops[w] = hops[v] + 1
                todo.append(w)
        for v, d in hops.items():
            if found[v][1] is None or d <= found[v][1]:
                found[v] = (hub, d)
    return found


def test_nearest_source_on_a_long_path_and_out_of_reach(spark):
    path = [(i, i + 1) for i in range(400)] + [(500, 501), (502, 502)]
    both = path + [(b, a) for a, b in path]
    vertices = sorted({v for e in path for v in e})
    got = nearest_sources(spark.createDataFrame(both, "src long, dst long").coalesce(1), spark.createDataFrame([(v,) for v in vertices], "id long").coalesce(1),
                          spark.createDataFrame([(60,), (200,), (340,), (999,)], "id long"))
    assert {r.id: (r.source, r.hops) for r in got.collect()} == plain_distances(path, vertices, {60, 200, 340})


def test_nearest_hubs_of_tables(spark, medium, odd):
    for tables in (medium, odd):
        lines = graphs.parse_vertex_adjacency(spark, tables).collect()
        edges = [(r.vertex, n) for r in lines for n in r.neighbours]
        want = plain_distances(edges, {v for e in edges for v in e} | {r.vertex for r in lines}, set(range(1, 10)))
        assert {r.id: (r.hub, r.hops) for r in graphs.nearest_hub_job(spark, tables).collect()} == want


def test_bounded_closure_is_the_closure_up_to_that_depth(spark, small):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(40)] + [(40, 30), (7, 7)] + [(rng.randint(50, 80), rng.randint(50, 80)) for _ in range(45)]
    table = spark.createDataFrame([(str(a), str(b)) for a, b in edges + edges[:5]], "child string, parent string")
    above, want = defaultdict(set), {}
    for a, b in edges:
        above[str(a)].add(str(b))
    for v in list(above):
        todo = deque((p, 1) for p in above[v])
        while todo:
            p, d = todo.popleft()
            if (v, p) not in want:
                want[v, p] = d
                todo += [(q, d + 1) for q in above[p]]
    for limit in (None, 0, 1, 2, 5, 8, 11):
        got = {(r.descendant, r.ancestor): r.depth for r in transitive_closure(table, max_depth=limit).collect()}
        assert got == {k: d for k, d in want.items() if limit is None or d <= limit}
    every = kinship.transitive_closure_bounded(spark, small)
    assert kinship.transitive_closure_bounded(spark, small, generations=3).count() == every.where("depth <= 3").count()


def test_rows_are_numbered_in_order(spark):
    rows = numbered(spark.createDataFrame([(5,)] * 50 + [(3,), (9,)], "v long").repartition(5), "v").orderBy("n").collect()
    assert [(r.v, r.n) for r in rows] == [(v, i) for i, v in enumerate([3] + [5] * 50 + [9])]


def test_one_exchange_joins_a_long_trail_with_all_short_ones_it_meets(spark, monkeypatch):
    # Trail 0 passes 60 vertices; each has a loop of its own, which meets no other trail.
    rows = [(v, 4 * v, 4 * v + 3, 0) for v in range(60)] + [(v, 1000 + 2 * v, 1001 + 2 * v, v + 1) for v in range(60)]
    exchanges, exchange = [], trail_ops._exchange
    monkeypatch.setattr(trail_ops, "_exchange", lambda *args: exchanges.append(1) or exchange(*args))
    merged = trail_ops.merge_trails(spark.createDataFrame(rows, "vertex long, a long, b long, trail long")).collect()
    assert len(exchanges) == 1 and {r.trail for r in merged} == {0}
    assert sorted(e for r in merged for e in (r.a, r.b)) == sorted(e for r in rows for e in r[1:3])
