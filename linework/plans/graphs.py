"""Undirected graphs given as adjacency lines: edges, vertices and components.

``adjacency_lines`` hold ``vertex<TAB>neighbour...`` lines of 64-bit ids; each
listed pair is an undirected edge and a vertex may head several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import graph as ops
from linework.operators.distances import nearest_sources
from linework.plans.common import output_folder, quarantine, store
from linework.session import cut_lineage
from linework.sources import files, parse
from linework.sources.tables import load_table
from linework.sources.text import tuple_line, write_lines


def parse_vertex_adjacency(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """line_id, vertex, neighbours for every valid adjacency line; the other lines go to ``<output_dir>/rejects``."""
    return quarantine(spark, parse.parse_vertex_adjacency(load_table(spark, tables_dir, "adjacency_lines")), "parse_vertex_adjacency", output_dir)


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symmetric (src, dst), with a self-loop for each line head."""
    return ops.symmetric_edges(parse.parse_vertex_adjacency(load_table(spark, tables_dir, "adjacency_lines")).valid)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex id: id, heads_line."""
    return ops.adjacency_vertices(parse.parse_vertex_adjacency(load_table(spark, tables_dir, "adjacency_lines")).valid)


def min_label_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of smallest-label propagation: id, label."""
    return ops.min_label_round(undirected_edges(spark, tables_dir), graph_vertices(spark, tables_dir))


def components_in(spark: SparkSession, edges: DataFrame, vertices: DataFrame, out: str) -> DataFrame:
    """Connected components with every round's edge set stored under ``out``.

    Rounds are stored as ``<out>/round-NNNN``; a later call on the same folder
    resumes from the last completed one.
    """
    def save(r: int, e: DataFrame) -> DataFrame:
        path = f"{out}/round-{r:04d}"
        saved = files.finished(spark, path)
        return spark.read.parquet(saved) if saved else store(e, files.free(spark, path))

    done = sorted(
        int(n[6:10]) for n in files.child_names(spark, out)
        if n.startswith("round-") and files.completed(spark, f"{out}/{n}")
    )
    start = (done[-1], spark.read.parquet(files.finished(spark, f"{out}/round-{done[-1]:04d}"))) if done else None
    return ops.connected_components(edges, vertices, save, start)


def connected_components_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Smallest-id component label per vertex, written as ``(id,component)`` lines.

    Returns id, component.  Rerun on the same folder after a stop, the job
    resumes from the last stored round, and writes the text if it is missing.
    """
    out = output_folder(spark, "connected_components", output_dir)
    table = files.finished(spark, f"{out}/table")
    if table:
        labels = spark.read.parquet(table)
    else:
        adjacency = parse.parse_vertex_adjacency(load_table(spark, tables_dir, "adjacency_lines")).valid
        edges = ops.symmetric_edges(adjacency, loops_for_heads=False)
        labels = components_in(spark, edges, ops.adjacency_vertices(adjacency), f"{out}/rounds")
        labels = store(labels, files.free(spark, f"{out}/table"))
    if not files.finished(spark, f"{out}/text"):
        write_lines(labels, tuple_line(F.col("id"), F.col("component")), files.free(spark, f"{out}/text"))
    return labels


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per component: component, n_vertices."""
    labels = connected_components_job(spark, tables_dir)
    return labels.groupBy("component").agg(F.count("*").alias("n_vertices"))


def component_tuple_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ``(id,component)`` lines of the component job, read back from its text output."""
    out = output_folder(spark, "component_tuples", output_dir)
    connected_components_job(spark, tables_dir, out)
    return spark.read.text(files.finished(spark, f"{out}/text")).select(F.col("value").alias("line"))


HUBS = tuple(range(1, 10))


def nearest_hub_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, hubs: tuple[int, ...] = HUBS) -> DataFrame:
    """Nearest of the ``hubs`` for every vertex, and how many edges away it is: id, hub, hops."""
    out = output_folder(spark, "nearest_hub", output_dir)
    adjacency = parse.parse_vertex_adjacency(load_table(spark, tables_dir, "adjacency_lines")).valid
    edges = ops.symmetric_edges(adjacency, loops_for_heads=False)
    sources = spark.createDataFrame([(h,) for h in hubs], "id long")
    nearest = nearest_sources(edges, cut_lineage(ops.adjacency_vertices(adjacency).select("id")), sources)
    return store(nearest.select("id", F.col("source").alias("hub"), "hops"), files.free(spark, f"{out}/table"))


ADJACENCY_SQL = """
WITH f AS (SELECT line_id, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS f FROM adjacency_lines)
SELECT line_id, CAST(f[1] AS BIGINT) AS vertex, list_transform(f[2:], lambda x: CAST(x AS BIGINT)) AS neighbours
FROM f WHERE len(f) > 0 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                         AND TRY_CAST(x AS BIGINT) IS NOT NULL))
"""

UNDIRECTED_EDGES_SQL = f"""
WITH a AS ({ADJACENCY_SQL}),
p AS (SELECT vertex AS src, unnest(neighbours) AS dst FROM a)
SELECT src, dst FROM p UNION SELECT dst, src FROM p UNION SELECT vertex, vertex FROM a
"""

GRAPH_VERTICES_SQL = f"""
WITH a AS ({ADJACENCY_SQL})
SELECT id, bool_or(head) AS heads_line FROM (
  SELECT vertex AS id, true AS head FROM a UNION ALL SELECT unnest(neighbours), false FROM a) GROUP BY id
"""

MIN_LABEL_ROUND_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}), e AS ({UNDIRECTED_EDGES_SQL})
SELECT v.id, least(v.id, coalesce(min(e.dst), v.id)) AS label FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({UNDIRECTED_EDGES_SQL}),
walk(id, label) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, w.label FROM walk w JOIN e ON e.src = w.id
)
SELECT id, min(label) AS component FROM walk GROUP BY id
"""
