"""Roads between colleges: degrees and closed-walk (Euler circuit) tests.

``road_lines`` hold ``a b`` lines; every parsed line is one undirected road of
a multigraph, repeats and loops included.  A closed walk using every road
exactly once exists when every college has even degree and all colleges with
a road lie in one connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import graph as ops
from linework.operators.joins import hot_keys, salted_join
from linework.operators.trails import trails
from linework.plans.common import output_folder, quarantine, store
from linework.plans.graphs import components_in
from linework.session import cut_lineage, work_dir
from linework.sources import files, parse
from linework.sources.tables import load_table
from linework.sources.text import write_lines


def parse_road_edges(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """line_id, src, dst for every valid road line; the other lines go to ``<output_dir>/rejects``."""
    return quarantine(spark, parse.parse_road_edges(load_table(spark, tables_dir, "road_lines")), "parse_road_edges", output_dir)


def road_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road ends per college: id, degree."""
    return ops.end_degrees(parse.parse_road_edges(load_table(spark, tables_dir, "road_lines")).valid)


def degree_parity(degrees: DataFrame) -> DataFrame:
    """One row: n_odd, the number of vertices of odd degree."""
    return degrees.agg(F.count_if(F.col("degree") % 2 != 0).alias("n_odd"))


def euler_circuit_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Degree-parity test: n_odd and verdict (Yes when no college has odd degree).

    The verdict is also written as a one-line text file.  Connectivity is not
    tested here; ``euler_circuit_strict`` adds it.
    """
    out = output_folder(spark, "euler_circuit", output_dir)
    result = degree_parity(road_degrees(spark, tables_dir)).select(
        "n_odd", F.when(F.col("n_odd") == 0, "Yes").otherwise("No").alias("verdict")
    )
    result = store(result, f"{out}/table")
    write_lines(result.coalesce(1), F.col("verdict"), f"{out}/text")
    return result


def road_components(spark: SparkSession, roads: DataFrame) -> DataFrame:
    """Component label per college with at least one road: id, component."""
    edges = roads.select("src", "dst")
    colleges = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return components_in(spark, edges, colleges, work_dir(spark, "road-components"))


def euler_circuit_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_odd, all_even, connected and has_circuit for the whole road network."""
    roads = parse.parse_road_edges(load_table(spark, tables_dir, "road_lines")).valid
    return ops.euler_circuit(roads, road_components(spark, roads))


def road_component_euler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: component, n_colleges, n_roads, n_odd, has_circuit."""
    roads = parse.parse_road_edges(load_table(spark, tables_dir, "road_lines")).valid
    labels = road_components(spark, roads)
    per_college = ops.end_degrees(roads).join(labels, "id").groupBy("component").agg(
        F.count("*").alias("n_colleges"), F.count_if(F.col("degree") % 2 != 0).alias("n_odd")
    )
    # Hub colleges end a large share of all roads: salt them in the join.
    ends = roads.select("src")
    per_road = salted_join(ends, labels.withColumnRenamed("id", "src"), "src", hot_keys(ends, "src")).groupBy(
        "component").agg(F.count("*").alias("n_roads"))
    return per_college.join(per_road, "component").select(
        "component", "n_colleges", "n_roads", "n_odd", (F.col("n_odd") == 0).alias("has_circuit")
    )


def road_trips_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Trips that use every road once, as few as possible: line_id, trip, step, from_id, to_id.

    Each row is a road in the direction of travel.  Malformed lines go to
    ``<output_dir>/rejects``.
    """
    out = output_folder(spark, "road_trips", output_dir)
    roads = quarantine(spark, parse.parse_road_edges(load_table(spark, tables_dir, "road_lines")), "road_trips", out)
    roads = cut_lineage(roads.withColumn("road", F.monotonically_increasing_id()))

    def label(edges: DataFrame, vertices: DataFrame) -> DataFrame:
        return components_in(spark, edges, vertices, work_dir(spark, "trails"))

    steps = trails(roads, label).join(roads, "road")
    return store(steps.select(
        "line_id", "trip", "step",
        F.when(F.col("backwards"), F.col("dst")).otherwise(F.col("src")).alias("from_id"),
        F.when(F.col("backwards"), F.col("src")).otherwise(F.col("dst")).alias("to_id"),
    ), files.free(spark, f"{out}/table"))


ROADS_SQL = """
WITH f AS (SELECT line_id, regexp_split_to_array(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f
           FROM road_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM f
WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

ROAD_DEGREES_SQL = f"""
SELECT id, count(*)::BIGINT AS degree FROM (
  SELECT src AS id FROM ({ROADS_SQL}) UNION ALL SELECT dst FROM ({ROADS_SQL})) GROUP BY id
"""

EULER_CIRCUIT_SQL = f"""
SELECT count(*) FILTER (WHERE degree % 2 <> 0)::BIGINT AS n_odd,
       CASE WHEN count(*) FILTER (WHERE degree % 2 <> 0) = 0 THEN 'Yes' ELSE 'No' END AS verdict
FROM ({ROAD_DEGREES_SQL})
"""
