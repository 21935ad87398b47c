"""Family trees: grandparents, ancestor closure and their summaries.

``kinship_lines`` hold ``child parent`` lines with header lines anywhere.
All jobs work on the set of distinct (child, parent) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.closure import transitive_closure
from linework.operators.relational import two_hop
from linework.plans.common import output_folder, quarantine, store
from linework.session import cut_lineage
from linework.sources import parse
from linework.sources.tables import load_table
from linework.sources.text import delimited, write_lines


def parse_kinship_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed pairs: line_id, file_name, child, parent (header lines skipped); the other lines go to ``<output_dir>/rejects``."""
    return quarantine(spark, parse.parse_kinship_pairs(load_table(spark, tables_dir, "kinship_lines")), "parse_kinship_pairs", output_dir)


def kinship_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct (child, parent) pairs, stored once in the checkpoint folder.

    Every job here reads them several times (hot-key detection and both sides
    of a self-join), so they are computed once and read back.
    """
    return cut_lineage(parse.parse_kinship_pairs(load_table(spark, tables_dir, "kinship_lines")).valid.select("child", "parent").distinct())


def grandparent_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_hop(kinship_pairs(spark, tables_dir))


def grandparent_pairs_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per two-step path, written as ``grandchild<TAB>grandparent`` lines."""
    out = output_folder(spark, "grandparent_pairs", output_dir)
    paths = store(grandparent_paths(spark, tables_dir), f"{out}/table")
    write_lines(paths, delimited(["grandchild", "grandparent"], "\t"), f"{out}/text")
    return paths


def distinct_grandparent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grandparent_paths(spark, tables_dir).distinct()


def grandparent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grandparent: distinct grandchildren and two-step paths.

    Paths are first counted per (grandparent, grandchild), so the distinct
    count needs no second pass over the paths.
    """
    per_pair = grandparent_paths(spark, tables_dir).groupBy("grandparent", "grandchild").agg(
        F.count("*").alias("_paths")
    )
    return per_pair.groupBy("grandparent").agg(
        F.count("*").alias("n_grandchildren"), F.sum("_paths").cast("bigint").alias("n_paths")
    )


def ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (descendant, ancestor) pair with the shortest number of generations."""
    return transitive_closure(kinship_pairs(spark, tables_dir))


def transitive_closure_bounded(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                               generations: int | None = None) -> DataFrame:
    """Ancestors up to ``generations`` back (all by default), stored as a table: descendant, ancestor, depth."""
    out = output_folder(spark, "transitive_closure", output_dir)
    return store(transitive_closure(kinship_pairs(spark, tables_dir), max_depth=generations), f"{out}/table")


def ancestor_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person with a parent: number of ancestors and deepest generation."""
    return ancestor_closure(spark, tables_dir).groupBy(F.col("descendant").alias("person")).agg(
        F.count("*").alias("n_ancestors"), F.max("depth").cast("int").alias("max_depth")
    )


KINSHIP_PAIRS_SQL = """
WITH f AS (SELECT line_id, file_name,
                  regexp_split_to_array(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f
           FROM kinship_lines)
SELECT line_id, file_name, f[1] AS child, f[2] AS parent FROM f WHERE f[1] <> 'child' AND len(f) = 2
"""

GRANDPARENT_PATHS_SQL = f"""
WITH p AS (SELECT DISTINCT child, parent FROM ({KINSHIP_PAIRS_SQL}))
SELECT a.child AS grandchild, b.parent AS grandparent FROM p a JOIN p b ON a.parent = b.child
"""

DISTINCT_GRANDPARENT_PAIRS_SQL = f"SELECT DISTINCT * FROM ({GRANDPARENT_PATHS_SQL})"

GRANDPARENT_COUNTS_SQL = f"""
SELECT grandparent, count(DISTINCT grandchild)::BIGINT AS n_grandchildren, count(*)::BIGINT AS n_paths
FROM ({GRANDPARENT_PATHS_SQL}) GROUP BY grandparent
"""

ANCESTOR_CLOSURE_SQL = f"""
WITH RECURSIVE p AS (SELECT DISTINCT child, parent FROM ({KINSHIP_PAIRS_SQL})),
walk(descendant, ancestor, depth) USING KEY (descendant, ancestor) AS (
  SELECT child, parent, 1 FROM p
  UNION
  SELECT w.descendant, p.parent, w.depth + 1
  FROM walk w JOIN p ON w.ancestor = p.child
  LEFT JOIN recurring.walk k ON k.descendant = w.descendant AND k.ancestor = p.parent
  WHERE k.descendant IS NULL
)
SELECT descendant, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""

ANCESTOR_DEPTH_PROFILE_SQL = f"""
SELECT descendant AS person, count(*)::BIGINT AS n_ancestors, max(depth) AS max_depth
FROM ({ANCESTOR_CLOSURE_SQL}) GROUP BY 1
"""


def reversed_kinship_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed both ways, ``a b`` and ``b a``: each a two-cycle, so a bad record.

    One row per unordered pair: person_a (the smaller name in binary order),
    person_b.  A self-pair ``a a`` counts as reversed with itself.
    """
    pairs = kinship_pairs(spark, tables_dir)
    flipped = pairs.select(F.col("parent").alias("child"), F.col("child").alias("parent"))
    both = pairs.join(flipped, ["child", "parent"], "left_semi")
    return both.where(F.col("child") <= F.col("parent")).select(
        F.col("child").alias("person_a"), F.col("parent").alias("person_b"))


REVERSED_KINSHIP_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT child, parent FROM ({KINSHIP_PAIRS_SQL}))
SELECT a.child AS person_a, a.parent AS person_b FROM p a JOIN p b ON a.child = b.parent AND a.parent = b.child
WHERE a.child <= a.parent
"""
