"""Till baskets: item combinations, supports and frequent itemsets.

One basket per distinct ``txn_id``: its items are the distinct comma-separated
fields of the line, untrimmed and case-sensitive, sorted in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import itemsets as ops
from linework.plans.common import output_folder, store
from linework.session import cut_lineage, work_dir
from linework.sources import parse
from linework.sources.tables import load_table
from linework.sources.text import write_lines


def parse_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_id, store_code, items, n_items, sold_at; one row per transaction."""
    return parse.parse_baskets(load_table(spark, tables_dir, "basket_lines"))


def basket_item_combinations(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """One row per basket and ``n``-item combination: txn_id, itemset."""
    return ops.basket_combinations(parse_baskets(spark, tables_dir), n)


def itemset_support(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Every co-occurring ``n``-item set with freq and support, no threshold."""
    return ops.itemset_support(parse_baskets(spark, tables_dir), n)


def frequent_itemsets(spark: SparkSession, tables_dir: str, n: int = 2, min_support: float = 0.01) -> DataFrame:
    return ops.itemset_support(parse_baskets(spark, tables_dir), n, min_support=min_support)


def frequent_itemsets_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          n: int = 2, min_support: float = 0.01) -> DataFrame:
    """Frequent ``n``-item sets, each written as one comma-joined line."""
    out = output_folder(spark, "frequent_itemsets", output_dir)
    result = store(frequent_itemsets(spark, tables_dir, n, min_support), f"{out}/table")
    write_lines(result, F.array_join("itemset", ","), f"{out}/text")
    return result


# Support threshold per itemset size for the level-wise report.
LEVEL_THRESHOLDS = ((1, 0.05), (2, 0.01), (3, 0.002))


def frequent_itemsets_levels(spark: SparkSession, tables_dir: str,
                             levels: tuple[tuple[int, float], ...] = LEVEL_THRESHOLDS) -> DataFrame:
    """Frequent sets of several sizes, each with its own threshold: n, itemset, freq, support."""
    baskets = parse_baskets(spark, tables_dir).select("txn_id", "items").persist()
    try:
        total = ops.basket_total(baskets)
        parts = [
            store(
                ops.itemset_support(baskets, n, total, min_support=s).select(
                    F.lit(n).cast("int").alias("n"), "itemset", "freq", "support"
                ),
                work_dir(spark, f"itemset-level-{n}"),
            )
            for n, s in levels
        ]
    finally:
        baskets.unpersist()
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def item_baskets_raw_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs counted line by line: repeats of rows and of items count again."""
    lines = load_table(spark, tables_dir, "basket_lines")
    fields = lines.select(F.array_sort(parse.basket_items(F.col("line"))).alias("fields"))
    pairs = ops.explode_combinations(fields, 2, "fields")
    return pairs.groupBy("itemset").agg(F.count("*").alias("freq"))


def approx_frequent_items(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    """Items held by at least ``min_support`` of the baskets, with their support.

    Supports come from the partially aggregated item count and are exact, so
    they meet any stated error bound.
    """
    baskets = parse_baskets(spark, tables_dir)
    total = ops.basket_total(baskets)
    counts = ops.item_counts(baskets)
    support = F.col("freq").cast("double") / F.lit(float(max(total, 1)))
    return counts.select("item", support.alias("support_estimate")).where(
        F.col("support_estimate") >= F.lit(float(min_support))
    )


def association_rules_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Which items make another one likely: antecedent, consequent, freq, support, confidence, lift.

    Rules come from all frequent pairs and triples and are stored as a table.
    """
    out = output_folder(spark, "association_rules", output_dir)
    baskets = parse_baskets(spark, tables_dir).select("txn_id", "items")
    return store(ops.association_rules(cut_lineage(baskets), min_support, min_confidence), f"{out}/table")


def basket_suggestions_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Items to offer with each basket, by the rules of all baskets: txn_id, item, confidence."""
    out = output_folder(spark, "basket_suggestions", output_dir)
    baskets = cut_lineage(parse_baskets(spark, tables_dir).select("txn_id", "items"))
    rules = store(ops.association_rules(baskets, min_support, min_confidence), f"{out}/rules")
    return store(ops.suggestions(baskets, rules), f"{out}/table")


def frequent_itemsets_raw_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              n: int = 3, min_support: float = 0.002, total: int | None = None) -> DataFrame:
    """Sets of ``n`` fields, every row and every repeated field counted: itemset, freq, support.

    ``total`` is what counts are divided by, as given; by default the number of rows.  Each
    set is also written as one comma-joined line.
    """
    out = output_folder(spark, "frequent_itemsets_raw", output_dir)
    lines = load_table(spark, tables_dir, "basket_lines").select("line")
    return write_raw_itemsets(lines, out, n, min_support, total)


def write_raw_itemsets(lines: DataFrame, out: str, n: int, min_support: float, total: int | None = None) -> DataFrame:
    fields = lines.where("line is not null").select(parse.basket_items(F.col("line")).alias("fields"))
    result = store(ops.raw_itemsets(fields, n, min_support, lines.count() if total is None else total), f"{out}/table")
    write_lines(result, F.array_join("itemset", ","), f"{out}/text")
    return result


BASKETS_SQL = """
WITH b AS (SELECT DISTINCT ON (txn_id) * FROM basket_lines)
SELECT txn_id, store_code,
       list_sort(list_distinct(CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                                    ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)) AS items,
       sold_at::TIMESTAMP AS sold_at
FROM b
"""

PARSE_BASKETS_SQL = f"""
SELECT txn_id, store_code, items, CAST(len(items) AS INTEGER) AS n_items, sold_at FROM ({BASKETS_SQL})
"""

BASKET_PAIRS_SQL = f"""
WITH b AS ({BASKETS_SQL})
SELECT txn_id, [items[i], items[j]] AS itemset
FROM b, range(1, len(items) + 1) r1(i), range(1, len(items) + 1) r2(j) WHERE i < j
"""

ITEMSET_SUPPORT_SQL = f"""
SELECT itemset, count(*)::BIGINT AS freq,
       count(*)::DOUBLE / (SELECT count(DISTINCT txn_id) FROM basket_lines) AS support
FROM ({BASKET_PAIRS_SQL}) GROUP BY itemset
"""

FREQUENT_ITEMSETS_SQL = f"SELECT * FROM ({ITEMSET_SUPPORT_SQL}) WHERE support >= 0.01"

ASSOCIATION_RULES_SQL = f"""
WITH b AS MATERIALIZED ({BASKETS_SQL}), total AS (SELECT count(*)::DOUBLE AS total FROM b),
i AS (SELECT txn_id, unnest(items) AS item FROM b),
one AS (SELECT [item] AS s, count(*) AS f FROM i GROUP BY item HAVING count(*) / (FROM total) >= 0.005),
k AS MATERIALIZED (SELECT txn_id, item FROM i WHERE [item] IN (SELECT s FROM one)),
two AS (SELECT [a.item, b.item] AS s, count(*) AS f FROM k a JOIN k b ON a.txn_id = b.txn_id AND a.item < b.item
        GROUP BY a.item, b.item HAVING count(*) / (FROM total) >= 0.005),
three AS (SELECT [a.item, b.item, c.item] AS s, count(*) AS f
          FROM k a JOIN k b ON a.txn_id = b.txn_id AND a.item < b.item JOIN k c ON b.txn_id = c.txn_id AND b.item < c.item
          GROUP BY a.item, b.item, c.item HAVING count(*) / (FROM total) >= 0.005),
r AS (SELECT list_filter(s, lambda x: x <> c) AS antecedent, c AS consequent, f
      FROM (SELECT s, f, unnest(s) AS c FROM (FROM two UNION ALL FROM three)))
SELECT antecedent, consequent, r.f::BIGINT AS freq, r.f / total AS support, r.f / g.f AS confidence,
       (r.f / g.f) / (u.f / total) AS lift
FROM r JOIN (FROM one UNION ALL FROM two) g ON g.s = antecedent JOIN one u ON u.s = [consequent], total
WHERE r.f / g.f >= 0.2
"""

BASKET_SUGGESTIONS_SQL = f"""
WITH baskets AS ({BASKETS_SQL}), rules AS MATERIALIZED ({ASSOCIATION_RULES_SQL})
SELECT txn_id, consequent AS item, max(confidence) AS confidence
FROM baskets, rules WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY ALL
"""

FREQUENT_ITEMSETS_RAW_SQL = """
WITH f AS (SELECT row_number() OVER () AS id,
                  list_sort(CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS f
           FROM basket_lines),
p AS MATERIALIZED (SELECT id, unnest(f) AS x, generate_subscripts(f, 1) AS i FROM f),
-- A line whose most repeated field occurs c times holds no set more than c ^ 3 times.
c AS (SELECT id, x, count(*) AS c FROM p GROUP BY id, x),
w AS (SELECT x FROM c JOIN (SELECT id, max(c) ^ 3 AS w FROM c GROUP BY id) USING (id)
      GROUP BY x HAVING sum(w) >= 0.002 * (SELECT count(*) FROM basket_lines)),
k AS MATERIALIZED (SELECT * FROM p SEMI JOIN w USING (x))
SELECT [a.x, b.x, c.x] AS itemset, count(*)::BIGINT AS freq, count(*) / (SELECT count(*) FROM basket_lines) AS support
FROM k a JOIN k b ON a.id = b.id AND a.i < b.i JOIN k c ON b.id = c.id AND b.i < c.i
GROUP BY a.x, b.x, c.x HAVING count(*) / (SELECT count(*) FROM basket_lines) >= 0.002 AND (a.x, b.x, c.x) <> ('', '', '')
"""

ITEM_BASKETS_RAW_COUNT_SQL = """
WITH f AS (SELECT list_sort(CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS f
           FROM basket_lines)
SELECT [f[i], f[j]] AS itemset, count(*)::BIGINT AS freq
FROM f, range(1, len(f) + 1) r1(i), range(1, len(f) + 1) r2(j) WHERE i < j GROUP BY 1
"""
