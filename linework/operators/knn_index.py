"""Exact nearest-neighbour search that avoids forming every (query, training) pair.

Training rows are grouped into cells around ``P`` pivot rows (each row joins
its nearest pivot) and, within a cell, by class: a *unit* is one (class,
cell) group, summarised by its row count, radius (largest distance from the
pivot) and bounding box.  Every row of a unit lies at least
``max(d(q, pivot) - radius, d(q, box))`` and at most ``d(q, pivot) + radius``
from a query ``q``; the pivots are training rows themselves, so their own
distances are real neighbour distances too.

* For the ``k`` nearest rows, ``U`` is the smaller of the ``k``-th nearest
  pivot distance and the distance within which the units sorted by upper
  bound hold ``k`` rows; only units whose lower bound is at most ``U`` can
  hold a true neighbour.
* For the nearest row of each class, ``U`` is the class's smallest upper
  bound (or nearest pivot of the class), and only that class's units with
  lower bound at most ``U`` are kept.

Each query is joined with its candidate units only, on (class, cell, sub):
large units are split into sub-units by a hash of the row id so that no task
receives more than ``rows_per_task`` training rows of one unit, whatever the
skew.  The pivots and unit summaries are small, bounded tables collected to
the driver and shipped as literals; their size is checked, and beyond the
limit the caller falls back to the all-pairs plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.vectors import euclidean

# Relative slack on the pruning test, so that rounding in the bound
# arithmetic can only keep a unit, never drop one that holds a neighbour.
SLACK = 1e-9


@dataclass
class PivotIndex:
    dim: int
    pivots: list[list[float]]
    units: list[tuple[int, int, int, float, int]]  # label, cell, rows, radius, sub-units
    train: DataFrame  # train_id, label, features, _cell, _sub
    ranges: list[tuple[list[float], list[float], list[float]]]  # per unit: low, high, one member row
    pivot_labels: list[int]  # the class of each pivot row

    def class_sizes(self) -> dict[int, int]:
        sizes: dict[int, int] = {}
        for label, _, n, _, _ in self.units:
            sizes[label] = sizes.get(label, 0) + n
        return sizes


def _vectors_literal(vectors: list[list[float]]) -> Column:
    return F.lit([[float(v) for v in vec] for vec in vectors]).cast("array<array<double>>")


def _distance_to(x: Column, p: Column) -> Column:
    """Euclidean distance of two array columns, as a compact higher-order expression."""
    return F.sqrt(F.aggregate(F.zip_with(x, p, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))


def _pivot_distances(x: Column, pivots: list[list[float]], dim: int) -> Column:
    """Distances from ``x`` to every pivot; one small expression however many pivots there are."""
    return F.transform(_vectors_literal(pivots), lambda p: _distance_to(x, p))


def build_index(train: DataFrame, dim: int, n_pivots: int = 32, rows_per_task: int = 100_000,
                max_units: int = 20_000) -> PivotIndex | None:
    """Index ``train`` (id, label, features); None when the unit table would be too large."""
    picks = train.select("features", "label").orderBy(F.xxhash64("id"), "id").limit(n_pivots).collect()
    pivots = [list(r.features) for r in picks]
    pivot_labels = [r.label for r in picks]
    if not pivots:
        return None
    d = _pivot_distances(F.col("features"), pivots, dim)
    cells = train.select(
        F.col("id").alias("train_id"), "label", "features", d.alias("_d")
    ).select(
        "train_id", "label", "features",
        (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("_cell"),
        F.array_min("_d").alias("_r"),
    )
    stats = cells.groupBy("label", "_cell").agg(
        F.count("*").alias("n"), F.max("_r").alias("radius"),
        F.array(*[F.min(F.col("features")[i]) for i in range(dim)]).alias("low"),
        F.array(*[F.max(F.col("features")[i]) for i in range(dim)]).alias("high"),
        F.min_by("features", "train_id").alias("member"),
    )
    if stats.count() > max_units:
        return None
    rows = stats.collect()
    units = [(r.label, r._cell, r.n, float(r.radius), max(1, math.ceil(r.n / rows_per_task))) for r in rows]
    ranges = [(list(r.low), list(r.high), list(r.member)) for r in rows]
    split = {(lab, cell): s for lab, cell, _, _, s in units if s > 1}
    if split:
        lookup = F.create_map(*[x for (lab, cell), s in split.items()
                                for x in (F.lit(f"{lab}:{cell}"), F.lit(s))])
        n_sub = F.coalesce(F.element_at(lookup, F.concat_ws(":", F.col("label").cast("string"),
                                                             F.col("_cell").cast("string"))), F.lit(1))
        sub = F.pmod(F.xxhash64("train_id"), n_sub.cast("long")).cast("int")
    else:
        sub = F.lit(0)
    keyed = cells.select("train_id", "label", "features", "_cell", sub.alias("_sub"))
    return PivotIndex(dim, pivots, units, keyed, ranges, pivot_labels)


def _unit_literal(units) -> Column:
    """The unit summaries as one literal array of structs."""
    return F.arrays_zip(
        F.lit([int(u[0]) for u in units]).cast("array<int>").alias("label"),
        F.lit([int(u[1]) for u in units]).cast("array<int>").alias("cell"),
        F.lit([int(u[2]) for u in units]).cast("array<bigint>").alias("n"),
        F.lit([float(u[3]) for u in units]).cast("array<double>").alias("radius"),
        F.lit([int(u[4]) for u in units]).cast("array<int>").alias("subs"),
    )


def _outside(q: Column, low: Column, high: Column) -> Column:
    """Per coordinate: how far ``q`` lies outside the range [low, high] (0 inside)."""
    return F.zip_with(q, F.arrays_zip(low.alias("l"), high.alias("h")),
                      lambda v, r: F.greatest(r["l"] - v, v - r["h"], F.lit(0.0)))


def _box_distances(index: PivotIndex, q: Column) -> Column:
    """Per unit: Euclidean distance from the query to the unit's bounding box."""
    lows = _vectors_literal([low for low, _, _ in index.ranges])
    highs = _vectors_literal([high for _, high, _ in index.ranges])
    boxes = F.arrays_zip(lows.alias("low"), highs.alias("high"))
    return F.transform(boxes, lambda b: F.sqrt(F.aggregate(
        F.transform(_outside(q, b["low"], b["high"]), lambda g: g * g), F.lit(0.0), lambda s, v: s + v)))


def _bounds(index: PivotIndex, d: Column, box: Column) -> Column:
    """Per unit: label, cell, n, subs, lower and upper distance bounds for the query.

    The lower bound is the larger of the ball bound around the pivot and the
    distance to the unit's bounding box.
    """
    units = F.arrays_zip(_unit_literal(index.units).alias("u"), box.alias("box"))
    return F.transform(units, lambda z: F.struct(
        z["u"]["label"].alias("label"), z["u"]["cell"].alias("cell"), z["u"]["n"].alias("n"),
        z["u"]["subs"].alias("subs"),
        F.greatest(F.element_at(d, z["u"]["cell"] + 1) - z["u"]["radius"], z["box"], F.lit(0.0)).alias("lb"),
        (F.element_at(d, z["u"]["cell"] + 1) + z["u"]["radius"]).alias("ub"),
    ))


def _k_bound(bounds: Column, k: int) -> Column:
    """Smallest upper bound within which at least ``k`` rows lie (the largest if fewer exist)."""
    ordered = F.array_sort(F.transform(bounds, lambda b: F.struct(b["ub"].alias("ub"), b["n"].alias("n"))))
    start = F.struct(F.lit(0).cast("long").alias("cnt"), F.lit(float("inf")).alias("u"))
    acc = F.aggregate(ordered, start, lambda s, x: F.when(s["cnt"] >= k, s).otherwise(
        F.struct((s["cnt"] + x["n"]).alias("cnt"), x["ub"].alias("u"))))
    return acc["u"]


def _within(lb: Column, bound: Column) -> Column:
    return lb <= bound * F.lit(1 + SLACK) + F.lit(SLACK)


def _gap_bounds(index: PivotIndex, q: Column) -> Column:
    """Per unit: label, cell, subs and bounds on the smallest coordinate gap to the query.

    The lower bound is the smallest distance from a query coordinate to the
    unit's range on that coordinate; the upper bound is the gap to one of the
    unit's own rows.
    """
    per_unit = F.arrays_zip(
        _unit_literal(index.units).alias("u"),
        _vectors_literal([low for low, _, _ in index.ranges]).alias("low"),
        _vectors_literal([high for _, high, _ in index.ranges]).alias("high"),
        _vectors_literal([member for _, _, member in index.ranges]).alias("member"),
    )
    return F.transform(per_unit, lambda z: F.struct(
        z["u"]["label"].alias("label"), z["u"]["cell"].alias("cell"), z["u"]["subs"].alias("subs"),
        F.array_min(_outside(q, z["low"], z["high"])).alias("lb"),
        F.array_min(F.zip_with(q, z["member"], lambda a, b: F.abs(a - b))).alias("ub"),
    ))


def gap_candidate_pairs(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Pairs covering, for every query and class, the row of smallest coordinate gap."""
    from linework.functions.vectors import min_coordinate_gap

    q = queries.select(F.col("id").alias("query_id"), F.col("features").alias("_q"))
    q = q.withColumn("_b", _gap_bounds(index, F.col("_q")))
    labels = sorted(index.class_sizes())
    bound_map = F.create_map(*[x for lab in labels for x in (
        F.lit(lab), F.array_min(F.transform(F.filter("_b", lambda b: b["label"] == lab), lambda b: b["ub"])))])
    q = q.withColumn("_m", bound_map)
    keep = F.filter("_b", lambda b: _within(b["lb"], F.element_at(F.col("_m"), b["label"])))
    expanded = q.select("query_id", "_q", F.explode(keep).alias("_c")).select(
        "query_id", "_q", F.col("_c.label").alias("label"), F.col("_c.cell").alias("_cell"),
        F.explode(F.sequence(F.lit(0), F.col("_c.subs") - 1)).alias("_sub"),
    )
    pairs = expanded.join(index.train, ["label", "_cell", "_sub"])
    return pairs.select(
        "query_id", "train_id", "label",
        min_coordinate_gap(F.col("_q"), F.col("features"), index.dim).alias("distance"),
    )


def candidate_pairs(index: PivotIndex, queries: DataFrame, k: int | None) -> DataFrame:
    """(query, training row) pairs that can matter, with their Euclidean distance.

    With ``k`` the pairs cover each query's ``k`` nearest rows; with ``None``
    they cover each query's nearest row of every class.
    """
    d = _pivot_distances(F.col("features"), index.pivots, index.dim)
    q = queries.select(F.col("id").alias("query_id"), F.col("features").alias("_q"), d.alias("_d"))
    q = q.withColumn("_b", _bounds(index, F.col("_d"), _box_distances(index, F.col("_q"))))
    # Pivots are training rows, so their distances are real neighbour distances.
    pivot_rows = F.arrays_zip(F.col("_d").alias("d"),
                              F.lit([int(l) for l in index.pivot_labels]).cast("array<int>").alias("label"))
    if k is not None:
        by_pivots = F.element_at(F.array_sort("_d"), k) if k <= len(index.pivots) else F.lit(float("inf"))
        q = q.withColumn("_u", F.least(_k_bound(F.col("_b"), k), by_pivots))
        keep = F.filter("_b", lambda b: _within(b["lb"], F.col("_u")))
    else:
        class_bound = {}
        for lab in sorted(index.class_sizes()):
            by_units = F.array_min(F.transform(F.filter("_b", lambda b: b["label"] == lab), lambda b: b["ub"]))
            own = F.array_min(F.transform(F.filter(pivot_rows, lambda p: p["label"] == lab), lambda p: p["d"]))
            class_bound[lab] = F.least(by_units, F.coalesce(own, by_units))
        bound_map = F.create_map(*[x for lab, c in class_bound.items() for x in (F.lit(lab), c)])
        q = q.withColumn("_m", bound_map)
        keep = F.filter("_b", lambda b: _within(b["lb"], F.element_at(F.col("_m"), b["label"])))
    units = q.select("query_id", "_q", F.explode(keep).alias("_c"))
    expanded = units.select(
        "query_id", "_q",
        F.col("_c.label").alias("label"), F.col("_c.cell").alias("_cell"),
        F.explode(F.sequence(F.lit(0), F.col("_c.subs") - 1)).alias("_sub"),
    )
    pairs = expanded.join(index.train, ["label", "_cell", "_sub"])
    return pairs.select(
        "query_id", "train_id", "label", euclidean(F.col("_q"), F.col("features"), index.dim).alias("distance")
    )
