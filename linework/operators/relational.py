"""Set difference and two-hop joins over whole-row relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.joins import hot_keys, salted_join


def difference(r: DataFrame, s: DataFrame) -> DataFrame:
    """Distinct rows of ``r`` that never occur in ``s`` (``EXCEPT DISTINCT``).

    Both sides are de-duplicated before the anti join, so a row repeated many
    times (a hot key) is collapsed inside each task and crosses the shuffle
    once per task rather than once per copy.  Rows holding NULLs compare
    equal to each other, as set difference requires.
    """
    cols = r.columns
    r1, s1 = r.distinct(), s.select(*cols).distinct()
    cond = [r1[c].eqNullSafe(s1[c]) for c in cols]
    return r1.join(s1, cond, "left_anti")


def two_hop(pairs: DataFrame, src: str = "child", dst: str = "parent",
            out: tuple[str, str] = ("grandchild", "grandparent")) -> DataFrame:
    """One row per path ``a -> b -> c`` over the edge set ``pairs``: (a, c).

    A pair reached through two middle nodes appears twice; a two-cycle
    ``a -> b -> a`` gives ``(a, a)``.  A middle node with a large share of
    all incoming edges (a common ancestor) is salted over several tasks.
    """
    first = pairs.select(F.col(src).alias("_a"), F.col(dst).alias("_mid"))
    second = pairs.select(F.col(src).alias("_mid"), F.col(dst).alias("_c"))
    hot = hot_keys(first, "_mid")
    return salted_join(first, second, "_mid", hot).select(F.col("_a").alias(out[0]), F.col("_c").alias(out[1]))
