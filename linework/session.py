"""Session-level helpers: the shared work folder and lineage cuts.

Iterative jobs cut their lineage every round and jobs that write text need a
place to put it.  Both use the folder the cluster names in
``spark.checkpoint.dir``.  Only a single-machine ``local`` master may fall back
to a fresh temporary folder, because there every task sees the same disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="linework-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its plan.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
