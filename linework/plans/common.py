"""Helpers shared by the jobs: storing results and naming output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.session import work_dir
from linework.sources import files
from linework.sources.parse import Parsed


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return a scan of it.

    Jobs that both export text and return their result store it once, so the
    export and the caller read the stored table instead of recomputing it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir.rstrip("/") if output_dir else work_dir(spark, job)


def quarantine(spark: SparkSession, parsed: Parsed, job: str, output_dir: str | None) -> DataFrame:
    """Return the valid rows; ids and reasons of the others go to ``<output_dir>/rejects``."""
    out = output_folder(spark, job, output_dir)
    parsed.rejects.write.parquet(files.free(spark, f"{out}/rejects"))
    return parsed.valid
