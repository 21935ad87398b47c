"""File-system queries through Hadoop's FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _attempts(spark: SparkSession, path: str) -> list[str]:
    """``path`` and its retries, ``<path>.retry-1`` and so on, as far as they exist."""
    path, found = path.rstrip("/"), []
    while exists(spark, name := f"{path}.retry-{len(found)}" if found else path):
        found.append(name)
    return found


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder of the last finished write meant for ``path``, if there is one."""
    return next((p for p in reversed(_attempts(spark, path)) if completed(spark, p)), None)


def free(spark: SparkSession, path: str) -> str:
    """Where to write ``path`` now: a stopped write's folder is left as it is, not reused."""
    found = _attempts(spark, path)
    return f"{path.rstrip('/')}.retry-{len(found)}" if found else path.rstrip("/")
