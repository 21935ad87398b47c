"""State of streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use RocksDB for the state of new queries unless the session names a store.

    Ids seen by a stream grow with it, so they must not live on the executors' heap.
    """
    if spark.conf.get(PROVIDER, "").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER, ROCKSDB)
