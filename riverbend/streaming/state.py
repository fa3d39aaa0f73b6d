"""Where streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE = "spark.sql.streaming.stateStore"
ON_DISK = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE}.rocksdb.boundedMemoryUsage": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, and save only what a batch changes.

    Spark's default store holds all state in the executors' memory, where a long
    feed does not fit.  Every batch opens and saves the store of each partition,
    with or without new rows, so there are at most two partitions per task slot.
    A stream takes these settings when it starts, and one that goes on from a
    checkpoint keeps the store and partitions it had; the session gets its own
    settings back.
    """
    slots = spark.sparkContext.defaultParallelism
    settings = {**ON_DISK, PARTITIONS: str(min(int(spark.conf.get(PARTITIONS)), 2 * slots))}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
