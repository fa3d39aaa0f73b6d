"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure the last batch runs
again with the same id.  Writing each batch to its own ``batch_id=<n>``
folder with overwrite makes the replay replace its own output, so the table
read back holds every batch exactly once.  Keyed results (update mode) are
kept as such a log and read through :func:`latest_per_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.dedup import first_by


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Replace the output of one micro-batch (a replayed batch overwrites itself)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All written micro-batches of a sink, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """The current row per key of an update-mode log: the one with the greatest ``order``."""
    return first_by(log, list(keys), list(order), descending=True)


def with_load_time(df: DataFrame, name: str = "created_at") -> DataFrame:
    """Stamp the batch's load time (one value per batch execution)."""
    return df.withColumn(name, F.current_timestamp())
