"""Stored tables that micro-batches merge into by key.

A table is split into parts by a hash of its key, and each part has up to two
copies.  A batch reads the newer copy of the parts it touches and replaces the
other one, so the rest of the table is neither read nor written, storage does
not grow with the age of the stream, and a batch that runs again after a
failure finds what it found the first time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.dedup import first_by

# Parts of a table.  It is fixed once the table has rows; large tables need more.
PARTS = 64


def copies(spark: SparkSession, path: str) -> DataFrame | None:
    """Both copies of all parts, or None before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def newest(table: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """The rows of the newer copy of each part, and the number of that copy by part."""
    found = {r[0]: r[1] for r in table.groupBy("part").agg(F.max_by("copy", "batch_id")).collect()}
    chosen = F.concat_ws("/", "part", "copy").isin([f"{part}/{copy}" for part, copy in found.items()])
    return table.where(chosen).drop("part", "copy"), found


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table, with the ``batch_id`` that last wrote their part."""
    return newest(spark.read.parquet(path))[0]


def merge_batch(
    batch: DataFrame,
    path: str,
    batch_id: int,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    parts: int = PARTS,
) -> None:
    """Merge a micro-batch into the table at ``path``.

    ``combine`` gets the stored rows of the touched parts and those of the batch,
    each with its ``batch_id``, and returns the new rows of these parts.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        if not touched:
            return
        rows, last = batch, {}
        table = copies(batch.sparkSession, path)
        if table is not None:
            stored, last = newest(table.where(F.col("part").isin(touched) & (F.col("batch_id") < batch_id)))
            rows = stored.unionByName(batch)
        # The first copy of a part is 1, as none of its copies is read.
        current = F.create_map(*(F.lit(n) for pair in {-1: 0, **last}.items() for n in pair))
        merged = combine(rows).withColumn("batch_id", F.lit(batch_id)).withColumn("part", part)
        (
            merged.withColumn("copy", 1 - F.coalesce(F.try_element_at(current, F.col("part")), F.lit(0)))
            .repartition("part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "copy")
            .parquet(path)
        )
    finally:
        batch.unpersist()


def replacing(keys: Iterable[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rows so that the last batch with a key gives its row."""
    return lambda rows: first_by(rows, list(keys), ["batch_id"], descending=True)
