"""Cut a table into consecutive ranges of an integer key, each small enough for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one range, about, and the most ranges: larger tables have larger ranges, which Spark sorts on disk.
RANGE_ROWS = 10_000
MOST_RANGES = 50_000


def range_starts(df: DataFrame, key: str, rows: int = RANGE_ROWS) -> list[int]:
    """The smallest key of each range, ascending, for ranges of about ``rows`` rows, or more beyond ``MOST_RANGES``.

    Reads only the key column.  NULL keys are left out; a table without keys
    has no range.
    """
    keys = df.select(F.col(f"`{key}`").cast("long").alias("key")).where("key is not null")
    ranges = min(MOST_RANGES, max(1, -(-keys.count() // rows)))
    smallest = keys.repartitionByRange(ranges, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("key"))
    return sorted({row.key for row in smallest.collect()})
