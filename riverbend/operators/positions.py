"""Number the rows of a table in order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.session import materialize


def with_positions(df: DataFrame, order: Sequence, by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add the position of each row in ``order`` (columns or sort expressions), from 0, within each group of ``by``.

    Rows are dealt to ranges of the order, numbered inside each range, and moved
    up by the number of rows in earlier ranges.  So a group of any size is
    spread over many tasks.  Rows that are equal in the order and in ``by`` are
    numbered in an open order.  Columns of ``by`` must not be NULL.
    """
    ranged = df.repartitionByRange(*by, *order).withColumn("part of order", F.spark_partition_id())
    ranged = materialize(ranged, "ordered-rows")
    keys = [*by, "part of order"]
    parts = ranged.groupBy(*keys).agg(F.count("*").alias("rows in part"))
    # One row per range and group; a group has at most as many as there are ranges.
    earlier = Window.partitionBy(*by).orderBy("part of order").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, F.coalesce(F.sum("rows in part").over(earlier), F.lit(0)).alias("rows before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return ranged.withColumn(name, within).join(parts, keys).select(*df.columns, (F.col(name) + F.col("rows before")).alias(name))
