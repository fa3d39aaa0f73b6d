"""Vector statistics over the embeddings table (one vector per row).

Per-vector reductions run as JVM higher-order functions; statistics per
position across vectors are grouped aggregates over exploded positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.functions import arrays


def vector_stats(embeddings: DataFrame) -> DataFrame:
    """Per vector: length, sum, mean, population deviation, median, min, max, L2 norm, first and last element."""
    return embeddings.select(
        "vec_id",
        "label",
        F.size("embedding").alias("dims"),
        arrays.total("embedding").alias("total"),
        arrays.mean("embedding").alias("mean"),
        arrays.population_std("embedding").alias("std"),
        arrays.median("embedding").alias("median"),
        F.array_min("embedding").cast("double").alias("min"),
        F.array_max("embedding").cast("double").alias("max"),
        arrays.norm("embedding").alias("norm"),
        arrays.element("embedding", 0).cast("double").alias("first"),
        arrays.element("embedding", -1).cast("double").alias("last"),
    )


def position_stats(embeddings: DataFrame) -> DataFrame:
    """Per label and position: vectors, mean, population deviation, min and max across vectors."""
    return arrays.position_stats(embeddings, ["label"], "embedding")
