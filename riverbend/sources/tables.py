"""Load the landed Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))
