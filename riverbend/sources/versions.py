"""Versioned tables: each run writes a new version folder and never touches the one it reads.

Layout: ``<base>/version=<v>/`` with versions that sort in run order (ISO
dates work).  Readers take the latest version (or the latest before a given
one); a rerun of version ``v`` reads the same earlier version and rewrites
only ``version=v``, so it produces the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/version={version}"


def read_version(spark: SparkSession, base: str, before: str | None = None) -> DataFrame | None:
    """The latest version (strictly before ``before`` when given), or None when there is none."""
    try:
        table = spark.read.option("basePath", base).parquet(base)
    except AnalysisException:
        return None
    versions = table.select(F.col("version").cast("string").alias("v")).distinct()
    if before is not None:
        versions = versions.filter(F.col("v") < before)
    latest = versions.agg(F.max("v")).first()[0]
    if latest is None:
        return None
    return spark.read.parquet(version_path(base, latest))


def write_version(df: DataFrame, base: str, version: str) -> DataFrame:
    """Write ``df`` as ``version`` (replacing only that version) and return it read back."""
    path = version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, base: str, version: str) -> None:
    """Make ``version`` the one that readers of :func:`published_path` use, by adding a row to the list of switches."""
    switch = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("switched_at"))
    switch.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}-published")


def published_path(spark: SparkSession, base: str) -> str:
    """Folder of the version that was published last."""
    switches = spark.read.parquet(f"{base.rstrip('/')}-published")
    return version_path(base, switches.agg(F.max_by("version", "switched_at")).first()[0])
