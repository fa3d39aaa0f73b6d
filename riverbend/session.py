"""Session settings the jobs rely on.

All jobs interpret zone-less timestamps as UTC and use ANSI SQL semantics
(``try_*`` functions guard the places where a bad value must become NULL
instead of failing the job).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and hours are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and intermediate tables live below it,
    so every executor (and a restarted driver) sees the same files.  The
    setting is read from the session; it is an error for it to be unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    For inputs that a job scans more than once and that are expensive to
    derive: later scans read the written columns (pruned, with statistics)
    instead of re-deriving them, and the lineage is cut, so a lost executor
    re-reads files rather than recomputing the derivation.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
