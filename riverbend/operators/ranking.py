"""Rankings and top-k per group.

A rank filter placed right after its window lets Spark plan a
``WindowGroupLimit`` that discards rows before the full sort, and a global
top-k uses ``orderBy().limit()`` (``TakeOrderedAndProject``), which keeps k
rows per task instead of sorting everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators.broadcast import stored_lookup


def rank_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column], tie: Sequence[Column]) -> DataFrame:
    """Add ``row_number`` (ties broken by ``tie``), ``rank`` and ``dense_rank``."""
    w = Window.partitionBy(*by).orderBy(*order)
    w_rn = Window.partitionBy(*by).orderBy(*order, *tie)
    return (
        df.withColumn("row_number", F.row_number().over(w_rn).cast("int"))
        .withColumn("rank", F.rank().over(w).cast("int"))
        .withColumn("dense_rank", F.dense_rank().over(w).cast("int"))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, name: str = "position"
) -> DataFrame:
    """At most ``n`` rows per group; ``order`` must make the order total."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= n)


def top_n_with_ties(
    df: DataFrame, by: Sequence[str], metric: str, n: int, name: str = "dense_rank"
) -> DataFrame:
    """Every row whose ``metric`` is among the ``n`` highest distinct values of its group."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc())
    return df.withColumn(name, F.dense_rank().over(w).cast("int")).filter(F.col(name) <= n)


def nth_highest(df: DataFrame, by: Sequence[str], metric: str, n: int) -> DataFrame:
    """Rows at the ``n``-th highest distinct non-NULL ``metric`` of their group.

    The n-th distinct value is found in ``n`` rounds of a per-group ``max``
    over the values below the previous round's maximum.  Each round is an
    aggregate that combines map-side, so a group with many rows is never
    sorted in one task.  Groups with fewer than ``n`` values give no rows.
    NULL group keys form a group.
    """
    names = [f"_g{i}" for i in range(len(by))]
    values = df.filter(F.col(metric).isNotNull()).select(
        *[F.col(c).alias(g) for c, g in zip(by, names)], F.col(metric).alias("_v")
    )
    level = stored_lookup(values.groupBy(*names).agg(F.max("_v").alias("_m")), "highest-values")
    for _ in range(n - 1):
        below = values.join(
            level.select(*[F.col(g).alias(g + "_l") for g in names], "_m"),
            [F.col(g).eqNullSafe(F.col(g + "_l")) for g in names],
        ).filter(F.col("_v") < F.col("_m"))
        level = stored_lookup(below.groupBy(*names).agg(F.max("_v").alias("_m")), "highest-values")
    cond = [df[c].eqNullSafe(level[g]) for c, g in zip(by, names)] + [df[metric] == level["_m"]]
    return df.join(level, cond, "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total), numbered from 1."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
