"""Keep one row per key, chosen by an explicit order.

``first_by`` is a hash/sort aggregate over a struct whose leading fields are
the ordering columns: Spark combines it map-side (partial aggregation), so
redelivered copies and hot keys are reduced before the shuffle, and the
choice is deterministic because every remaining column breaks ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """One row per ``keys``: the smallest (or largest) by ``order``.

    NULLs in an ordering column sort first, so with ``descending=True`` a row
    with a NULL order value loses to any row with a value.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows, or distinct values of ``cols``."""
    return (df.select(*cols) if cols else df).distinct()


def duplicate_groups(df: DataFrame, report: Sequence[str]) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal) that have copies.

    Returns ``report`` columns plus ``surplus`` = copies beyond the first.
    Grouping by every column treats NULLs as equal, as ``GROUP BY`` does.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*report, (F.col("_n") - 1).alias("surplus"))
    )


def null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two aliased sides, NULL-safely."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
