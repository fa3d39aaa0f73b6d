"""Hot keys: find them, and join or aggregate without one task holding them.

Sums, counts, minima and maxima need nothing special: Spark aggregates them
partially on the map side, so a hot key leaves each map task as one row.
What needs care is a *join* on a hot key (every matching row is shuffled to
one task) and aggregates with no partial form.  The helpers here split the
hot keys over ``n`` salts derived from a hash of each row's identity, so
retries of a task produce the same salts, and replicate the matching rows of
the other side once per salt.  The set of hot keys is bounded by
``1 / min_share`` keys, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.operators.broadcast import MAX_BROADCAST_ROWS, small_enough


def key_profile(df: DataFrame, key: str | Column, name: str = "key") -> DataFrame:
    """Rows per key value and their share of all rows (NULL keys form a group)."""
    keyed = df.select((F.col(key) if isinstance(key, str) else key).alias(name))
    counts = keyed.groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
    # The total is a scalar subquery: one small aggregate, evaluated once.
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select(name, "rows", (F.col("rows") / total).alias("share"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Key values holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` values qualify, so the result is small enough to
    broadcast whatever the size of ``df``.
    """
    prof = key_profile(df, key, key)
    return prof.filter(F.col("share") >= F.lit(min_share)).select(key)


def join_salted(
    large: DataFrame,
    small: DataFrame,
    key: str,
    row_id: Sequence[str],
    salts: int = 16,
    min_share: float = 0.01,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``key`` with hot keys spread over ``salts`` tasks.

    ``row_id`` names columns identifying a row of ``large``; its hash picks
    the salt, so the split is deterministic.  Rows of ``small`` whose key is
    hot are replicated once per salt; other rows join on salt 0.  The result
    equals ``large.join(small, key, how)`` for ``how`` in (inner, left).
    ``hot`` may supply the hot keys when the caller already knows the key
    counts; otherwise they are profiled from ``large``.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_salted supports inner and left joins")
    keys = hot if hot is not None else hot_keys(large, key, min_share)
    hot = F.broadcast(keys.select(key).withColumn("_hot", F.lit(True)))
    big = large.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.lit(salts))).otherwise(
            F.lit(0)
        ),
    ).drop("_hot")
    other = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return big.join(other, [key, "_salt"], how).drop("_salt")


def join_lookup(
    large: DataFrame,
    small: DataFrame,
    key: str,
    row_id: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join with a stored lookup table: broadcast up to ``max_rows`` rows, salted joins beyond."""
    if small_enough(small, max_rows):
        return large.join(F.broadcast(small), key, how)
    return join_salted(large, small, key, row_id, how=how)


def join_known(df: DataFrame, other: DataFrame, key: str, row_id: Sequence[str]) -> DataFrame:
    """``df.join(other, key, "left")``, with the rows of ``df`` that have no key spread over all tasks.

    A plain left join sends them all to one task, where they match nothing.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*row_id)).otherwise(F.lit(0).cast("long"))
    pair = lambda number: F.struct(F.col(key).alias("key"), number.alias("spread"))
    known = other.where(F.col(key).isNotNull()).withColumn("_known", pair(F.lit(0).cast("long"))).drop(key)
    return df.withColumn("_known", pair(spread)).join(known, "_known", "left").drop("_known")


def aggregate_salted(
    df: DataFrame,
    keys: Sequence[str],
    partial: Sequence[Column],
    final: Sequence[Column],
    row_id: Sequence[str],
    salts: int = 16,
) -> DataFrame:
    """Two-stage aggregation: by ``keys`` + salt with ``partial``, then by ``keys`` with ``final``.

    ``final`` must combine the partial columns (for example ``sum`` of partial
    sums).  Useful for aggregates without a map-side partial form.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.lit(salts)))
    stage1 = salted.groupBy(*keys, "_salt").agg(*partial)
    return stage1.groupBy(*keys).agg(*final)
