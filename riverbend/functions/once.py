"""Keep an expensive projection from being re-evaluated by later filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Column | None = None) -> DataFrame:
    """Pass ``df`` through a one-row-per-row generator.

    The optimizer pushes a later filter (``size(reasons) = 0``) below plain
    projections by substituting their expressions, which would re-run the
    JSON parse once per reference.  A filter on generated columns cannot move
    below the generator, so every rule is evaluated exactly once per message.
    With ``keep``, the generator emits only rows where it holds, which
    filters in the same step.
    """
    row = F.array(F.struct(*[F.col(c) for c in df.columns]))
    if keep is not None:
        row = F.when(keep, row)
    return df.select(F.inline(row))


def spread(df: DataFrame, min_partitions: int | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Spread a batch input round-robin when it arrives in too few splits.

    Parsing JSON costs far more per row than moving its bytes, so when the
    input has fewer splits than the cluster has task slots (a file with few
    row groups, one hot topic partition) the rows are redistributed before
    the parse.  Inputs that already have enough splits pass through
    unchanged, as do streaming frames.  With ``keys`` (columns that tell
    rows apart) rows are hash-partitioned on them, which is deterministic on
    retry without the per-partition sort a round-robin split needs.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *keys) if keys else df.repartition(target)
    return df
