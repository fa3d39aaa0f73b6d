"""Lifecycle checks: flag steps a state machine does not allow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def invalid_steps(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    state: str,
    allowed: Mapping[str | None, set[str]],
) -> DataFrame:
    """Rows whose step from the previous ``state`` of the same key is not allowed.

    ``allowed[prev]`` lists the states that may follow ``prev``; the key
    ``None`` lists the states a key may start in.  Adds ``previous_type``
    (NULL on a key's first row).  States absent from ``allowed`` have no
    allowed successor, so any row after them is flagged.
    """
    w = Window.partitionBy(key).orderBy(*order)
    prev = F.lag(state).over(w)
    d = df.withColumn("previous_type", prev)
    ok = F.lit(False)
    for before, after in allowed.items():
        head = F.col("previous_type").isNull() if before is None else (F.col("previous_type") == before)
        ok = ok | (head & F.col(state).isin(*sorted(after)))
    # On a first row the comparisons with the previous state are NULL.
    return d.filter(~F.coalesce(ok, F.lit(False)))
