"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.session import materialize

# Rows a lookup table may have and still be shipped to every task.
MAX_BROADCAST_ROWS = 100_000


def small_enough(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_checked(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is small enough, else ``df`` unchanged for a shuffled join."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def stored_lookup(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once and broadcast when it is small enough: for results of aggregates that facts are joined with."""
    return broadcast_checked(materialize(df, name))
