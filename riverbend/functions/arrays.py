"""Numeric arrays as columns: element access, element-wise arithmetic, reductions, reshaping.

One vector per row.  Per-row work uses Spark's higher-order functions
(``transform``, ``aggregate``, ``zip_with``, ``filter``), which run inside
the JVM; reductions across rows (per position) explode positions and group,
so they are ordinary distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def element(col: str, index: int) -> Column:
    """0-based element; negative indexes count from the end; NULL when out of range."""
    c = F.col(col)
    return F.try_element_at(c, F.lit(index + 1 if index >= 0 else index))


def slice_range(col: str, start: int, stop: int, step: int = 1) -> Column:
    """Elements ``start <= i < stop`` (0-based) taking every ``step``-th."""
    c = F.col(col)
    part = F.slice(c, start + 1, max(stop - start, 0))
    if step == 1:
        return part
    return F.filter(part, lambda x, i: i % step == 0)


def mask(col: str, predicate) -> Column:
    """Elements for which ``predicate(x)`` holds (boolean masking)."""
    return F.filter(F.col(col), predicate)


def add(a: str, b: str) -> Column:
    """Element-wise sum of two equal-length arrays."""
    return F.zip_with(F.col(a), F.col(b), lambda x, y: x + y)


def scale(col: str, factor: float) -> Column:
    """Each element times ``factor``."""
    return F.transform(F.col(col), lambda x: x * F.lit(factor))


def total(col: str) -> Column:
    """Sum of the elements (double)."""
    return F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def mean(col: str) -> Column:
    return total(col) / F.size(F.col(col))


def norm(col: str) -> Column:
    """Euclidean length."""
    return F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def population_std(col: str) -> Column:
    """Population standard deviation of the elements."""
    m = mean(col)
    sq = F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.sqrt(F.greatest(sq / F.size(F.col(col)) - m * m, F.lit(0.0)))


def median(col: str) -> Column:
    """Middle element, or the mean of the two middle elements."""
    s = F.array_sort(F.col(col))
    n = F.size(s)
    lo = F.element_at(s, ((n + 1) / 2).cast("int"))
    hi = F.element_at(s, (n / 2).cast("int") + 1)
    return (lo.cast("double") + hi.cast("double")) / 2


def reshape(col: str, width: int) -> Column:
    """Split a flat array into rows of ``width`` elements (a 2-D array)."""
    c = F.col(col)
    starts = F.sequence(F.lit(1), F.size(c), F.lit(width))
    return F.transform(starts, lambda s: F.slice(c, s, width))


def flatten(col: str) -> Column:
    return F.flatten(F.col(col))


def position_stats(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Per group and position: mean, population deviation, min and max across rows (axis 0)."""
    exploded = df.select(*by, F.posexplode(col).alias("position", "_x"))
    x = F.col("_x").cast("double")
    return exploded.groupBy(*by, "position").agg(
        F.count(F.lit(1)).alias("vectors"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
