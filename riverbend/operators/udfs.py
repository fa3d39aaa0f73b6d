"""Running caller-supplied Python on DataFrames, vectorised through Arrow.

Jobs in this package use column expressions; these helpers exist for the
cases where the logic really is a Python function.  They batch rows through
Arrow (``pandas_udf``, ``mapInPandas``, ``applyInPandas``) instead of calling
Python once per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_function(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(value) -> value`` as a vectorised column function (applied per Arrow batch)."""

    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        return s.map(fn)

    return run


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows (zero or more output rows per input row)."""

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def split_words(df: DataFrame, col: str, name: str = "word") -> DataFrame:
    """One row per whitespace-separated word of ``col`` (a flat map done by the JVM)."""
    return df.withColumn(name, F.explode(F.split(F.col(col), r"\s+"))).filter(F.col(name) != "")


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    fn: Callable[[pd.Series], object],
    schema: str,
    salts: int = 16,
) -> DataFrame:
    """Combine each key's values with an associative, commutative Python reduction.

    Built-in aggregates combine map-side and should be preferred.  For a
    Python reduction, each key is first split over ``salts`` sub-groups
    (by row position), reduced there, and the at most ``salts`` partial
    results per key are reduced again, so no task holds a whole hot key.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out[col] = [fn(pdf[col])]
        return pd.DataFrame(out)

    salted = df.select(*keys, col).withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    partial = salted.groupBy(*keys, "_salt").applyInPandas(run, schema)
    return partial.groupBy(*keys).applyInPandas(run, schema)
