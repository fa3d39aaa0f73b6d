"""Exact quantiles without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here each requested quantile is first bracketed with
``percentile_approx`` (a fixed-size sketch that merges map-side); the number
of values below the bracket is counted exactly, and only the values inside
the bracket - about ``4 / accuracy`` of the group - are ranked.  A group
whose bracket misses the needed ranks (the sketch's error bound was not
met) is recomputed with the exact aggregate, so every answer is exact.

Quantiles interpolate linearly between closest ranks: the p-quantile of
sorted values x1..xn is at position 1 + p(n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators.broadcast import stored_lookup


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left side's key columns."""
    r = right.select(*[F.col(k).alias(k + "_r") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(k + "_r")) for k in keys]
    return left.join(r, cond, how).drop(*[k + "_r" for k in keys])


def exact_quantiles(
    df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group of ``by`` (NULL keys form a group): ``n`` and one double column ``q{i}`` per prob."""
    by = list(by)
    g = [f"_g{i}" for i in range(len(by))]
    vals = df.filter(F.col(col).isNotNull()).select(
        *[F.col(c).alias(k) for c, k in zip(by, g)], F.col(col).cast("double").alias("_x")
    )
    delta = 3.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(p - delta, 0.0), min(p + delta, 1.0)]
    stats = stored_lookup(
        vals.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", edges, accuracy).alias("_edges")),
        "quantile-brackets",
    )
    j = null_safe_join(vals, stats, g)
    out = stats.select(*g, "n")
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
        k1, k2 = F.floor(pos), F.ceil(pos)
        lo, hi = F.col("_edges")[2 * i], F.col("_edges")[2 * i + 1]
        # Exact count below the bracket, and the distinct values inside it with multiplicities.
        below = j.groupBy(*g).agg(F.count_if(F.col("_x") < lo).alias("_below"))
        inside = j.filter((F.col("_x") >= lo) & (F.col("_x") <= hi)).groupBy(*g, "_x").agg(
            F.count(F.lit(1)).alias("_c")
        )
        w = Window.partitionBy(*g).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
        ranked = null_safe_join(null_safe_join(inside, below, g), stats.select(*g, "n"), g)
        ranked = ranked.withColumn("_last", F.col("_below") + F.sum("_c").over(w)).withColumn(
            "_first", F.col("_last") - F.col("_c") + 1
        )
        picked = ranked.groupBy(*g).agg(
            F.first(pos).alias("_pos"),
            F.max(F.when((F.col("_first") <= k1) & (k1 <= F.col("_last")), F.col("_x"))).alias("_x1"),
            F.max(F.when((F.col("_first") <= k2) & (k2 <= F.col("_last")), F.col("_x"))).alias("_x2"),
        )
        value = F.col("_x1") + (F.col("_pos") - F.floor("_pos")) * (F.col("_x2") - F.col("_x1"))
        out = null_safe_join(out, picked.select(*g, value.alias(f"q{i}")), g, "left")
    # Groups whose bracket missed a needed rank are recomputed exactly.
    missing = F.lit(False)
    for i in range(len(probs)):
        missing = missing | F.col(f"q{i}").isNull()
    missed = out.filter(missing).select(*g)
    exact = (
        null_safe_join(vals, missed, g, "left_semi")
        .groupBy(*g)
        .agg(F.percentile("_x", list(probs)).alias("_q"))
        .select(*g, *[F.col("_q")[i].alias(f"_e{i}") for i in range(len(probs))])
    )
    fixed = null_safe_join(out, exact, g, "left").select(
        *g, "n", *[F.coalesce(F.col(f"q{i}"), F.col(f"_e{i}")).alias(f"q{i}") for i in range(len(probs))]
    )
    return fixed.select(*[F.col(k).alias(c) for c, k in zip(by, g)], "n", *[f"q{i}" for i in range(len(probs))])
