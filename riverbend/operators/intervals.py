"""Interval overlap without a nested-loop join.

Each interval is exploded into the fixed time bins it touches and the two
sides are equi-joined on (key, bin); the overlap predicate is applied to
the candidates.  A pair is kept only in the bin holding the later of the two
starts, which both intervals cover when they overlap, so every pair appears
once.  Candidate work grows with intervals x bins each, not with the square
of a key's intervals over all time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def overlapping_pairs(
    df: DataFrame, key: str, ident: str, start: str, end: str, bin_unit: str = "hour"
) -> DataFrame:
    """Pairs (``id_a`` < ``id_b``) of one key whose [start, end) intervals overlap.

    Touching intervals do not overlap.  Returns ``key``, ``id_a``, ``id_b``
    and ``overlap_us``, the length of the intersection in microseconds.
    """
    size = BIN_SECONDS[bin_unit] * 1_000_000
    s_us, e_us = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    binned = df.select(
        key,
        F.col(ident).alias("_id"),
        s_us.alias("_s"),
        e_us.alias("_e"),
        F.explode(F.sequence(F.floor(s_us / size), F.floor((e_us - 1) / size))).alias("_bin"),
    )
    a = binned.select(key, "_bin", *[F.col(c).alias(c + "_a") for c in ("_id", "_s", "_e")])
    b = binned.select(key, "_bin", *[F.col(c).alias(c + "_b") for c in ("_id", "_s", "_e")])
    cand = a.join(b, [key, "_bin"]).filter(
        (F.col("_id_a") < F.col("_id_b"))
        & (F.col("_s_a") < F.col("_e_b"))
        & (F.col("_s_b") < F.col("_e_a"))
        & (F.col("_bin") == F.floor(F.greatest("_s_a", "_s_b") / size))
    )
    return cand.select(
        key,
        F.col("_id_a").alias("id_a"),
        F.col("_id_b").alias("id_b"),
        (F.least("_e_a", "_e_b") - F.greatest("_s_a", "_s_b")).alias("overlap_us"),
    )
