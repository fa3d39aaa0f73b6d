"""As-of joins without a range join.

Each left row is matched to the nearest right row of the same key in time:
``backward`` takes the latest right row at or before the left row's time,
``forward`` the earliest at or after it.  Both sides are unioned and scanned
in time order within ``(key, time bucket)``, carrying the last right row
seen; a small per-bucket summary carries the nearest right row of earlier
(or later) buckets across bucket edges.  The work is linear in the input and
a key with many rows is spread over its buckets, unlike a range join whose
candidate pairs grow as rows x versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    right_cols: Sequence[str],
    direction: str = "backward",
    right_tie: Sequence[str] = (),
    bucket: str = "hour",
    prefix: str = "match_",
) -> DataFrame:
    """Left rows with the matched right row's ``right_cols`` as ``prefix + name``.

    Ties on the right side's time are broken by ``right_tie``: the greatest
    wins for ``backward``, the smallest for ``forward``.  Left rows without a
    match get NULLs; left rows with a NULL key or time never match.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction is backward or forward")
    back = direction == "backward"
    order_fields = [right_ts, *right_tie]
    payload = list(dict.fromkeys([*order_fields, *right_cols]))
    lcols = left.columns

    # Left rows without a key or time cannot match; they bypass the scan so
    # they never gather in one window partition.
    unmatched = left.filter(F.col(key).isNull() | F.col(left_ts).isNull())
    left = left.filter(F.col(key).isNotNull() & F.col(left_ts).isNotNull())
    lside = left.select(
        F.col(key).alias("_k"),
        F.col(left_ts).alias("_t"),
        F.lit(1).alias("_kind"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*payload).alias("s")).schema["s"].dataType).alias("_r"),
    )
    rside = right.filter(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(right_ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(lside.schema["_l"].dataType).alias("_l"),
        F.struct(*payload).alias("_r"),
    )
    both = lside.unionByName(rside).withColumn("_b", F.date_trunc(bucket, F.col("_t")))

    tie_cols = [F.col(f"_r.{c}") for c in right_tie]
    if back:
        order = [F.col("_t").asc(), F.col("_kind").asc(), *[c.asc() for c in tie_cols]]
    else:
        order = [F.col("_t").desc(), F.col("_kind").asc(), *[c.desc() for c in tie_cols]]
    w_in = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(UNBOUNDED, 0)
    scanned = both.withColumn("_near", F.last("_r", ignorenulls=True).over(w_in))

    # Nearest right row of each bucket, carried over the key's buckets.
    per_b = both.groupBy("_k", "_b").agg(
        (F.max("_r") if back else F.min("_r")).alias("_edge")
    )
    wb = Window.partitionBy("_k").orderBy(F.col("_b").asc() if back else F.col("_b").desc())
    per_b = per_b.withColumn(
        "_carry", F.last("_edge", ignorenulls=True).over(wb.rowsBetween(UNBOUNDED, -1))
    ).select("_k", "_b", "_carry")

    lrows = scanned.filter(F.col("_kind") == 1)
    lrows = lrows.join(per_b, ["_k", "_b"], "left")
    match = F.coalesce(F.col("_near"), F.col("_carry"))
    matched = lrows.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        *[match.getField(c).alias(prefix + c) for c in right_cols],
    )
    types = dict(right.select(*right_cols).dtypes)
    return matched.unionByName(
        unmatched.select(*lcols, *[F.lit(None).cast(types[c]).alias(prefix + c) for c in right_cols])
    )
