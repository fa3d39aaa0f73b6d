"""Slowly changing dimensions and change logs, without a table format.

Every operator returns the new table as a DataFrame; callers write it to a
new location instead of overwriting what the same plan reads.  Attribute
comparisons are NULL-safe, so a change to or from NULL counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators.dedup import first_by


def _differs(cols: Sequence[str], prefix: str = "_prev_") -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def versions_from_changes(
    changes: DataFrame, key: str, day: str, order: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """SCD2 versions from dated change rows.

    Of several rows of one key on one ``day`` the last by ``order`` counts;
    a version starts at the first counted row and at each row whose tracked
    values differ from the previous counted row (A, B, A is three versions).
    Returns ``key``, ``version``, ``valid_from``, ``valid_to`` (the day
    before the next version, NULL for the last), ``is_current`` and the
    tracked columns.  The windows run over one key's days, which is bounded
    by the calendar rather than by the number of changes.
    """
    per_day = first_by(changes.select(key, day, *order, *tracked), [key, day], list(order), descending=True)
    w = Window.partitionBy(key).orderBy(day)
    d = per_day.select(
        key, day, *tracked, *[F.lag(c).over(w).alias("_prev_" + c) for c in tracked],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    starts = d.filter(F.col("_first") | _differs(tracked)).select(key, day, *tracked)
    wv = Window.partitionBy(key).orderBy(day)
    nxt = F.lead(day).over(wv)
    return starts.select(
        key,
        F.row_number().over(wv).cast("int").alias("version"),
        F.col(day).alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *tracked,
    )


def scd2_apply_day(
    dim: DataFrame, staged: DataFrame, key: str, tracked: Sequence[str], day: str
) -> DataFrame:
    """Apply one day's staged rows (one per key) to an SCD2 dimension.

    ``dim`` has ``key``, ``valid_from``, ``valid_to``, ``is_current`` and the
    tracked columns.  A changed key's current version is closed at
    ``day - 1`` and a version opened from ``day``; a version opened on the
    same day is replaced instead; new keys get a first version; unchanged
    keys are untouched.  Applying the same day twice changes nothing.
    """
    at = F.to_date(F.lit(day))
    cur = dim.filter(F.col("is_current"))
    hist = dim.filter(~F.col("is_current"))
    s = staged.select(key, *[F.col(c).alias("_new_" + c) for c in tracked], F.lit(True).alias("_new_present"))
    j = cur.join(s, key, "full")
    has_new = F.col("_new_present")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col("_new_" + c))
    is_new_key = F.col("valid_from").isNull()
    kept = j.filter(has_new.isNull() | (~is_new_key & ~changed)).select(*dim.columns)
    closed = j.filter(has_new.isNotNull() & ~is_new_key & changed & (F.col("valid_from") < at)).select(
        key, "valid_from", F.date_sub(at, 1).alias("valid_to"), F.lit(False).alias("is_current"), *tracked
    )
    opened = j.filter(has_new.isNotNull() & (is_new_key | changed)).select(
        key,
        at.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *[F.col("_new_" + c).alias(c) for c in tracked],
    )
    return hist.unionByName(kept).unionByName(closed.select(*dim.columns)).unionByName(opened.select(*dim.columns))


def upsert(target: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """SCD1: keys in ``source`` take its ``cols`` (NULLs included); new keys are inserted.

    Columns of ``target`` outside ``cols`` keep their values, and are NULL for
    inserted keys.  Applying the same source twice gives the same table.
    """
    s = source.select(key, *[F.col(c).alias("_s_" + c) for c in cols], F.lit(True).alias("_hit"))
    j = target.join(s, key, "full")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in cols:
            out.append(F.when(F.col("_hit"), F.col("_s_" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Label keys inserted, deleted or updated between two snapshots (unchanged keys absent)."""
    o = old.select(key, *[F.col(c).alias("_o_" + c) for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias("_n_" + c) for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col("_o_" + c).eqNullSafe(F.col("_n_" + c))
    label = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(changed, F.lit("update"))
    )
    return j.select(key, label.alias("change")).filter(F.col("change").isNotNull())


def state_as_of(log: DataFrame, key: str, ts: str, order: Sequence[str], as_of: str) -> DataFrame:
    """Each key's winning row (greatest ``order``) among rows with ``ts`` <= ``as_of``."""
    seen = log.filter(F.col(ts) <= F.to_timestamp(F.lit(as_of)))
    return first_by(seen, [key], list(order), descending=True)


def scd3(
    rows: DataFrame, key: str, order: Sequence[Column], col: str
) -> DataFrame:
    """Current and previous value of ``col`` after applying ``rows`` in ``order`` per key.

    A row changes the value when it differs NULL-safely from the current one;
    the previous value is the one replaced by the last change (NULL when the
    value never changed).
    """
    w = Window.partitionBy(key).orderBy(*order)
    d = rows.select(key, col, F.lag(col).over(w).alias("_prev"), F.row_number().over(w).alias("_rn"))
    changes = d.filter((F.col("_rn") > 1) & ~F.col(col).eqNullSafe(F.col("_prev")))
    last_change = first_by(changes.select(key, "_rn", F.col("_prev").alias("previous_" + col)), [key], ["_rn"], descending=True)
    last_row = first_by(d.select(key, "_rn", F.col(col).alias("current_" + col)), [key], ["_rn"], descending=True)
    return last_row.join(last_change.drop("_rn"), key, "left").drop("_rn")
