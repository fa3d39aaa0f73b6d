"""History of policies and policyholders: change logs, SCD1/2/3, snapshots, time travel.

The endorsement log carries a full row image per change with a business
time (``changed_at``) and a known time (``loaded_at``); holder extracts are
daily deltas of holder attributes.  Past states are rebuilt from these logs
rather than from a versioned table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators import scd, transitions
from riverbend.operators.dedup import duplicate_groups, first_by
from riverbend.sources import versions

# Attributes whose changes open a new policy version.
POLICY_TRACKED = ("premium_amount", "sum_insured", "risk_band", "policy_status")
# Order of changes within a policy.
CHANGE_ORDER = ("changed_at", "change_seq", "change_id")
# Holder attributes tracked by the holder dimension.
HOLDER_TRACKED = ("full_name", "email", "phone", "address", "segment")
# Policy lifecycle: change types allowed after each type (None = a policy's first change).
POLICY_STEPS = {
    None: {"NEW"},
    "NEW": {"ENDORSE", "CANCEL"},
    "ENDORSE": {"ENDORSE", "CANCEL"},
    "REINSTATE": {"ENDORSE", "CANCEL"},
    "CANCEL": {"REINSTATE"},
}


def unique_changes(changes: DataFrame) -> DataFrame:
    """The endorsement log with repeated deliveries of a change id counted once."""
    return changes.dropDuplicates(["change_id"])


def policy_versions(changes: DataFrame) -> DataFrame:
    """Numbered SCD2 versions per policy, the last change of a UTC day winning."""
    c = unique_changes(changes).withColumn("_day", F.to_date("changed_at"))
    return scd.versions_from_changes(c, "policy_id", "_day", CHANGE_ORDER, POLICY_TRACKED)


def policy_state(changes: DataFrame, as_of: str, known_at: str | None = None) -> DataFrame:
    """Every policy's state at business time ``as_of``, optionally as known at ``known_at``.

    The winning change is the greatest by (changed_at, change_seq, change_id)
    among changes in effect; a winning CANCEL removes the policy.  With
    ``known_at``, changes loaded later are ignored, so late arrivals do not
    rewrite what was known.
    """
    c = changes
    if known_at is not None:
        c = c.filter(F.col("loaded_at") <= F.to_timestamp(F.lit(known_at)))
    win = scd.state_as_of(c, "policy_id", "changed_at", CHANGE_ORDER, as_of)
    return win.filter(F.col("change_type") != "CANCEL").select(
        "policy_id", "change_seq", "changed_at", *POLICY_TRACKED
    )


def policy_change_transitions(changes: DataFrame) -> DataFrame:
    """Endorsement-log steps the policy lifecycle does not allow."""
    c = unique_changes(changes)
    bad = transitions.invalid_steps(c, "policy_id", ["change_seq", "changed_at", "change_id"], "change_type", POLICY_STEPS)
    return bad.select("change_id", "policy_id", "change_seq", "previous_type", "change_type")


def policy_change_duplicates(changes: DataFrame) -> DataFrame:
    """Surplus copies of rows equal in every column, per change id."""
    return duplicate_groups(changes, ["change_id", "policy_id"])


def latest_change_per_policy(changes: DataFrame) -> DataFrame:
    """Each policy's greatest change by (changed_at, change_seq, change_id), CANCEL included."""
    return first_by(changes, ["policy_id"], list(CHANGE_ORDER), descending=True).select(
        "policy_id", "change_id", "change_seq", "change_type", "changed_at", *POLICY_TRACKED
    )


# ---------------------------------------------------------------- holders


def _extract_order():
    cols = ["extract_date", "extracted_at", "record_source", "email", "phone", "address", "full_name", "segment"]
    return [F.col(c).asc_nulls_first() for c in cols]


def daily_holder_rows(extracts: DataFrame) -> DataFrame:
    """Per holder and extract date, the row with the greatest extracted_at
    (ties: greatest record_source, then email)."""
    return first_by(
        extracts.select("policyholder_id", "extract_date", "extracted_at", "record_source", *HOLDER_TRACKED),
        ["policyholder_id", "extract_date"],
        ["extracted_at", "record_source", "email"],
        descending=True,
    )


def holder_scd2(holders: DataFrame, extracts: DataFrame) -> DataFrame:
    """The SCD2 holder dimension after applying every daily extract in date order.

    Equivalent to applying the days one by one with
    :func:`riverbend.operators.scd.scd2_apply_day`: each holder starts with a
    version from ``customer_since``; an extract that changes the tracked
    attributes closes the current version the day before and opens a new
    one; a change on the same day replaces that day's version.
    """
    start = holders.select(
        "policyholder_id", F.col("customer_since").alias("_day"), F.lit(0).alias("_src"), *HOLDER_TRACKED
    )
    daily = daily_holder_rows(extracts).select(
        "policyholder_id", F.col("extract_date").alias("_day"), F.lit(1).alias("_src"), *HOLDER_TRACKED
    )
    v = scd.versions_from_changes(
        start.unionByName(daily), "policyholder_id", "_day", ["_src"], HOLDER_TRACKED
    )
    return v.select("policyholder_id", "valid_from", "valid_to", "is_current", *HOLDER_TRACKED)


def holder_version_as_of(dim: DataFrame, at: str) -> DataFrame:
    """Holder attributes of the version valid on ``at`` (both ends inclusive)."""
    d = F.to_date(F.lit(at))
    return dim.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d <= F.col("valid_to")))).select(
        "policyholder_id", "valid_from", *HOLDER_TRACKED
    )


def latest_holder_rows(extracts: DataFrame) -> DataFrame:
    """Per holder, the extract row with the greatest (extract_date, extracted_at),
    ties by greatest record_source, then email."""
    return first_by(
        extracts.select("policyholder_id", "extract_date", "extracted_at", "record_source", *HOLDER_TRACKED),
        ["policyholder_id"],
        ["extract_date", "extracted_at", "record_source", "email"],
        descending=True,
    )


def holder_current(holders: DataFrame, extracts: DataFrame) -> DataFrame:
    """SCD1 holder table: latest extract values for holders present, inserts for new ones."""
    target = holders.select("policyholder_id", *HOLDER_TRACKED)
    return scd.upsert(target, latest_holder_rows(extracts), "policyholder_id", HOLDER_TRACKED)


def holder_snapshot_diff(holders: DataFrame, extracts: DataFrame, old: str, new: str) -> DataFrame:
    """Holders inserted, updated or deleted between the states at two dates."""

    def state(d: str) -> DataFrame:
        return holder_current(holders, extracts.filter(F.col("extract_date") <= F.to_date(F.lit(d))))

    return scd.diff_snapshots(state(old), state(new), "policyholder_id", HOLDER_TRACKED)


def holder_address_scd3(holders: DataFrame, extracts: DataFrame) -> DataFrame:
    """Current and previous address per holder after applying the extracts in order."""
    start = holders.select(
        "policyholder_id",
        F.lit(0).alias("_src"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("extract_date", "date"), ("extracted_at", "timestamp"))],
        *[F.lit(None).cast("string").alias(c) for c in ("record_source", "email", "phone", "full_name", "segment")],
        "address",
    )
    rows = extracts.select(
        "policyholder_id",
        F.lit(1).alias("_src"),
        "extract_date",
        "extracted_at",
        "record_source",
        "email",
        "phone",
        "full_name",
        "segment",
        "address",
    )
    out = scd.scd3(start.unionByName(rows), "policyholder_id", [F.col("_src"), *_extract_order()], "address")
    return out.select("policyholder_id", "current_address", "previous_address")


def _ordered_extracts(extracts: DataFrame) -> tuple[DataFrame, Window]:
    rows = extracts.distinct()
    return rows, Window.partitionBy("policyholder_id").orderBy(*_extract_order())


def holder_change_flags(extracts: DataFrame) -> DataFrame:
    """Per distinct extract row: the holder's previous address and a 0/1 changed flag."""
    rows, w = _ordered_extracts(extracts)
    prev = F.lag("address").over(w)
    first = F.row_number().over(w) == 1
    return rows.select(
        "policyholder_id",
        "extract_date",
        "extracted_at",
        "address",
        prev.alias("previous_address"),
        F.when(first, 0).otherwise((~F.col("address").eqNullSafe(prev)).cast("int")).alias("changed"),
    )


def holder_contact_fill_forward(extracts: DataFrame) -> DataFrame:
    """Per distinct extract row: last known email and phone carried forward."""
    rows, w = _ordered_extracts(extracts)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "policyholder_id",
        "extract_date",
        "extracted_at",
        F.last("email", ignorenulls=True).over(run).alias("email_filled"),
        F.last("phone", ignorenulls=True).over(run).alias("phone_filled"),
    )


def apply_holder_day(spark, dim_base: str, holders: DataFrame, extracts: DataFrame, day: str) -> DataFrame:
    """One daily run of the SCD2 holder dimension, written as a new version.

    Reads the latest version before ``day`` (or starts from the holder master,
    one version per holder from ``customer_since``), applies that day's
    extract rows and writes ``version=day``.  The version read is never the
    one written, and rerunning a day gives the same rows.
    """
    current = versions.read_version(spark, dim_base, before=day)
    if current is None:
        current = holders.select(
            "policyholder_id",
            F.col("customer_since").alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
            *HOLDER_TRACKED,
        )
    staged = daily_holder_rows(extracts).filter(F.col("extract_date") == F.to_date(F.lit(day)))
    new = scd.scd2_apply_day(current, staged, "policyholder_id", HOLDER_TRACKED, day)
    return versions.write_version(new, dim_base, day)


def upsert_holders_to(spark, holders: DataFrame, extracts: DataFrame, base: str, version: str) -> DataFrame:
    """SCD1 holder table after the extracts, written as a new version beside the table it reads."""
    return versions.write_version(holder_current(holders, extracts), base, version)
