"""Policy-log and holder-history jobs against a folder of landed tables: (spark, root) -> DataFrame.

The valuation instants below are the jobs' run parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import history as hs
from riverbend.session import new_folder
from riverbend.sources.tables import load
from riverbend.sources.versions import write_version

STATE_AS_OF = "2025-06-30 23:59:59.999999"
BITEMPORAL_VALID_AT = "2025-12-31 23:59:59.999999"
BITEMPORAL_KNOWN_AT = "2026-01-05 00:00:00"
HOLDER_VERSION_AT = "2026-02-01"
SNAPSHOT_OLD = "2026-01-31"
SNAPSHOT_NEW = "2026-02-28"


def policy_versions_from_log(spark: SparkSession, root: str) -> DataFrame:
    return hs.policy_versions(load(spark, root, "policy_changes"))


def policy_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    return hs.policy_state(load(spark, root, "policy_changes"), STATE_AS_OF)


def policy_bitemporal_view(spark: SparkSession, root: str) -> DataFrame:
    return hs.policy_state(load(spark, root, "policy_changes"), BITEMPORAL_VALID_AT, BITEMPORAL_KNOWN_AT)


def policy_change_transitions(spark: SparkSession, root: str) -> DataFrame:
    return hs.policy_change_transitions(load(spark, root, "policy_changes"))


def policy_change_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return hs.policy_change_duplicates(load(spark, root, "policy_changes"))


def holder_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_scd2(load(spark, root, "policyholders"), load(spark, root, "holder_extracts"))


def holder_version_as_of(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_version_as_of(holder_scd2_merge(spark, root), HOLDER_VERSION_AT)


def holder_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged holders as a new version; the table they are read from stays as it is."""
    merged = hs.holder_current(load(spark, root, "policyholders"), load(spark, root, "holder_extracts"))
    return write_version(merged, new_folder(spark, "holders"), SNAPSHOT_NEW)


def holder_address_scd3(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_address_scd3(load(spark, root, "policyholders"), load(spark, root, "holder_extracts"))


def holder_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_snapshot_diff(
        load(spark, root, "policyholders"), load(spark, root, "holder_extracts"), SNAPSHOT_OLD, SNAPSHOT_NEW
    )


def holder_change_flags(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_change_flags(load(spark, root, "holder_extracts"))


def holder_contact_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    return hs.holder_contact_fill_forward(load(spark, root, "holder_extracts"))
