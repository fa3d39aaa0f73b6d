"""Data Vault jobs against a folder of landed tables: (spark, root) -> DataFrame.

Each job loads into an empty target and returns the loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import vault as dv
from riverbend.sources.tables import load

# Point-in-time snapshot dates: every Sunday of the reporting window.
PIT_FIRST_SUNDAY = "2026-01-04"
PIT_LAST_SUNDAY = "2026-02-22"
BRIDGE_SNAPSHOT = "2026-01-31"
# Salt prepended to national ids before hashing (empty: plain SHA-256).
PII_SALT = ""


def vault_hub_policyholder(spark: SparkSession, root: str) -> DataFrame:
    return dv.holder_hub(load(spark, root, "policyholders"), load(spark, root, "holder_extracts"))


def vault_hub_policy(spark: SparkSession, root: str) -> DataFrame:
    return dv.policy_hub(load(spark, root, "policies"))


def vault_link_policy_holder(spark: SparkSession, root: str) -> DataFrame:
    return dv.policy_holder_link(load(spark, root, "policies"))


def vault_sat_policyholder(spark: SparkSession, root: str) -> DataFrame:
    return dv.holder_satellite(load(spark, root, "holder_extracts"))


def vault_pit_policyholder(spark: SparkSession, root: str) -> DataFrame:
    return dv.point_in_time(vault_sat_policyholder(spark, root), dv.sundays(PIT_FIRST_SUNDAY, PIT_LAST_SUNDAY))


def vault_bridge_policy_claim(spark: SparkSession, root: str) -> DataFrame:
    return dv.policy_claim_bridge(load(spark, root, "policies"), load(spark, root, "claims"), BRIDGE_SNAPSHOT)


def vault_same_as_holders(spark: SparkSession, root: str) -> DataFrame:
    return dv.same_as_holders(load(spark, root, "policyholders"))


def vault_holder_mart(spark: SparkSession, root: str) -> DataFrame:
    return dv.holder_mart(
        vault_hub_policyholder(spark, root),
        vault_sat_policyholder(spark, root),
        load(spark, root, "policyholders"),
        load(spark, root, "policies"),
    )


def mask_policyholder_pii(spark: SparkSession, root: str) -> DataFrame:
    return dv.mask_pii(load(spark, root, "policyholders"), PII_SALT)
