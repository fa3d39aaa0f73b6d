"""Policies and what refers to them, stored for repeated joins on the policy id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.sources.files import write_bucketed

TABLES = ("policies", "coverages", "claims", "policy_changes")
MONEY = "decimal(38,2)"


def store_policies(tables: Mapping[str, DataFrame], folder: str, buckets: int = 32) -> None:
    """Replace the stored tables: each hashed into the same buckets by ``policy_id``, and sorted by it.

    Their names are ``stored_`` and the name of the table; their files lie below ``folder``.
    """
    for name in TABLES:
        write_bucketed(tables[name], f"stored_{name}", buckets, "policy_id", f"{folder}/{name}")


def policy_overview(spark: SparkSession) -> DataFrame:
    """Coverages, claims and endorsements of every stored policy.  Neither joins nor totals move any row."""
    total = lambda column: F.sum(F.coalesce(column, F.lit(0))).cast(MONEY)
    coverages = spark.table("stored_coverages").groupBy("policy_id").agg(
        F.count("*").alias("coverages"), total("coverage_limit").alias("coverage_limit")
    )
    incurred = F.coalesce("paid_amount", F.lit(0)) + F.coalesce("reserve_amount", F.lit(0))
    claims = spark.table("stored_claims").groupBy("policy_id").agg(F.count("*").alias("claims"), total(incurred).alias("incurred"))
    changes = spark.table("stored_policy_changes").groupBy("policy_id", "change_id").agg(F.max("changed_at").alias("changed_at"))
    changes = changes.groupBy("policy_id").agg(F.count("*").alias("changes"), F.max("changed_at").alias("last_changed_at"))
    joined = spark.table("stored_policies").select("policy_id", "product_code", "premium_amount")
    for part in (coverages, claims, changes):
        joined = joined.join(part, "policy_id", "left")
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return joined.select(
        *("policy_id", "product_code", "premium_amount"),
        *(zero("coverages", "long"), zero("coverage_limit", MONEY), zero("claims", "long"), zero("incurred", MONEY)),
        *(zero("changes", "long"), "last_changed_at"),
    )


POLICY_OVERVIEW = """
SELECT p.policy_id, p.product_code, p.premium_amount,
       coalesce(v.n, 0) AS coverages, CAST(coalesce(v.total, 0) AS DECIMAL(38,2)) AS coverage_limit,
       coalesce(c.n, 0) AS claims, CAST(coalesce(c.total, 0) AS DECIMAL(38,2)) AS incurred,
       coalesce(e.n, 0) AS changes, e.last_changed_at
FROM policies p
LEFT JOIN (SELECT policy_id, count(*) AS n, sum(coverage_limit) AS total FROM coverages GROUP BY 1) v USING (policy_id)
LEFT JOIN (SELECT policy_id, count(*) AS n, sum(coalesce(paid_amount, 0) + coalesce(reserve_amount, 0)) AS total
           FROM claims GROUP BY 1) c USING (policy_id)
LEFT JOIN (SELECT policy_id, count(DISTINCT change_id) AS n, max(changed_at) AS last_changed_at
           FROM policy_changes GROUP BY 1) e USING (policy_id)
"""
