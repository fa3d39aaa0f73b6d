"""Insurance jobs against a folder of landed tables: (spark, root) -> DataFrame.

Run parameters (valuation dates, snapshot ranges) are the job's defaults and
are written here once, so scheduled runs are reproducible.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import claim_ledger
from riverbend.plans import insurance as ins
from riverbend.plans import models, policy_store
from riverbend.session import checkpoint_root
from riverbend.sources.tables import load

VALUATION_DATE = "2026-01-01"
SNAPSHOT_FROM = "2025-12-01"
SNAPSHOT_TO = "2026-02-28"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load(spark, root, name)


def earned_premium(spark: SparkSession, root: str) -> DataFrame:
    return ins.earned_premium(_t(spark, root, "policies"), VALUATION_DATE)


def premium_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ins.premium_by_month(_t(spark, root, "policies")).drop("product_code", "region")


def policy_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ins.policy_daily_snapshot(_t(spark, root, "policies"), SNAPSHOT_FROM, SNAPSHOT_TO)


def policy_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ins.policy_cohorts(_t(spark, root, "policies"))


def premium_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ins.premium_kpis(_t(spark, root, "policies"), _t(spark, root, "treaties"))


def profitability_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ins.profitability_ratios(_t(spark, root, "policies"), _t(spark, root, "claims"))


def reinsurance_split(spark: SparkSession, root: str) -> DataFrame:
    return ins.reinsurance_split(
        _t(spark, root, "claims"), _t(spark, root, "policies"), _t(spark, root, "treaties")
    )


def median_premium_by_product(spark: SparkSession, root: str) -> DataFrame:
    return ins.median_premium_by_product(_t(spark, root, "policies"))


def premium_star_summary(spark: SparkSession, root: str) -> DataFrame:
    return ins.premium_star_summary(
        _t(spark, root, "policies"), _t(spark, root, "policyholders"), _t(spark, root, "coverages")
    )


def renewal_premium_increase(spark: SparkSession, root: str) -> DataFrame:
    return ins.renewal_premium_increase(_t(spark, root, "policies"))


def renewal_chains(spark: SparkSession, root: str) -> DataFrame:
    return ins.renewal_chains(_t(spark, root, "policies"))


def loss_ratio_paid(spark: SparkSession, root: str) -> DataFrame:
    return ins.loss_ratio_paid(_t(spark, root, "claims"), _t(spark, root, "policies"))


def loss_ratio_incurred(spark: SparkSession, root: str) -> DataFrame:
    return ins.loss_ratio_incurred(_t(spark, root, "claims"), _t(spark, root, "policies"))


def claims_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ins.claims_kpis(_t(spark, root, "claims"), _t(spark, root, "policies"))


def validate_claims(spark: SparkSession, root: str) -> DataFrame:
    checked = ins.validate_claims(_t(spark, root, "claims"), _t(spark, root, "policies"))
    return checked.select("claim_id", "is_valid", "failed_rules")


def claims_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    return ins.claims_daily_mart(_t(spark, root, "claims"), _t(spark, root, "policies"))


def renewal_features(spark: SparkSession, root: str) -> DataFrame:
    return ins.renewal_features(
        _t(spark, root, "policies"),
        _t(spark, root, "claims"),
        _t(spark, root, "policyholders"),
        VALUATION_DATE,
    )


def fraud_signals(spark: SparkSession, root: str) -> DataFrame:
    return ins.fraud_signals(
        _t(spark, root, "claims"), _t(spark, root, "policies"), _t(spark, root, "policyholders")
    )


def loss_triangle(spark: SparkSession, root: str) -> DataFrame:
    return ins.loss_triangle(_t(spark, root, "claims"))


def claim_zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ins.claim_zscore_anomalies(_t(spark, root, "claims"))


def claim_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    return ins.claim_rule_flags(_t(spark, root, "claims"), _t(spark, root, "policies"))


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    return ins.orphan_claims(_t(spark, root, "claims"), _t(spark, root, "policies"))


def latest_claim_per_policy(spark: SparkSession, root: str) -> DataFrame:
    return ins.latest_claim_per_policy(_t(spark, root, "claims"))


def second_largest_claim_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ins.second_largest_claim_by_type(_t(spark, root, "claims"))


def claim_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    return ins.claim_amount_profile(_t(spark, root, "claims"))


def claim_amount_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ins.claim_amount_percentiles_approx(_t(spark, root, "claims"))


def claim_description_words(spark: SparkSession, root: str) -> DataFrame:
    return ins.claim_description_words(_t(spark, root, "claims"))


# Rating factors used to re-rate the book: surcharge by risk band, discount by
# sales channel and for renewals, premium tax by region, flat policy fee by product.
BAND_SURCHARGE_PCT = {"A": 0.0, "B": 5.0, "C": 10.0, "D": 20.0, "E": 35.0}
CHANNEL_DISCOUNT_PCT = {"DIRECT": 5.0, "AGENT": 0.0, "BROKER": 2.5}
RENEWAL_DISCOUNT_PCT = 3.0
REGION_TAX_PCT = {"NORTH": 6.0, "SOUTH": 5.0, "EAST": 5.5, "WEST": 6.5, "CENTRAL": 5.0}
PRODUCT_FEE = {"AUTO": 15.0, "HOME": 25.0, "LIFE": 10.0, "HEALTH": 20.0, "TRAVEL": 5.0}


def rated_premium(spark: SparkSession, root: str) -> DataFrame:
    def table(values: dict, key: str, name: str, kind: str) -> DataFrame:
        return spark.createDataFrame([(k, Decimal(str(v))) for k, v in values.items()], f"{key} string, {name} {kind}")

    return models.rated_premium(
        models.quotes_from_policies(_t(spark, root, "policies")),
        table(BAND_SURCHARGE_PCT, "risk_band", "surcharge_pct", "decimal(5,2)"),
        table(CHANNEL_DISCOUNT_PCT, "channel", "discount_pct", "decimal(5,2)"),
        table(REGION_TAX_PCT, "region", "tax_pct", "decimal(5,2)"),
        table(PRODUCT_FEE, "product_code", "fee", "decimal(18,2)"),
        RENEWAL_DISCOUNT_PCT,
    )


def claim_fraud_scoring(spark: SparkSession, root: str) -> DataFrame:
    return models.claim_fraud_scores(
        _t(spark, root, "claims"), _t(spark, root, "policies"), _t(spark, root, "policyholders")
    )


def renewal_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.renewal_scores(
        _t(spark, root, "policies"), _t(spark, root, "claims"), _t(spark, root, "policyholders"), VALUATION_DATE
    )


def claim_reserve_development(spark: SparkSession, root: str) -> DataFrame:
    return claim_ledger.claim_reserve_development(_t(spark, root, "claim_transactions"), _t(spark, root, "claims"))


def claim_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return claim_ledger.claim_ledger_reconciliation(_t(spark, root, "claim_transactions"), _t(spark, root, "claims"))


def ibnr_estimate(spark: SparkSession, root: str) -> DataFrame:
    return claim_ledger.ibnr_estimate(_t(spark, root, "claim_transactions"), _t(spark, root, "claims"), "2025-12-31")


def policy_overview(spark: SparkSession, root: str) -> DataFrame:
    """Store the policy tables in buckets, and answer from there."""
    tables = {name: _t(spark, root, name) for name in policy_store.TABLES}
    policy_store.store_policies(tables, f"{checkpoint_root(spark)}/policy-store")
    return policy_store.policy_overview(spark)
