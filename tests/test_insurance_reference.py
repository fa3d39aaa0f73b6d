"""Insurance jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import insurance_jobs as jobs
from riverbend.plans import insurance_sql as sql
from riverbend.plans.policy_store import POLICY_OVERVIEW
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.earned_premium, sql.EARNED_PREMIUM),
    (jobs.ibnr_estimate, sql.IBNR_ESTIMATE),
    (jobs.policy_overview, POLICY_OVERVIEW),
    (jobs.premium_by_month, sql.PREMIUM_BY_MONTH),
    (jobs.policy_daily_snapshot, sql.POLICY_DAILY_SNAPSHOT),
    (jobs.policy_cohorts, sql.POLICY_COHORTS),
    (jobs.median_premium_by_product, sql.MEDIAN_PREMIUM_BY_PRODUCT),
    (jobs.premium_star_summary, sql.PREMIUM_STAR_SUMMARY),
    (jobs.renewal_premium_increase, sql.RENEWAL_PREMIUM_INCREASE),
    (jobs.loss_ratio_paid, sql.LOSS_RATIO_PAID),
    (jobs.loss_ratio_incurred, sql.LOSS_RATIO_INCURRED),
    (jobs.claims_kpis, sql.CLAIMS_KPIS),
    (jobs.validate_claims, sql.VALIDATE_CLAIMS),
    (jobs.claims_daily_mart, sql.CLAIMS_DAILY_MART),
    (jobs.renewal_features, sql.RENEWAL_FEATURES),
    (jobs.fraud_signals, sql.FRAUD_SIGNALS),
    (jobs.loss_triangle, sql.LOSS_TRIANGLE),
    (jobs.claim_zscore_anomalies, sql.CLAIM_ZSCORE_ANOMALIES),
    (jobs.claim_rule_flags, sql.CLAIM_RULE_FLAGS),
    (jobs.orphan_claims, sql.ORPHAN_CLAIMS),
    (jobs.latest_claim_per_policy, sql.LATEST_CLAIM_PER_POLICY),
    (jobs.second_largest_claim_by_type, sql.SECOND_LARGEST_CLAIM_BY_TYPE),
    (jobs.claim_amount_profile, sql.CLAIM_AMOUNT_PROFILE),
    (jobs.claim_description_words, sql.CLAIM_DESCRIPTION_WORDS),
    (jobs.reinsurance_split, sql.REINSURANCE_SPLIT),
    (jobs.profitability_ratios, sql.PROFITABILITY_RATIOS),
    (jobs.premium_kpis, sql.PREMIUM_KPIS),
    (jobs.claim_reserve_development, sql.CLAIM_RESERVE_DEVELOPMENT),
    (jobs.claim_ledger_reconciliation, sql.CLAIM_LEDGER_RECONCILIATION),
    (jobs.rated_premium, sql.RATED_PREMIUM),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, reference), job.__name__)
