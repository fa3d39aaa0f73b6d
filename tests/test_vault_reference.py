"""Data Vault jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import vault_jobs as jobs
from riverbend.plans import vault_sql as sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.vault_hub_policyholder, sql.VAULT_HUB_POLICYHOLDER),
    (jobs.vault_hub_policy, sql.VAULT_HUB_POLICY),
    (jobs.vault_link_policy_holder, sql.VAULT_LINK_POLICY_HOLDER),
    (jobs.vault_sat_policyholder, sql.VAULT_SAT_POLICYHOLDER),
    (jobs.vault_pit_policyholder, sql.VAULT_PIT_POLICYHOLDER),
    (jobs.vault_bridge_policy_claim, sql.VAULT_BRIDGE_POLICY_CLAIM),
    (jobs.vault_same_as_holders, sql.VAULT_SAME_AS_HOLDERS),
    (jobs.vault_holder_mart, sql.VAULT_HOLDER_MART),
    (jobs.mask_policyholder_pii, sql.MASK_POLICYHOLDER_PII),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, reference), job.__name__)
