"""Policy-log and holder-history jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import history_jobs as jobs
from riverbend.plans import history_sql as sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.policy_versions_from_log, sql.POLICY_VERSIONS_FROM_LOG),
    (jobs.policy_state_as_of, sql.POLICY_STATE_AS_OF),
    (jobs.policy_bitemporal_view, sql.POLICY_BITEMPORAL_VIEW),
    (jobs.policy_change_transitions, sql.POLICY_CHANGE_TRANSITIONS),
    (jobs.policy_change_duplicates, sql.POLICY_CHANGE_DUPLICATES),
    (jobs.holder_current_upsert, sql.HOLDER_CURRENT_UPSERT),
    (jobs.holder_snapshot_diff, sql.HOLDER_SNAPSHOT_DIFF),
    (jobs.holder_scd2_merge, sql.HOLDER_SCD2_MERGE),
    (jobs.holder_version_as_of, sql.HOLDER_VERSION_AS_OF),
    (jobs.holder_change_flags, sql.HOLDER_CHANGE_FLAGS),
    (jobs.holder_contact_fill_forward, sql.HOLDER_CONTACT_FILL_FORWARD),
    (jobs.holder_address_scd3, sql.HOLDER_ADDRESS_SCD3),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, reference), job.__name__)
