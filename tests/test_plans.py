"""Physical plans: pushdown, pruning, partition pruning, and no nested loops or single-task windows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from riverbend.plans import click_jobs, delivery_jobs, insurance_jobs
from riverbend.plans import insurance as ins


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf_dir):
    plan = plan_of(insurance_jobs.earned_premium(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(policy_status), EqualTo(policy_status,ACTIVE)]" in plan
    assert "ReadSchema: struct<policy_id:string,policy_status:string,effective_date:date,expiry_date:date,premium_amount" in plan
    for unused in ("policy_number", "channel", "sum_insured", "created_at"):
        assert unused not in plan


def test_click_scan_reads_only_the_needed_columns(spark, sf_dir):
    plan = plan_of(click_jobs.events_daily_summary(spark, sf_dir))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_per_key_operators_use_no_nested_loops(spark, sf_dir):
    for df in (
        click_jobs.first_purchase_after_cart(spark, sf_dir),
        click_jobs.click_sessions(spark, sf_dir),
        click_jobs.user_running_spend(spark, sf_dir),
        delivery_jobs.rider_overlapping_deliveries(spark, sf_dir),
        delivery_jobs.event_shift_asof(spark, sf_dir),
    ):
        plan = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_windows_are_partitioned(spark, sf_dir):
    for df in (
        click_jobs.click_sessions(spark, sf_dir),
        insurance_jobs.fraud_signals(spark, sf_dir),
        insurance_jobs.claim_amount_profile(spark, sf_dir),
    ):
        assert "SinglePartition" not in plan_of(df)


def test_claims_split_is_written_onward_and_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="riverbend-claims-")
    pol = spark.createDataFrame([("P1", dt.date(2025, 1, 1), dt.date(2026, 1, 1), "AUTO", "N")],
                                "policy_id string, effective_date date, expiry_date date, product_code string, region string")
    claims = spark.createDataFrame(
        [("c1", "P1", dt.date(2025, 3, 1), dt.date(2025, 3, 2), Decimal("10")),
         ("c2", "P9", dt.date(2025, 3, 1), None, Decimal("10"))],
        "claim_id string, policy_id string, loss_date date, report_date date, claimed_amount decimal(18,2)",
    )
    ok, bad = os.path.join(folder, "valid"), os.path.join(folder, "rejected")
    ins.write_claims_split(ins.validate_claims(claims, pol), ok, bad)
    assert [r.claim_id for r in spark.read.parquet(ok).collect()] == ["c1"]
    rejected = spark.read.parquet(bad).collect()
    assert [(r.claim_id, list(r.failed_rules)) for r in rejected] == [("c2", ["unknown_policy"])]
