"""Click jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import click_jobs as jobs
from riverbend.plans import clickstream_sql as sql
from riverbend.plans.sales_warehouse import SALES_WAREHOUSE_LOAD
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.events_daily_summary, sql.EVENTS_DAILY_SUMMARY),
    (jobs.events_hourly_summary, sql.EVENTS_HOURLY_SUMMARY),
    (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (jobs.click_event_pages, sql.CLICK_EVENT_PAGES),
    (jobs.sales_warehouse_load, SALES_WAREHOUSE_LOAD),
    (jobs.click_gold_daily, sql.CLICK_GOLD_DAILY),
    (jobs.recent_events, sql.RECENT_EVENTS),
    (jobs.recent_action_counts, sql.RECENT_ACTION_COUNTS),
    (jobs.click_sessions, sql.CLICK_SESSIONS),
    (jobs.user_activity_islands, sql.USER_ACTIVITY_ISLANDS),
    (jobs.user_active_streaks, sql.USER_ACTIVE_STREAKS),
    (jobs.user_day_gaps, sql.USER_DAY_GAPS),
    (jobs.first_purchase_after_cart, sql.FIRST_PURCHASE_AFTER_CART),
    (jobs.top_products_with_ties, sql.TOP_PRODUCTS_WITH_TIES),
    (jobs.top_products_per_country, sql.TOP_PRODUCTS_PER_COUNTRY),
    (jobs.product_daily_rank, sql.PRODUCT_DAILY_RANK),
    (jobs.user_skew_profile, sql.USER_SKEW_PROFILE),
    (jobs.user_revenue_totals, sql.USER_REVENUE_TOTALS),
    (jobs.user_event_enrichment, sql.USER_EVENT_ENRICHMENT),
    (jobs.price_zscore_by_product, sql.PRICE_ZSCORE_BY_PRODUCT),
    (jobs.user_running_spend, sql.USER_RUNNING_SPEND),
    (jobs.click_topic_batch_read, sql.CLICK_TOPIC_BATCH_READ),
    (jobs.click_json_paths, sql.CLICK_JSON_PATHS),
    (jobs.click_conversion_funnel, sql.CLICK_CONVERSION_FUNNEL),
    (jobs.user_retention_cohorts, sql.USER_RETENTION_COHORTS),
    (jobs.click_session_attribution, sql.CLICK_SESSION_ATTRIBUTION),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, reference), job.__name__)


def test_topic_arrival_lag(spark, duck, sf_dir):
    got = {tuple(r[:2]): r[2:] for r in jobs.topic_arrival_lag(spark, sf_dir).selectExpr("partition", "unix_seconds(arrival_hour)", "* except (partition, arrival_hour)").collect()}
    rows = duck.execute(f"SELECT \"partition\", epoch(arrival_hour)::BIGINT, * EXCLUDE (\"partition\", arrival_hour) FROM ({sql.TOPIC_ARRIVAL_LAG})").fetchall()
    assert len(got) == len(rows)
    for row in rows:
        assert got[row[:2]] == pytest.approx(row[2:])


def test_quarantine_lists_exactly_the_invalid_messages(spark, duck, sf_dir):
    got = [r[:3] for r in spark_rows(jobs.click_quarantine(spark, sf_dir))]
    assert_same_rows(got, duck_rows(duck, sql.CLICK_QUARANTINE_KEYS), "click_quarantine")
    reasons = jobs.click_quarantine(spark, sf_dir).select("reasons").collect()
    assert all(len(r[0]) > 0 for r in reasons)
