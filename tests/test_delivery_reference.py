"""Delivery jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from riverbend.plans import delivery_jobs as jobs
from riverbend.plans import delivery_sql as sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.delivery_times, sql.DELIVERY_TIMES),
    (jobs.delivery_delay_flags, sql.DELIVERY_DELAY_FLAGS),
    (jobs.orders_per_minute, sql.ORDERS_PER_MINUTE),
    (jobs.rider_utilization, sql.RIDER_UTILIZATION),
    (jobs.cancellation_rate, sql.CANCELLATION_RATE),
    (jobs.zone_demand_supply, sql.ZONE_DEMAND_SUPPLY),
    (jobs.order_transition_check, sql.ORDER_TRANSITION_CHECK),
    (jobs.rider_overlapping_deliveries, sql.RIDER_OVERLAPPING_DELIVERIES),
    (jobs.event_shift_asof, sql.EVENT_SHIFT_ASOF),
    (jobs.customer_inactivity_gaps, sql.CUSTOMER_INACTIVITY_GAPS),
    (jobs.restaurant_kitchen_load, sql.RESTAURANT_KITCHEN_LOAD),
    (jobs.rider_shift_gaps, sql.RIDER_SHIFT_GAPS),
    (jobs.zone_hourly_on_time, sql.ZONE_HOURLY_ON_TIME),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, duck, sf_dir, job, reference):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, reference), job.__name__)
