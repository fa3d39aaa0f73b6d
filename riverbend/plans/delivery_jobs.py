"""Delivery jobs against a folder of landed tables: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.plans import delivery as dl
from riverbend.sources.tables import load

# The instant at which zone demand and supply are measured.
DEMAND_AT = "2026-02-14 19:30:00"


def delivery_times(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_times(load(spark, root, "order_events"))


def delivery_delay_flags(spark: SparkSession, root: str) -> DataFrame:
    return dl.delivery_delay_flags(load(spark, root, "order_events"), load(spark, root, "delivery_orders"))


def orders_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return dl.orders_per_minute(load(spark, root, "order_events"))


def rider_utilization(spark: SparkSession, root: str) -> DataFrame:
    return dl.rider_utilization(load(spark, root, "order_events"), load(spark, root, "rider_shifts"))


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return dl.cancellation_rate(load(spark, root, "order_events"))


def zone_demand_supply(spark: SparkSession, root: str) -> DataFrame:
    return dl.zone_demand_supply(load(spark, root, "order_events"), load(spark, root, "rider_shifts"), DEMAND_AT)


def order_transition_check(spark: SparkSession, root: str) -> DataFrame:
    return dl.order_transition_check(load(spark, root, "order_events"))


def rider_overlapping_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dl.rider_overlapping_deliveries(load(spark, root, "order_events"))


def event_shift_asof(spark: SparkSession, root: str) -> DataFrame:
    return dl.event_shift_asof(load(spark, root, "order_events"), load(spark, root, "rider_shifts"))


def customer_inactivity_gaps(spark: SparkSession, root: str) -> DataFrame:
    return dl.customer_inactivity_gaps(load(spark, root, "delivery_orders"))


def zone_hourly_on_time(spark: SparkSession, root: str) -> DataFrame:
    return dl.zone_hourly_on_time(load(spark, root, "order_events"), load(spark, root, "delivery_orders"))


def restaurant_kitchen_load(spark: SparkSession, root: str) -> DataFrame:
    return dl.restaurant_kitchen_load(load(spark, root, "delivery_orders"))


def rider_shift_gaps(spark: SparkSession, root: str) -> DataFrame:
    return dl.rider_shift_gaps(load(spark, root, "rider_shifts"), load(spark, root, "order_events"))
