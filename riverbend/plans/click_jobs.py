"""Click jobs as they run against a landed topic folder: (spark, root) -> DataFrame.

Each function reads the ``click_messages`` table below ``root`` and returns
one result; they are the units a scheduler (or a test) calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.functions.click_rules import EVENT_COLUMNS
from riverbend.plans import clickstream as cs
from riverbend.plans import click_tables, sales_warehouse
from riverbend.session import checkpoint_root, materialize, new_folder
from riverbend.sources.tables import load
from riverbend.sources.topic import write_topic_files


def messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "click_messages")


def events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Valid events with the named columns, or all of them."""
    return cs.valid_click_events(messages(spark, root), columns or EVENT_COLUMNS)


def stored_events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Valid events written once, for jobs that scan them more than once."""
    return materialize(events(spark, root, *columns), "click-events")


def events_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return cs.events_daily_summary(events(spark, root))


def events_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    return cs.events_hourly_summary(events(spark, root))


def click_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the rejected messages in a quarantine table."""
    return materialize(cs.quarantined_messages(messages(spark, root)), "click-quarantine")


def click_gold_daily(spark: SparkSession, root: str) -> DataFrame:
    daily = events(spark, root, "event_ts", "country", "action", "price", "quantity")
    return click_tables.write_gold(spark, daily, new_folder(spark, "click-gold-daily"))


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    return cs.recent_events(events(spark, root), 100)


def recent_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return cs.recent_action_counts(events(spark, root), 100)


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_sessions(stored_events(spark, root, "user_id", "event_ts"))


def user_active_streaks(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_active_streaks(events(spark, root, "user_id", "event_ts"), 3)


def user_activity_islands(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_islands(events(spark, root, "user_id", "event_ts"))


def user_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_day_gaps(events(spark, root, "user_id", "event_ts"))


def first_purchase_after_cart(spark: SparkSession, root: str) -> DataFrame:
    return cs.first_purchase_after_cart(stored_events(spark, root, "user_id", "action", "event_ts"))


def top_products_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_products_with_ties(events(spark, root), 3)


def top_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    return cs.top_products_per_country(events(spark, root), 5)


def product_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    return cs.product_daily_rank(events(spark, root))


def user_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_skew_profile(messages(spark, root))


def user_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_revenue_totals(events(spark, root, "user_id", "action", "price", "quantity"))


def user_event_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_event_enrichment(stored_events(spark, root))


def price_zscore_by_product(spark: SparkSession, root: str) -> DataFrame:
    return cs.price_zscore_by_product(stored_events(spark, root, "product", "price"))


def user_running_spend(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_running_spend(stored_events(spark, root, "user_id", "action", "event_ts", "price", "quantity"))


def hourly_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return cs.hourly_unique_users_approx(events(spark, root))


def click_topic_batch_read(spark: SparkSession, root: str) -> DataFrame:
    return cs.topic_partition_audit(messages(spark, root))


def click_json_paths(spark: SparkSession, root: str) -> DataFrame:
    return cs.json_paths(messages(spark, root))


def click_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the valid events as files, and read them back."""
    path = new_folder(spark, "click-messages")
    write_topic_files(cs.keyed_json_messages(events(spark, root)), path)
    return cs.published_events(spark.read.parquet(path))


def click_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cs.conversion_funnel(events(spark, root))


def click_session_attribution(spark: SparkSession, root: str) -> DataFrame:
    return cs.session_attribution(events(spark, root))


def topic_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return cs.topic_arrival_lag(messages(spark, root))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cs.user_retention_cohorts(events(spark, root, "user_id", "event_ts"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return cs.products_bought_together(events(spark, root))


def click_event_pages(spark: SparkSession, root: str) -> DataFrame:
    return cs.write_event_pages(events(spark, root), new_folder(spark, "event-pages"))


def sales_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: load(spark, root, name) for name in sales_warehouse.REQUIRED}
    return sales_warehouse.load_warehouse(spark, tables, f"{checkpoint_root(spark)}/sales-warehouse")
