"""Streaming jobs over delivery order events: alerts on late acceptances, and a table of milestones.

Both depend only on the events themselves, not on their order of arrival, their
repeats, or the batches they come in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.sources.versions import publish, published_path, version_path
from riverbend.streaming.keyed_tables import copies, merge_batch, newest, read_table, replacing
from riverbend.streaming.state import state_on_disk

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}

WAITING, LATE, IN_TIME = "waiting", "late", "in time"


def follow_orders(rows: DataFrame, within: int) -> DataFrame:
    """What is known of each order: its earliest placement and acceptance, and how it stands now.

    ``rows`` may hold an order several times, and any of them may be a copy.
    """
    known = rows.groupBy("order_id").agg(
        F.min(F.when(F.col("placed_at").isNotNull(), F.struct("placed_at", "event_id", "zone"))).alias("placed"),
        F.min("accepted_at").alias("accepted_at"),
    ).select("order_id", "placed.*", "accepted_at")
    due = F.col("placed_at") + within * 1_000_000
    over = F.coalesce("accepted_at", F.unix_micros(F.current_timestamp())) > due
    status = F.when(over, LATE).when(F.col("accepted_at").isNull(), WAITING).otherwise(IN_TIME)
    return known.withColumn("status", F.when(F.col("placed_at").isNotNull(), status))


def start_acceptance_alerts(
    order_events: DataFrame, path: str, checkpoint: str, within_seconds: int = 300, trigger: dict | None = None
) -> StreamingQuery:
    """Follow every order from its placement, and raise an alert once it is not accepted in time.

    Batches merge into a table with a few values of each order.  Each batch also
    raises the alerts of stored orders whose time has run out since, and no event
    is too late to count.  An acceptance in time that arrives late withdraws the
    alert; one that was too late completes it.  :func:`late_acceptances` reads
    the alerts.
    """
    at = lambda kind, value: F.when(F.col("event_type") == kind, value)
    time = F.unix_micros("event_time")
    events = order_events.where(F.col("event_type").isin("ORDER_PLACED", "ORDER_ACCEPTED")).select(
        "order_id", at("ORDER_PLACED", time).alias("placed_at"), "event_id", "zone", at("ORDER_ACCEPTED", time).alias("accepted_at")
    )
    follow = lambda rows: follow_orders(rows, within_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, table = follow(batch), copies(batch.sparkSession, path)
        if table is not None:
            stored = newest(table.where(F.col("batch_id") < batch_id))[0].drop("batch_id")
            rows = rows.unionByName(follow(stored.where(F.col("status") == WAITING)).where(F.col("status") == LATE))
        merge_batch(rows, path, batch_id, ["order_id"], follow)

    return (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def late_acceptances(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """Orders that were not accepted in time.  Once the feed has ``ended``, those still waiting count as well."""
    time = lambda column: F.timestamp_micros(column).alias(column)
    found = read_table(spark, path).where(F.col("status").isin(LATE, *[WAITING] * ended))
    return found.select("order_id", "zone", time("placed_at"), time("accepted_at"))


def first_time(kind: str) -> Column:
    return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))


def start_milestones(order_events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the milestones of every order, and the seconds between them, in a table that batches merge into."""
    seconds = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
    delivered = F.max(F.when(F.col("event_type") == "DELIVERED", F.col("event_time")))
    kinds = ("ORDER_PLACED", "ORDER_ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELLED")
    milestones = (
        order_events.where(F.col("event_type").isin(*kinds))
        .groupBy("order_id")
        .agg(
            first_time("ORDER_PLACED").alias("placed_at"),
            first_time("ORDER_ACCEPTED").alias("accepted_at"),
            first_time("PICKED_UP").alias("picked_up_at"),
            delivered.alias("delivered_at"),
            first_time("CANCELLED").alias("cancelled_at"),
        )
        .select(
            "*",
            seconds("placed_at", "accepted_at").alias("accept_seconds"),
            seconds("accepted_at", "picked_up_at").alias("pickup_seconds"),
            seconds("picked_up_at", "delivered_at").alias("ride_seconds"),
        )
    )
    with state_on_disk(order_events.sparkSession):
        return (
            milestones.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: merge_batch(batch, path, batch_id, ["order_id"], replacing(["order_id"])))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


def replay_milestones(order_events: DataFrame, base: str, version: str, checkpoint: str) -> None:
    """Rebuild the milestones from the start of a feed as a new version of the table, and then switch readers to it.

    ``checkpoint`` is a folder of this version alone.  The current version stays
    as it is, and readers keep it until the new one has read the whole feed.  A
    replay that was stopped goes on where it was.
    """
    query = start_milestones(order_events, version_path(base, version), checkpoint, {"availableNow": True})
    query.awaitTermination()
    publish(order_events.sparkSession, base, version)


def current_milestones(spark: SparkSession, base: str) -> DataFrame:
    """The version of the milestones that readers use now."""
    return read_table(spark, published_path(spark, base)).drop("batch_id")
