"""Streaming jobs over change feeds: order status, policy upserts, landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.operators.dedup import first_by
from riverbend.plans import continents as ct
from riverbend.plans.history import CHANGE_ORDER, POLICY_TRACKED
from riverbend.streaming.keyed_tables import merge_batch, read_table
from riverbend.streaming.sinks import write_batch
from riverbend.streaming.state import state_on_disk

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def start_order_status(
    order_events: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Current status per order, maintained in update mode.

    Per order the state keeps the greatest (event_time, event_id) event and
    the set of its few event ids, so a redelivery changes nothing, however late
    it comes.  Each batch logs the orders it changed.
    """
    status = order_events.groupBy("order_id").agg(
        F.max(F.struct("event_time", "event_id", "event_type")).alias("_last"),
        F.size(F.collect_set("event_id")).cast("long").alias("events"),
    ).select(
        "order_id",
        F.col("_last.event_type").alias("status"),
        F.col("_last.event_time").alias("last_event_time"),
        "events",
    )
    with state_on_disk(order_events.sparkSession):
        return (
            status.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_batch(df, out_path, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


POLICY_ROW = ("policy_id", "change_id", "change_seq", "change_type", "changed_at", *POLICY_TRACKED)


def greatest_changes(rows: DataFrame) -> DataFrame:
    """One row per policy: the change with the greatest (changed_at, change_seq, change_id)."""
    return first_by(rows, ["policy_id"], list(CHANGE_ORDER), descending=True)


def start_policy_upsert(
    changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge the endorsement stream into a table of current policies, exactly once.

    A policy's row is replaced only by a greater change, so late-loaded older
    changes never replace newer ones and repeated deliveries change nothing.  A
    batch rewrites only the parts of the table that hold its policies.
    :func:`current_policies` reads the table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(greatest_changes(batch.select(*POLICY_ROW)), path, batch_id, ["policy_id"], greatest_changes)

    return (
        changes.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def current_policies(spark: SparkSession, path: str) -> DataFrame:
    """One row per policy with the values of its greatest change."""
    return read_table(spark, path).select(*POLICY_ROW)


def start_feed_ingest(
    feeds: DataFrame, stats_path: str, members_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load each newly landed response file once into the statistics and members tables.

    The file source's checkpoint remembers processed files, so a restart
    reprocesses nothing; ``etl_timestamp`` is the batch's processing time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            run_at = batch.sparkSession.range(1).select(F.current_timestamp().cast("string")).first()[0]
            stats, members = ct.run_etl(batch, run_at, on_empty="skip")
            write_batch(stats, stats_path, batch_id)
            write_batch(members, members_path, batch_id)
        finally:
            batch.unpersist()

    return (
        feeds.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
