"""Streaming click jobs: ingest, running revenue, event-time windows, deduplication.

All of them start from the same stateless parse as the batch jobs
(:func:`riverbend.functions.click_rules.parse_click_messages`).  Valid messages
are stored batch by batch with their place in the topic, and the earliest copy
of an event id counts, whenever it arrives.  No watermark stands before this
step: a lagging partition or an event dated far ahead loses nothing.  Keyed
results are written as idempotent per-batch logs
(:mod:`riverbend.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.functions.click_rules import EVENT_COLUMNS, parse_click_messages
from riverbend.operators.dedup import first_by
from riverbend.plans.clickstream import MONEY, amount
from riverbend.streaming.keyed_tables import merge_batch, read_table
from riverbend.streaming.sinks import with_load_time, write_batch
from riverbend.streaming.state import state_on_disk

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
DEDUP_COLUMNS = "event_id string, partition int, offset long, arrival timestamp"


SUMMARY_GROUP = ("hour", "action", "category", "country")

# Order of the copies of an event: the first one counts.
ARRIVAL = ("timestamp", "partition", "offset")


def earliest_copies(stored: DataFrame) -> DataFrame:
    """One row per event id: the earliest copy by arrival, partition and offset."""
    return first_by(stored, ["event_id"], list(ARRIVAL))


def stored_events(log: DataFrame) -> DataFrame:
    """The events table from the batches that :func:`start_click_ingest` has written."""
    return earliest_copies(log).select(*EVENT_COLUMNS, "created_at")


def start_click_ingest(
    messages: DataFrame,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream the topic into the events table and the quarantine table.

    Each micro-batch is persisted once, split into valid events (the earliest
    copy of each in the batch, stamped with the batch's load time as
    ``created_at``) and all rejected messages with their reasons, and both
    halves are written idempotently.  :func:`stored_events` reads the events.
    A sink error fails the query; a restart resumes from ``checkpoint``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.filter(F.size("reasons") == 0).select(*EVENT_COLUMNS, *ARRIVAL)
            write_batch(with_load_time(earliest_copies(valid)), events_path, batch_id)
            bad = batch.filter(F.size("reasons") > 0).select("partition", "offset", "raw_value", "reasons")
            write_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return (
        parse_click_messages(messages)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def changed_groups(store: DataFrame, batch_id: int, groups: list[str], measures: list[Column]) -> DataFrame:
    """Measures of every group that a batch changes, from the earliest copies in ``store``.

    A copy that arrives late but was sent first replaces the stored one, so the
    groups of both are counted again.  Groups that lose all events get zeros.
    """
    ids = store.filter(F.col("batch_id") == batch_id).select("event_id").distinct()
    touched = store.join(ids, "event_id", "left_semi").select(*groups).distinct()
    members = store.join(touched, groups, "left_semi").select("event_id").distinct()
    events = earliest_copies(store.join(members, "event_id", "left_semi"))
    return touched.join(events.groupBy(*groups).agg(*measures), groups, "left").fillna(0)


def start_changed_groups(
    rows: DataFrame,
    out_path: str,
    checkpoint: str,
    groups: list[str],
    measures: list[Column],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store a stream of valid events (``event_id``, arrival columns, ``groups`` and what the measures need)
    below ``out_path/events``, and log the groups that each batch changes below ``out_path/groups``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(earliest_copies(batch), f"{out_path}/events", batch_id)
        store = batch.sparkSession.read.parquet(f"{out_path}/events").filter(F.col("batch_id") <= batch_id)
        write_batch(changed_groups(store, batch_id, groups, measures), f"{out_path}/groups", batch_id)

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def totals_by_group(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    groups: list[str],
    totals: dict[str, Column],
    trigger: dict | None = None,
    counted: Column | None = None,
) -> StreamingQuery:
    """Keep the sum of each of the ``totals`` per group over a stream of valid events, each event counted once.

    With ``counted``, a condition on the group, only the groups that meet it are kept.

    The stream's state holds the copies of each event.  When a copy turns up that
    was sent before the one that counted, the totals lose the old values and gain
    the new ones.  A batch so reads and writes only the groups that it changes.
    """
    columns = [*groups, *totals]
    event = F.struct(*groups, *(value.alias(name) for name, value in totals.items())).alias("event")
    # All rows of a batch share one current time, also if it runs again.
    copies = rows.select("event_id", F.struct(*ARRIVAL, F.current_timestamp().alias("seen"), event).alias("copy"))
    known = copies.groupBy("event_id").agg(F.collect_set("copy").alias("copies"))

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = F.array_max(F.transform("copies", lambda c: c["seen"]))
        first = batch.select(
            F.array_min("copies").alias("new"),
            F.array_min(F.filter("copies", lambda c: c["seen"] < seen)).alias("old"),
        ).where("old is null or struct(new.timestamp, new.partition, new.offset) <> struct(old.timestamp, old.partition, old.offset)")
        # Both changes come from one row, as each reading of the batch would update the stream's state again.
        gain = F.struct(*(F.col(f"new.event.{c}") for c in columns))
        loss = F.struct(*(F.col(f"old.event.{c}") for c in groups), *((-F.col(f"old.event.{c}")).alias(c) for c in totals))
        changes = first.select(F.inline(F.array_compact(F.array(gain, F.when(F.col("old").isNotNull(), loss))))).where(keep)
        sums = [F.sum(c).cast(rows_schema[c].dataType).alias(c) for c in totals]
        combine = lambda found: found.groupBy(*groups).agg(*sums)
        merge_batch(combine(changes).select(*columns), path, batch_id, groups, combine)

    keep = F.lit(True) if counted is None else counted
    rows_schema = rows.select(*(value.alias(name) for name, value in totals.items())).schema
    with state_on_disk(rows.sparkSession):
        return (
            known.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


def start_user_revenue(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running purchase count and revenue per user; :func:`user_revenue` reads the current values."""
    valid = parse_click_messages(messages, "valid").select(
        "event_id", *ARRIVAL, "user_id", F.when(F.col("action") == "purchase", amount()).alias("paid")
    )
    totals = {"purchases": F.col("paid").isNotNull().cast("long"), "revenue": F.coalesce("paid", F.lit(0)).cast(MONEY)}
    return totals_by_group(valid, out_path, checkpoint, ["user_id"], totals, trigger)


def user_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    """Current purchases and revenue of every user with a purchase."""
    return read_table(spark, out_path).filter("purchases > 0").select("user_id", "purchases", "revenue")


def start_hourly_windows(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    allowed_lateness: str = "2 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly event-time windows of events and revenue per action.

    An event counts only when its message arrived at most
    ``allowed_lateness`` after its window's end; the rule uses the message's
    own arrival, so it depends neither on how messages fall into batches nor on
    the times of other events.  Each batch updates the windows it changes, with
    the number of events that came too late; a window is final once messages
    that arrive are later than its end by more than the lateness.
    """
    window = F.window("event_ts", "1 hour")
    valid = parse_click_messages(messages, "valid").select(
        "event_id",
        *ARRIVAL,
        "action",
        window["start"].alias("window_start"),
        window["end"].alias("window_end"),
        amount().alias("paid"),
    )
    on_time = F.col("timestamp") <= F.col("window_end") + F.expr(f"INTERVAL {allowed_lateness}")
    totals = {
        "events": on_time.cast("long"),
        "revenue": F.coalesce(F.when(on_time, F.col("paid")), F.lit(0)).cast(MONEY),
        "late_events": (~on_time).cast("long"),
    }
    return totals_by_group(valid, out_path, checkpoint, ["window_start", "window_end", "action"], totals, trigger)


def hourly_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts of every window and action with an event in time."""
    rows = read_table(spark, out_path).filter("events > 0")
    return rows.select("window_start", "window_end", "action", "events", "revenue")


def late_event_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Number of events per window and action that came too late to count."""
    return read_table(spark, out_path).filter("late_events > 0").select("window_start", "action", "late_events")


def start_hourly_summary(
    messages: DataFrame, out_path: str, checkpoint: str, since: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hourly summary of all events from the hour ``since`` on.

    The table holds a row per hour, group, user and session, so that users and
    sessions can be counted exactly; :func:`hourly_summary` reads the summary.
    """
    hour = F.date_trunc("hour", "event_ts").alias("hour")
    valid = parse_click_messages(messages, "valid").select("event_id", *ARRIVAL, hour, *SUMMARY_GROUP[1:], "user_id", "session_id", "price", amount().alias("paid"))
    totals = {
        "events": F.lit(1).cast("long"),
        "revenue": F.coalesce("paid", F.lit(0)).cast(MONEY),
        "prices": F.coalesce("price", F.lit(0)).cast(MONEY),
    }
    recent = F.col("hour") >= F.to_timestamp(F.lit(since))
    return totals_by_group(valid, out_path, checkpoint, [*SUMMARY_GROUP, "user_id", "session_id"], totals, trigger, recent)


def hourly_summary(spark: SparkSession, out_path: str) -> DataFrame:
    """Events, revenue, mean price, users and sessions per hour, action, category and country."""
    return read_table(spark, out_path).where("events > 0").groupBy(*SUMMARY_GROUP).agg(
        F.sum("events").alias("event_count"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        (F.sum("prices").cast("double") / F.sum("events")).alias("avg_price"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("session_id").alias("unique_sessions"),
    )


def late_events(events_with_arrival: DataFrame, allowed_lateness: str = "2 hours") -> DataFrame:
    """Events whose message arrived more than ``allowed_lateness`` after their hourly window closed."""
    w = F.window("event_ts", "1 hour")
    return events_with_arrival.withColumn("_w", w).filter(
        F.col("created_at") > F.col("_w.end") + F.expr(f"INTERVAL {allowed_lateness}")
    ).drop("_w")


def start_closed_windows(
    messages: DataFrame, out_path: str, checkpoint: str, delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Watermarked hourly windows in append mode: a window is written once, when it closes.

    Rows whose event time is behind the watermark (the greatest event time
    seen minus ``delay``) are dropped, and the query reports them as
    ``numRowsDroppedByWatermark``; late rows within the delay still update
    their open window.  Redelivered event ids are dropped under the same
    watermark.  The file sink's log makes the output exactly-once.
    """
    valid = parse_click_messages(messages).filter(F.size("reasons") == 0)
    agg = (
        valid.withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_ts", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "events")
    )
    with state_on_disk(messages.sparkSession):
        return (
            agg.writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )


def start_dedup(
    messages: DataFrame, out_path: str, checkpoint: str, delay: str = "1 day", trigger: dict | None = None
) -> StreamingQuery:
    """Valid messages without redeliveries that arrive within ``delay`` of a copy.

    A batch is compared only with stored messages whose arrival lies within the
    delay of its own, which file statistics narrow down.  A first copy is kept
    however late it comes.  The parsed messages are kept for both readings, not
    the copies that count, so that a small batch is written as few files.
    """
    valid = parse_click_messages(messages, "valid").select("event_id", *ARRIVAL)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = batch.persist()
        try:
            span = parsed.agg(F.min("timestamp"), F.max("timestamp")).first()
            batch = earliest_copies(parsed).select("event_id", "partition", "offset", F.col("timestamp").alias("arrival"))
            if batch_id and span[0] is not None:
                near = F.col("arrival").between(*(F.lit(at) + F.expr(f"INTERVAL {delay}") * way for at, way in zip(span, (-1, 1))))
                before = spark.read.schema(f"{DEDUP_COLUMNS}, batch_id int").parquet(out_path).filter((F.col("batch_id") < batch_id) & near)
                known = before.select("event_id", F.col("arrival").alias("known"))
                apart = F.abs(F.unix_micros("arrival") - F.unix_micros("known"))
                same = (batch.event_id == known.event_id) & (apart <= F.expr(f"unix_micros(timestamp'1970-01-01 00:00:00Z' + INTERVAL {delay})"))
                write_batch(batch.join(known, same, "left_anti"), out_path, batch_id)
            else:
                write_batch(batch, out_path, batch_id)
        finally:
            parsed.unpersist()

    return (
        valid.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_hourly_unique_users(
    messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, rsd: float = 0.01
) -> StreamingQuery:
    """Events and approximate distinct users per hour and action, logged as each batch changes them."""
    valid = parse_click_messages(messages, "valid").select(
        "event_id", *ARRIVAL, F.date_trunc("hour", "event_ts").alias("hour"), "action", "user_id"
    )
    measures = [F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users")]
    return start_changed_groups(valid, out_path, checkpoint, ["hour", "action"], measures, trigger)
