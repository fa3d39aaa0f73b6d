"""Food-delivery operations from the order lifecycle feed and rider shifts.

The feed is at-least-once: events may be redelivered, so every metric is
defined to be unaffected by repeats (earliest/latest per order, distinct
event ids), and lifecycle checks deduplicate by event id first.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators import asof, intervals, sequences, transitions
from riverbend.operators.dedup import first_by

PLACED, ACCEPTED, PICKED_UP, DELIVERED, CANCELLED = (
    "ORDER_PLACED",
    "ORDER_ACCEPTED",
    "PICKED_UP",
    "DELIVERED",
    "CANCELLED",
)

# Order lifecycle: the event types allowed to follow each state (None = an order's first event).
ORDER_STEPS = {
    None: {PLACED},
    PLACED: {ACCEPTED, CANCELLED},
    ACCEPTED: {PICKED_UP, CANCELLED},
    PICKED_UP: {DELIVERED, CANCELLED},
}


# Stand for times without a start or an end.
EVER, FOR_EVER = datetime(1, 1, 2, tzinfo=UTC), datetime(9999, 12, 30, tzinfo=UTC)


def _minutes(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(60_000_000.0)


def unique_events(order_events: DataFrame) -> DataFrame:
    """One row per event id: the earliest ingested copy."""
    return first_by(order_events, ["event_id"], ["ingested_at"])


def delivery_times(order_events: DataFrame) -> DataFrame:
    """Per placed order: earliest placement, latest delivery and the minutes between."""
    t = order_events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == PLACED, F.col("event_time"))).alias("placed_at"),
        F.max(F.when(F.col("event_type") == DELIVERED, F.col("event_time"))).alias("delivered_at"),
    )
    return t.filter(F.col("placed_at").isNotNull()).withColumn(
        "delivery_minutes", _minutes("delivered_at", "placed_at")
    )


def delivery_delay_flags(order_events: DataFrame, orders: DataFrame) -> DataFrame:
    """1 when the delivery took longer than the order's expected duration."""
    t = delivery_times(order_events).join(
        orders.select("order_id", "order_time", "expected_delivery_time"), "order_id"
    )
    expected = _minutes("expected_delivery_time", "order_time")
    late = F.when(F.col("delivery_minutes") > expected, 1).when(F.col("delivery_minutes") <= expected, 0)
    return t.select("order_id", "delivery_minutes", expected.alias("expected_minutes"), late.alias("is_late"))


def orders_per_minute(order_events: DataFrame) -> DataFrame:
    """Orders per zone and UTC minute, each counted once at its first placement."""
    placed = order_events.filter(F.col("event_type") == PLACED).select(
        "order_id", "event_time", "event_id", "zone"
    )
    first = first_by(placed, ["order_id"], ["event_time", "event_id"])
    return first.groupBy("zone", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def _delivery_intervals(order_events: DataFrame) -> DataFrame:
    """Per order: earliest pick-up, latest delivery and the delivering rider."""
    pick = order_events.filter(F.col("event_type") == PICKED_UP).groupBy("order_id").agg(
        F.min("event_time").alias("start")
    )
    drops = order_events.filter(F.col("event_type") == DELIVERED).select(
        "order_id", "event_time", "event_id", "rider_id"
    )
    last_drop = first_by(drops, ["order_id"], ["event_time", "event_id"], descending=True).select(
        "order_id", F.col("event_time").alias("end"), "rider_id"
    )
    return pick.join(last_drop, "order_id")


def rider_utilization(order_events: DataFrame, shifts: DataFrame) -> DataFrame:
    """Delivering hours over closed-shift hours per rider, in percent."""
    d = _delivery_intervals(order_events).filter(
        F.col("rider_id").isNotNull() & (F.col("end") > F.col("start"))
    )
    busy = d.groupBy("rider_id").agg(F.sum(_minutes("end", "start") / 60).alias("delivery_hours"))
    closed = shifts.filter(F.col("shift_end").isNotNull())
    on = closed.groupBy("rider_id").agg(F.sum(_minutes("shift_end", "shift_start") / 60).alias("shift_hours"))
    j = on.join(busy, "rider_id", "left")
    hours = F.coalesce(F.col("delivery_hours"), F.lit(0.0))
    return j.select(
        "rider_id",
        hours.alias("delivery_hours"),
        "shift_hours",
        F.when(F.col("shift_hours") != 0, hours / F.col("shift_hours") * 100).alias("utilization_pct"),
    )


def cancellation_rate(order_events: DataFrame) -> DataFrame:
    """Cancelled over distinct orders per city and UTC day of each order's first event."""
    ev = unique_events(order_events)
    first = first_by(
        ev.select("order_id", "event_time", "event_id", "city"), ["order_id"], ["event_time", "event_id"]
    )
    cancelled = ev.groupBy("order_id").agg(
        F.max((F.col("event_type") == CANCELLED).cast("int")).alias("_c")
    )
    per = first.join(cancelled, "order_id").groupBy("city", F.to_date("event_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_c").cast("bigint").alias("cancelled")
    )
    return per.withColumn("cancellation_pct", F.col("cancelled") / F.col("orders") * 100)


def zone_demand_supply(order_events: DataFrame, shifts: DataFrame, at: str) -> DataFrame:
    """Active orders per idle rider in each zone at instant ``at``."""
    moment = F.to_timestamp(F.lit(at))
    seen = order_events.filter(F.col("event_time") <= moment)
    latest = first_by(
        seen.select("order_id", "event_time", "event_id", "event_type", "zone", "rider_id"),
        ["order_id"],
        ["event_time", "event_id"],
        descending=True,
    )
    active = latest.filter(~F.col("event_type").isin(DELIVERED, CANCELLED))
    demand = active.groupBy("zone").agg(F.count(F.lit(1)).alias("active_orders"))
    busy = active.filter(F.col("rider_id").isNotNull()).select("rider_id").distinct()
    on_shift = (
        shifts.filter(
            (F.col("shift_start") <= moment) & (F.col("shift_end").isNull() | (moment < F.col("shift_end")))
        )
        .select("rider_id")
        .distinct()
    )
    rider_zone = first_by(
        seen.filter(F.col("rider_id").isNotNull()).select("rider_id", "event_time", "event_id", "zone"),
        ["rider_id"],
        ["event_time", "event_id"],
        descending=True,
    ).select("rider_id", "zone")
    idle = (
        on_shift.join(busy, "rider_id", "left_anti")
        .join(rider_zone, "rider_id")
        .filter(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("idle_riders"))
    )
    j = demand.join(idle, "zone", "full")
    a = F.coalesce(F.col("active_orders"), F.lit(0))
    i = F.coalesce(F.col("idle_riders"), F.lit(0))
    return j.select(
        "zone",
        a.alias("active_orders"),
        i.alias("idle_riders"),
        F.when(i != 0, a / i).alias("ratio"),
    )


def order_transition_check(order_events: DataFrame) -> DataFrame:
    """Lifecycle steps the order state machine does not allow."""
    ev = unique_events(order_events)
    bad = transitions.invalid_steps(ev, "order_id", ["event_time", "event_id"], "event_type", ORDER_STEPS)
    return bad.select("event_id", "order_id", "previous_type", "event_type", "event_time")


def rider_overlapping_deliveries(order_events: DataFrame, bin_unit: str = "hour") -> DataFrame:
    """Pairs of one rider's orders whose pick-up-to-delivery intervals overlap."""
    d = _delivery_intervals(order_events).filter(
        F.col("rider_id").isNotNull() & (F.col("end") > F.col("start"))
    )
    pairs = intervals.overlapping_pairs(d, "rider_id", "order_id", "start", "end", bin_unit)
    return pairs.select(
        "rider_id",
        F.col("id_a").alias("order_a"),
        F.col("id_b").alias("order_b"),
        F.floor(F.col("overlap_us") / 1_000_000).cast("bigint").alias("overlap_seconds"),
    )


def event_shift_asof(order_events: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each rider event with the rider's latest shift started at or before it."""
    ev = unique_events(order_events.filter(F.col("rider_id").isNotNull())).select(
        "event_id", "rider_id", "event_time"
    )
    s = shifts.select("rider_id", "shift_start", "shift_id", "shift_end")
    j = asof.asof_join(
        ev,
        s,
        key="rider_id",
        left_ts="event_time",
        right_ts="shift_start",
        right_cols=["shift_id", "shift_end"],
        direction="backward",
        right_tie=["shift_id"],
    )
    on = F.col("match_shift_id").isNotNull() & (
        F.col("match_shift_end").isNull() | (F.col("event_time") < F.col("match_shift_end"))
    )
    return j.select("event_id", "rider_id", "event_time", F.col("match_shift_id").alias("shift_id"), on.alias("on_shift"))


def customer_inactivity_gaps(orders: DataFrame, days: int = 30) -> DataFrame:
    """Orders placed after more than ``days`` days without an order from the customer."""
    base = orders.select("order_id", "customer_id", "order_time")
    # Previous order per customer, lagged within (customer, month) with a carry
    # across months, so one very busy customer is spread over its months.
    o = sequences.previous_in_key(
        base, "customer_id", ["order_time", "order_id"], F.date_trunc("month", "order_time"),
        ["order_id", "order_time"],
    ).select(
        "order_id",
        "customer_id",
        "order_time",
        "previous_order_id",
        F.datediff(F.to_date("order_time"), F.to_date("previous_order_time")).alias("gap_days"),
    )
    return o.filter(F.col("gap_days") > days).select(
        "order_id", "customer_id", "order_time", "previous_order_id", F.col("gap_days").cast("int")
    )


def current_order_status(order_events: DataFrame) -> DataFrame:
    """Per order: the type of its latest event, its time and the number of distinct events."""
    latest = first_by(
        order_events.select("order_id", "event_time", "event_id", "event_type"),
        ["order_id"],
        ["event_time", "event_id"],
        descending=True,
    )
    counts = order_events.groupBy("order_id").agg(F.countDistinct("event_id").alias("events"))
    return latest.join(counts, "order_id").select(
        "order_id", F.col("event_type").alias("status"), F.col("event_time").alias("last_event_time"), "events"
    )


def zone_hourly_on_time(order_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders and the share delivered on time, per zone and hour of the order.

    On time means the delivery took no longer than the order's expected
    duration; orders without a delivery or an expectation are not counted.
    """
    flags = delivery_delay_flags(order_events, orders).filter(F.col("is_late").isNotNull())
    o = flags.join(orders.select("order_id", "zone", "order_time"), "order_id")
    g = o.groupBy("zone", F.date_trunc("hour", "order_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("delivered"), F.sum(1 - F.col("is_late")).cast("bigint").alias("on_time")
    )
    return g.withColumn("on_time_pct", F.col("on_time") / F.col("delivered") * 100)


def restaurant_kitchen_load(orders: DataFrame) -> DataFrame:
    """Per order, the restaurant's orders and takings in the hour up to it, and its takings so far that day.

    Orders at the same instant count for each other.  The last hour reaches
    into one hour before at most, so each order also stands in the next hour's
    window, and a busy restaurant is spread over its hours.
    """
    micros = F.unix_micros("order_time")
    hour = F.floor(micros / 3_600_000_000)
    placed = orders.select(
        "order_id", "restaurant_id", "order_time", F.coalesce("amount", F.lit(0)).alias("paid"), micros.alias("at"), hour.alias("hour")
    )
    hours = placed.withColumn("window_hour", F.explode(F.array(F.col("hour"), F.col("hour") + 1)))
    last_hour = Window.partitionBy("restaurant_id", "window_hour").orderBy("at").rangeBetween(-3_600_000_000, 0)
    recent = hours.withColumns({"orders_last_hour": F.count(F.lit(1)).over(last_hour), "amount_last_hour": F.sum("paid").over(last_hour)})
    today = Window.partitionBy("restaurant_id", F.to_date("order_time")).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return recent.filter("window_hour = hour").select(
        "order_id",
        "restaurant_id",
        "order_time",
        "orders_last_hour",
        F.col("amount_last_hour").cast("decimal(38,2)"),
        F.sum("paid").over(today).cast("decimal(38,2)").alias("amount_today"),
    )


def shift_gaps(shifts: DataFrame) -> DataFrame:
    """Longest times of each rider without a shift: ``gap_start`` (NULL before the first) and ``gap_end`` (NULL after the last)."""
    start = F.unix_micros("shift_start")
    later = Window.partitionBy("rider_id").orderBy(start).rangeBetween(1, Window.unboundedFollowing)
    ends = shifts.select("rider_id", "shift_start", F.coalesce("shift_end", F.min("shift_start").over(later), F.lit(FOR_EVER)).alias("shift_end"))
    in_order = Window.partitionBy("rider_id").orderBy("shift_start", "shift_end")
    covered = F.max("shift_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = ends.where("shift_end > shift_start").withColumn("covered", covered)
    between = rows.where("covered is null or covered < shift_start").select("rider_id", F.col("covered").alias("gap_start"), F.col("shift_start").alias("gap_end"))
    last = rows.groupBy("rider_id").agg(F.max("shift_end").alias("gap_start")).where(F.col("gap_start") < FOR_EVER)
    return between.unionByName(last.withColumn("gap_end", F.lit(None).cast("timestamp")))


def rider_shift_gaps(shifts: DataFrame, order_events: DataFrame) -> DataFrame:
    """Times between a rider's shifts, and open times before, after or without any, with the orders delivered in them.

    Open times are left out unless an order was delivered in them.  A delivery
    finds its gap as the last one that starts before it.
    """
    gaps = shift_gaps(shifts).withColumn("from", F.coalesce("gap_start", F.lit(EVER)))
    deliveries = order_events.where("event_type = 'DELIVERED' and rider_id is not null").select("rider_id", "order_id", "event_time").distinct()
    found = asof.asof_join(deliveries, gaps, "rider_id", "event_time", "from", ["from", "gap_start", "gap_end"], bucket="month")
    # Riders without any covered time have no gap above: theirs is open at both ends.
    outside = found.where("match_from is null or match_gap_end is null or event_time < match_gap_end")
    orders = outside.groupBy("rider_id", F.coalesce("match_from", F.lit(EVER)).alias("from"), F.col("match_gap_end").alias("open_end")).agg(
        F.sort_array(F.collect_set("order_id")).alias("outside_orders")
    )
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3_600_000_000
    return gaps.join(orders, ["rider_id", "from"], "full").where("(gap_start is not null and gap_end is not null) or outside_orders is not null").select(
        *("rider_id", "gap_start", "gap_end", hours.alias("gap_hours")),
        F.coalesce("outside_orders", F.array().cast("array<bigint>")).alias("outside_orders"),
    )
