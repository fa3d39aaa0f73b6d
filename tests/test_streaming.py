"""Streaming jobs over small landed message files: batches, restarts, redelivery and late rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from glob import glob

from pyspark.sql import functions as F

from riverbend.functions.click_rules import parse_click_messages
from riverbend.sources.topic import TOPIC_SCHEMA, read_landed_stream
from riverbend.streaming import clicks, keyed_tables, logs, orders
from riverbend.streaming.sinks import latest_per_key
from riverbend.streaming.state import state_on_disk

ONCE = {"availableNow": True}


def _message(offset, event_id, event_ts, arrival, action="purchase", user=1, price=10.0):
    # Made-up click event for the test.
    body = {
        "event_id": event_id,
        "user_id": user,
        "product": "p",
        "action": action,
        "timestamp": event_ts.isoformat(),
        "session_id": "s",
        "price": price,
        "quantity": 1,
        "category": "c",
        "location": {"country": "NL", "city": "X"},
    }
    return (str(user).encode(), json.dumps(body).encode(), "t", 0, offset, arrival, 0)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return (
        spark.readStream.schema(TOPIC_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None
    return q


def test_hourly_windows_lateness_rule_across_batches_and_restart(spark):
    base = tempfile.mkdtemp(prefix="riverbend-stream-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2026, 1, 1, 10, 0)
    _land(spark, landing, "b0", [_message(0, "e0", t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=6))])
    _land(spark, landing, "b1", [
        _message(1, "e1", t + dt.timedelta(hours=5), t + dt.timedelta(hours=5)),
        # Redelivered copy of e0: counted once.
        _message(2, "e0", t + dt.timedelta(minutes=5), t + dt.timedelta(hours=5)),
    ])
    _land(spark, landing, "b2", [
        # Late, but within two hours of its window's end (11:00): counted.
        _message(3, "e2", t + dt.timedelta(minutes=30), t + dt.timedelta(hours=2, minutes=59)),
        # More than two hours after its window closed: dropped.
        _message(4, "e3", t + dt.timedelta(minutes=40), t + dt.timedelta(hours=3, minutes=1)),
    ])

    def start():
        return clicks.start_hourly_windows(_stream(spark, landing), out, ckpt, trigger=ONCE)

    _run(start)
    first = clicks.hourly_windows(spark, out).collect()
    got = {(r.window_start.hour, r.events) for r in first}
    assert got == {(10, 2), (15, 1)}
    _run(start)
    assert [(r.window_start.hour, r.late_events) for r in clicks.late_event_counts(spark, out).collect()] == [(10, 1)]
    again = clicks.hourly_windows(spark, out).collect()
    assert {(r.window_start.hour, r.events) for r in again} == got


def test_ingest_splits_valid_and_rejected_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="riverbend-stream-")
    landing, events, quarantine, ckpt = (os.path.join(base, p) for p in ("landing", "events", "quarantine", "ckpt"))
    t = dt.datetime(2026, 1, 1, 10, 0)
    _land(spark, landing, "b0", [_message(0, "e0", t, t), (b"1", b"not json", "t", 0, 1, t, 0)])

    def start():
        return clicks.start_click_ingest(_stream(spark, landing), events, quarantine, ckpt, trigger=ONCE)

    _run(start)
    _land(spark, landing, "b1", [_message(2, "e1", t, t), _message(3, "e0", t, t)])
    _run(start)
    _run(start)
    stored = clicks.stored_events(spark.read.parquet(events))
    assert sorted(r.event_id for r in stored.collect()) == ["e0", "e1"]
    assert [r.offset for r in spark.read.parquet(quarantine).collect()] == [1]
    assert stored.filter("created_at IS NULL").count() == 0


def test_user_revenue_is_independent_of_batching(spark):
    base = tempfile.mkdtemp(prefix="riverbend-stream-")
    t = dt.datetime(2026, 1, 1, 10, 0)
    rows = [_message(i, f"e{i}", t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i), user=i % 3, price=1.5 * i)
            for i in range(12)]
    results = []
    for split in (1, 4):
        landing, out, ckpt = (os.path.join(base, f"{p}{split}") for p in ("landing", "out", "ckpt"))
        for k in range(split):
            _land(spark, landing, f"b{k}", rows[k::split])
        _run(lambda: clicks.start_user_revenue(_stream(spark, landing), out, ckpt, trigger=ONCE))
        final = clicks.user_revenue(spark, out)
        results.append(sorted(map(tuple, final.collect())))
    assert results[0] == results[1]
    assert len(results[0]) == 3


def test_landed_stream_reader_filters_names(spark):
    base = tempfile.mkdtemp(prefix="riverbend-stream-")
    t = dt.datetime(2026, 1, 1)
    _land(spark, base, "b0", [_message(0, "e0", t, t)])
    with open(os.path.join(base, "readme.txt"), "w") as fh:
        fh.write("ignored\n")
    stream = read_landed_stream(spark, base + "/b0", glob="*.parquet")
    q = stream.writeStream.format("memory").queryName("landed_check").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM landed_check").first().n == 1


DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 20, 10, 0)


def _awkward_batches(spark, landing):
    """A later copy before the first one, a lagging message, one dated far ahead, and a redelivery after weeks."""
    _land(spark, landing, "b0", [
        _message(5, "twice", START, START + DAY, price=9.0),
        _message(6, "ahead", START + 1500 * DAY, START, user=2),
    ])
    _land(spark, landing, "b1", [
        _message(1, "twice", START, START, price=1.0),
        _message(2, "lagging", START - 10 * DAY, START - 10 * DAY, user=3),
        (b"1", b"not json", "t", 0, 3, START - 10 * DAY, 0),
    ])
    _land(spark, landing, "b2", [_message(9, "twice", START, START + 30 * DAY, price=7.0), _message(10, "next", START, START, user=3)])


def test_streams_lose_nothing_and_keep_the_earliest_copy(spark, scratch):
    landing = f"{scratch}/landing"
    _awkward_batches(spark, landing)
    _run(lambda: clicks.start_click_ingest(_stream(spark, landing), f"{scratch}/events", f"{scratch}/bad", f"{scratch}/c1", trigger=ONCE))
    stored = {r.event_id: float(r.price) for r in clicks.stored_events(spark.read.parquet(f"{scratch}/events")).collect()}
    assert stored == {"twice": 1.0, "ahead": 10.0, "lagging": 10.0, "next": 10.0}
    assert [r.offset for r in spark.read.parquet(f"{scratch}/bad").collect()] == [3]

    _run(lambda: clicks.start_user_revenue(_stream(spark, landing), f"{scratch}/revenue", f"{scratch}/c2", trigger=ONCE))
    revenue = {r.user_id: (r.purchases, float(r.revenue)) for r in clicks.user_revenue(spark, f"{scratch}/revenue").collect()}
    assert revenue == {1: (1, 1.0), 2: (1, 10.0), 3: (2, 20.0)}

    _run(lambda: clicks.start_hourly_windows(_stream(spark, landing), f"{scratch}/hours", f"{scratch}/c3", trigger=ONCE))
    windows = {r.window_start: (r.events, float(r.revenue)) for r in clicks.hourly_windows(spark, f"{scratch}/hours").collect()}
    assert windows == {START: (2, 11.0), START - 10 * DAY: (1, 10.0), START + 1500 * DAY: (1, 10.0)}


def test_dedup_keeps_late_first_copies(spark, scratch):
    landing = f"{scratch}/landing"
    _awkward_batches(spark, landing)
    _land(spark, landing, "b3", [_message(11, "next", START, START + DAY / 2)])
    _run(lambda: clicks.start_dedup(_stream(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
    kept = sorted(r.event_id for r in spark.read.parquet(f"{scratch}/out").collect())
    assert kept == ["ahead", "lagging", "next", "twice", "twice"]


def test_late_redelivery_does_not_change_an_order(spark, scratch):
    schema = "event_id long, order_id long, event_type string, event_time timestamp, ingested_at timestamp"
    rows = [(1, 7, "ORDER_PLACED", START, START), (2, 7, "ORDER_ACCEPTED", START + DAY / 24, START), (1, 7, "ORDER_PLACED", START, START + 1.25 * DAY)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.parquet(f"{scratch}/landing/b{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
    _run(lambda: logs.start_order_status(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
    last = latest_per_key(spark.read.parquet(f"{scratch}/out"), ["order_id"]).collect()
    assert [(r.status, r.events) for r in last] == [("ORDER_ACCEPTED", 2)]


ORDER_EVENTS = "event_id long, order_id long, event_type string, event_time timestamp, zone string"


def test_alerts_are_raised_by_timer_and_withdrawn(spark, scratch):
    # Order 1 is accepted in time, but its event arrives late; order 2 is accepted too late; order 3 never.
    minute = dt.timedelta(minutes=1)
    stream = lambda: spark.readStream.schema(ORDER_EVENTS).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")

    def alerts(name, rows):
        spark.createDataFrame(rows, ORDER_EVENTS).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        _run(lambda: orders.start_acceptance_alerts(stream(), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
        return {r.order_id: (r.placed_at, r.accepted_at, r.zone) for r in orders.late_acceptances(spark, f"{scratch}/out").collect()}

    placed = [(10 + order, order, "ORDER_PLACED", START, None) for order in (1, 2, 3)]
    ahead = START + 10_000 * DAY
    assert alerts("b0", [*placed, (9, 4, "ORDER_PLACED", ahead, "z")]) == {order: (START, None, None) for order in (1, 2, 3)}
    late = [(21, 1, "ORDER_ACCEPTED", START + 5 * minute, "z"), (22, 2, "ORDER_ACCEPTED", START + 6 * minute, "z"), placed[0]]
    assert alerts("b1", late) == {2: (START, START + 6 * minute, None), 3: (START, None, None)}
    waiting = orders.late_acceptances(spark, f"{scratch}/out", ended=True).where("order_id = 4").collect()
    assert [(r.placed_at, r.zone) for r in waiting] == [(ahead, "z")]


def test_merging_a_batch_again_changes_nothing_and_leaves_other_parts(spark, scratch):
    path = f"{scratch}/table"
    add = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    merge = lambda batch_id, *rows: keyed_tables.merge_batch(spark.createDataFrame(rows, "key long, n long"), path, batch_id, ["key"], add, 8)
    merge(0, *((i, 1) for i in range(40)))
    merge(1, (3, 10))
    written = {r[0] for r in spark.read.parquet(path).where("batch_id = 1").select("part").distinct().collect()}
    merge(1, (3, 10))
    merge(2, (3, 100), (41, 5))
    merge(3)
    found = {r.key: r.n for r in keyed_tables.read_table(spark, path).collect()}
    assert found == {**{i: 1 for i in range(40)}, 3: 111, 41: 5}
    assert len(written) == 1


def test_a_batch_raises_alerts_of_other_orders_whose_time_has_run_out(spark, scratch):
    stream = lambda: spark.readStream.schema(ORDER_EVENTS).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")

    def alerts(name, order, placed, within):
        spark.createDataFrame([(order, order, "ORDER_PLACED", placed, "z")], ORDER_EVENTS).write.parquet(f"{scratch}/landing/{name}")
        query = _run(lambda: orders.start_acceptance_alerts(stream(), f"{scratch}/out", f"{scratch}/ckpt", within, ONCE))
        # The table alone holds what is known of the orders.
        assert not any(step["stateOperators"] for step in query.recentProgress)
        return {r.order_id for r in orders.late_acceptances(spark, f"{scratch}/out").collect()}

    long = 10_000 * 86_400
    assert alerts("b0", 1, START, long) == set()
    assert alerts("b1", 2, START + 20_000 * DAY, 300) == {1}


def test_readers_switch_once_a_replay_has_caught_up(spark, scratch):
    rows = [(1, 7, "ORDER_PLACED", START, "z"), (2, 7, "DELIVERED", START + DAY / 24, "z"), (3, 7, "RATED", START, "z")]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], ORDER_EVENTS).write.parquet(f"{scratch}/landing/b{i}")
    stream = lambda most: spark.readStream.schema(ORDER_EVENTS).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", most).parquet(f"{scratch}/landing")
    orders.replay_milestones(stream(1), f"{scratch}/table", "1", f"{scratch}/c1")
    first = orders.current_milestones(spark, f"{scratch}/table").collect()
    # A second version that has not been published is not read.
    orders.start_milestones(stream(1).where("event_id = 1"), f"{scratch}/table/version=2", f"{scratch}/c2", ONCE).awaitTermination()
    assert orders.current_milestones(spark, f"{scratch}/table").collect() == first
    orders.replay_milestones(stream(5), f"{scratch}/table", "3", f"{scratch}/c3")
    assert orders.current_milestones(spark, f"{scratch}/table").collect() == first
    assert [(r.placed_at, r.delivered_at, r.accept_seconds) for r in first] == [(START, START + DAY / 24, None)]


def test_totals_update_the_state_once_per_event(spark, scratch):
    _land(spark, f"{scratch}/landing", "b0", [_message(i, f"e{i}", START, START, user=i) for i in range(3)])
    query = _run(lambda: clicks.start_user_revenue(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
    assert sum(state["numRowsUpdated"] for step in query.recentProgress for state in step["stateOperators"]) == 3


def test_streams_keep_their_state_outside_the_memory_of_executors(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.createDataFrame([(1, 7, "ORDER_PLACED", START, "z")], ORDER_EVENTS).write.parquet(f"{scratch}/orders/b0")
    _land(spark, f"{scratch}/clicks", "b0", [_message(1, "e1", START, START)])
    feed = lambda: spark.readStream.schema(ORDER_EVENTS).option("recursiveFileLookup", "true").parquet(f"{scratch}/orders")
    messages = lambda: _stream(spark, f"{scratch}/clicks")
    starts = {
        "milestones": lambda *at: orders.start_milestones(feed(), *at, ONCE),
        "status": lambda *at: logs.start_order_status(feed(), *at, trigger=ONCE),
        "revenue": lambda *at: clicks.start_user_revenue(messages(), *at, trigger=ONCE),
        "windows": lambda *at: clicks.start_closed_windows(messages(), *at, trigger=ONCE),
    }
    for name, start in starts.items():
        query = _run(lambda: start(f"{scratch}/{name}", f"{scratch}/checkpoints/{name}"))
        kept = [state for step in query.recentProgress for state in step["stateOperators"]]
        assert kept and all("rocksdbSstFileSize" in state["customMetrics"] for state in kept), name
    assert spark.conf.get(provider) == before


def test_state_has_at_most_two_partitions_per_task_slot(spark):
    name, slots = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    try:
        for asked, given in ((50 * slots, 2 * slots), (1, 1)):
            spark.conf.set(name, asked)
            with state_on_disk(spark):
                assert int(spark.conf.get(name)) == given
            assert int(spark.conf.get(name)) == asked
    finally:
        spark.conf.set(name, before)


def test_a_small_batch_of_first_copies_is_one_file(spark, scratch):
    _land(spark, f"{scratch}/landing", "b0", [_message(i, f"e{i}", START, START) for i in range(40)])
    _run(lambda: clicks.start_dedup(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE))
    assert spark.read.parquet(f"{scratch}/out").count() == 40
    assert len(glob(f"{scratch}/out/batch_id=0/*.parquet")) == 1


def test_a_message_is_searched_once_for_all_its_fields(spark):
    messages = spark.createDataFrame([_message(1, "e1", START, START)], TOPIC_SCHEMA)
    for keep in ("all", "valid"):
        plan = parse_click_messages(messages, keep)._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall(r"(?i)parse_?json\(", plan)) == 1, keep
        assert len(re.findall(r"variant_get\(_v#", plan)) <= 1, keep
