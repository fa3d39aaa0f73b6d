"""Numbered rows, stored tables and loads that check their input, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from riverbend.operators.positions import with_positions
from riverbend.operators.skew import join_known, join_lookup
from riverbend.plans import clickstream, policy_store, sales_warehouse


def test_positions_equal_a_sort(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["a", "b", "b", "b"]), i, draw.choice([None, *range(50)])) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id long, v int").repartition(5)
    found = {r.id: r.position for r in with_positions(df, [F.desc("v"), "id"], ["g"]).collect()}
    order = lambda row: (row[2] is None, -(row[2] or 0), row[1])
    for group in "ab":
        assert [found[i] for _, i, _ in sorted((r for r in rows if r[0] == group), key=order)] == list(range(sum(r[0] == group for r in rows)))
    assert with_positions(df.limit(0), ["id"]).count() == 0


def test_large_lookups_join_like_small_ones(spark):
    large = spark.range(300).select("id", F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("k"))
    small = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    rows = [sorted(join_lookup(large, small, "k", ["id"], max_rows=most).select("id", "k", "v").collect(), key=str) for most in (100, 2)]
    assert rows[0] == rows[1] and len(rows[0]) == 300


def test_rows_without_a_key_do_not_meet_in_one_task(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 40).alias("k"))
    other = spark.createDataFrame([(0, "a"), (8, "b"), (8, "c"), (None, "never")], "k long, v string")
    limits = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"
    before = [spark.conf.get(name) for name in limits]
    for name, value in zip(limits, ("-1", "false")):
        spark.conf.set(name, value)
    try:
        found = join_known(rows, other, "k", ["id"])
        assert found.columns == ["id", "k", "v"]
        assert sorted(found.collect(), key=str) == sorted(rows.join(other, "k", "left").select("id", "k", "v").collect(), key=str)
        sizes = found.where("k is null").groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == 8 and max(r["count"] for r in sizes) < 400
    finally:
        for name, value in zip(limits, before):
            spark.conf.set(name, value)


def test_policy_overview_moves_no_rows_and_follows_a_rerun(spark, small_dir, scratch):
    tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in policy_store.TABLES}
    policy_store.store_policies(tables, f"{scratch}/store", 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        overview = policy_store.policy_overview(spark)
        plan = overview._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert overview.count() == tables["policies"].count()
        policy_store.store_policies({**tables, "policies": tables["policies"].limit(3)}, f"{scratch}/store", 4)
        assert policy_store.policy_overview(spark).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_load_with_missing_columns_writes_nothing(spark, scratch):
    tables = {"one": spark.createDataFrame([(1, float("nan")), (2, None), (3, 0.5)], "a int, b float"), "two": spark.range(1)}
    with pytest.raises(ValueError, match="one.c, two.x, two.y"):
        sales_warehouse.load_warehouse(spark, tables, f"{scratch}/target", {"one": ("a", "c"), "two": ("x", "y")})
    assert not os.path.exists(f"{scratch}/target")
    for _ in range(2):
        report = sales_warehouse.load_warehouse(spark, tables, f"{scratch}/target", {"one": ("a",)}).collect()
        assert [tuple(r) for r in report] == [("one", "a", "bigint", 3, 0, 0), ("one", "b", "double", 3, 2, 1), ("two", "id", "bigint", 1, 0, 0)]


def test_pages_open_from_both_ends(spark, scratch):
    start = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame([(f"e{i}", start, start + dt.timedelta(minutes=i)) for i in range(23)], "event_id string, event_ts timestamp, created_at timestamp")
    pages = clickstream.write_event_pages(events, f"{scratch}/pages", size=10)
    ids = lambda page: [r.event_id for r in clickstream.open_page(pages, page, size=10).collect()]
    assert ids(1) == [f"e{i}" for i in range(22, 12, -1)]
    assert ids(-1) == ids(3) == ["e2", "e1", "e0"] and ids(4) == []
