"""Jobs without a fixed reference answer, checked by their stated properties on sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riverbend.plans import click_jobs, insurance_jobs
from riverbend.plans import clickstream as cs
from riverbend.sources.tables import load
from riverbend.sources.topic import TOPIC_SCHEMA
from riverbend.functions.click_rules import parse_click_messages


def test_approx_users_within_five_percent(spark, sf_dir):
    events = click_jobs.events(spark, sf_dir)
    exact = events.groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "action").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    got = click_jobs.hourly_unique_users_approx(spark, sf_dir)
    j = got.join(exact, ["hour", "action"], "full").collect()
    assert all(r.approx_users is not None and r.exact is not None for r in j)
    assert all(r.events == r.n for r in j)
    assert all(abs(r.approx_users - r.exact) <= math.ceil(0.05 * r.exact) for r in j)


def test_approx_percentiles_within_rank_bound(spark, sf_dir):
    claims = load(spark, sf_dir, "claims").filter(F.col("claimed_amount").isNotNull())
    by_type = {}
    for r in claims.select("claim_type", "claimed_amount").collect():
        by_type.setdefault(r.claim_type, []).append(r.claimed_amount)
    for r in insurance_jobs.claim_amount_percentiles_approx(spark, sf_dir).collect():
        xs = sorted(by_type[r.claim_type])
        assert r.n == len(xs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            target = math.ceil(p * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(xs)


def test_published_messages_round_trip(spark, sf_dir):
    events = click_jobs.events(spark, sf_dir)
    published = cs.keyed_json_messages(events)
    as_topic = published.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    reparsed = parse_click_messages(spark.createDataFrame(as_topic.rdd, TOPIC_SCHEMA))
    assert reparsed.filter(F.size("reasons") > 0).count() == 0
    cols = ["event_id", "user_id", "product", "action", "event_ts", "session_id", "price", "quantity",
            "category", "country", "city"]
    assert sorted(map(tuple, reparsed.select(*cols).collect())) == sorted(map(tuple, events.select(*cols).collect()))
    keys = published.join(events, "event_id").filter(
        ~F.col("key").eqNullSafe(F.col("user_id").cast("string").cast("binary"))
    )
    assert keys.count() == 0


def test_renewal_chains_match_brute_force(spark, sf_dir):
    pol = load(spark, sf_dir, "policies").select("policy_id", "previous_policy_id").collect()
    ids = {r.policy_id for r in pol}
    parent = {r.policy_id: (r.previous_policy_id if r.previous_policy_id in ids else None) for r in pol}

    def walk(p):
        seen, depth = set(), 0
        while parent[p] is not None:
            if p in seen:
                return None, None
            seen.add(p)
            p, depth = parent[p], depth + 1
        return p, depth

    got = {r.policy_id: (r.root_policy_id, r.depth) for r in insurance_jobs.renewal_chains(spark, sf_dir).collect()}
    assert got == {p: walk(p) for p in ids}


def test_ceded_plus_retained_is_gross(spark, sf_dir):
    split = insurance_jobs.reinsurance_split(spark, sf_dir)
    assert split.filter(F.col("ceded") + F.col("retained") != F.col("gross")).count() == 0
    assert split.filter(F.col("ceded") < 0).count() == 0


def test_scd2_ranges_never_overlap(spark, sf_dir):
    from riverbend.plans import history_jobs

    for dim, key in (
        (history_jobs.holder_scd2_merge(spark, sf_dir), "policyholder_id"),
        (history_jobs.policy_versions_from_log(spark, sf_dir), "policy_id"),
    ):
        rows = {}
        for r in dim.collect():
            rows.setdefault(getattr(r, key), []).append((r.valid_from, r.valid_to, r.is_current))
        for versions in rows.values():
            versions.sort(key=lambda v: v[0])
            assert sum(1 for v in versions if v[2]) == 1
            for (f1, t1, _), (f2, _, _) in zip(versions, versions[1:]):
                assert t1 is not None and f1 <= t1 < f2
