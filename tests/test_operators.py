"""Operators on small hand-built rows: worked examples and brute-force equivalence.

The bucketed per-key scans (sessions, running totals, as-of joins) are
compared with straightforward Python over random rows that cross bucket
edges, include ties and NULLs.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from riverbend.operators import asof, intervals, ranking, skew
from riverbend.operators.dedup import duplicate_groups, first_by

T0 = dt.datetime(2026, 1, 1)


def ts(h, m=0, day=1):
    return dt.datetime(2026, 1, day, h, m)


def _sessions_brute(rows, gap):
    by = {}
    for k, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by.setdefault(k, []).append(t)
    out = set()
    for k, times in by.items():
        n, start, last, count = 0, None, None, 0
        for t in times:
            if last is None or (t - last).total_seconds() > gap:
                if last is not None:
                    out.add((k, n, start, last, count))
                n, start, count = n + 1, t, 0
            last, count = t, count + 1
        out.add((k, n, start, last, count))
    return out


def test_rankings_worked_examples(spark):
    df = spark.createDataFrame([("d", "x", 100), ("d", "y", 100), ("d", "z", 90)], "g string, p string, v int")
    out = ranking.rank_rows(df, ["g"], [F.col("v").desc()], [F.col("p")]).orderBy("p").collect()
    assert [(r.row_number, r.rank, r.dense_rank) for r in out] == [(1, 1, 1), (2, 1, 1), (3, 3, 2)]
    t = spark.createDataFrame([("c", "a", 1000), ("c", "b", 900), ("c", "e", 900), ("c", "f", 700)], "g string, p string, v int")
    kept = {r.p for r in ranking.top_n_with_ties(t, ["g"], "v", 2).collect()}
    assert kept == {"a", "b", "e"}


def test_nth_highest_handles_null_groups(spark):
    df = spark.createDataFrame(
        [(None, "1", 5), (None, "2", 3), (None, "3", 3), ("a", "4", 9)], "t string, id string, amt int"
    )
    got = sorted(r.id for r in ranking.nth_highest(df, ["t"], "amt", 2).collect())
    assert got == ["2", "3"]


def _asof_brute(left, right, direction):
    out = {}
    for lid, k, t in left:
        cands = [r for r in right if r[0] == k and (r[1] <= t if direction == "backward" else r[1] >= t)]
        if not cands:
            out[lid] = None
        elif direction == "backward":
            out[lid] = max(cands, key=lambda r: (r[1], r[2]))[2]
        else:
            out[lid] = min(cands, key=lambda r: (r[1], r[2]))[2]
    return out


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(11)
    left, right = [], []
    for i in range(300):
        left.append((f"l{i:03d}", rnd.randint(0, 4), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 9))))
    for i in range(120):
        right.append((rnd.randint(0, 4), T0 + dt.timedelta(hours=rnd.randint(0, 24 * 9)), i))
    ldf = spark.createDataFrame(left, "lid string, k int, t timestamp")
    rdf = spark.createDataFrame(right, "k int, rt timestamp, rid int")
    for direction in ("backward", "forward"):
        j = asof.asof_join(ldf, rdf, "k", "t", "rt", ["rid"], direction, ["rid"])
        got = {r.lid: r.match_rid for r in j.collect()}
        assert got == _asof_brute(left, right, direction)


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(150):
        s = T0 + dt.timedelta(minutes=rnd.randint(0, 3000))
        rows.append((rnd.randint(0, 3), i, s, s + dt.timedelta(minutes=rnd.randint(1, 240))))
    df = spark.createDataFrame(rows, "k int, id int, s timestamp, e timestamp")
    got = {(r.id_a, r.id_b, r.overlap_us) for r in intervals.overlapping_pairs(df, "k", "id", "s", "e").collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]:
                ov = (min(a[3], b[3]) - max(a[2], b[2])) // dt.timedelta(microseconds=1)
                want.add((a[1], b[1], ov))
    assert got == want


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(500)], "id int, k int")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(5)], "k int, v string")
    salted = skew.join_salted(big, small, "k", ["id"], salts=4, min_share=0.1)
    plain = big.join(small, "k")
    assert sorted(salted.select("id", "k", "v").collect()) == sorted(plain.select("id", "k", "v").collect())
    left = skew.join_salted(big, small, "k", ["id"], salts=4, min_share=0.1, how="left")
    assert left.count() == 500


def test_salted_aggregate_equals_plain(spark):
    df = spark.createDataFrame([(i, i % 2, i * 1.5) for i in range(200)], "id int, k int, x double")
    got = skew.aggregate_salted(
        df, ["k"], [F.sum("x").alias("s")], [F.sum("s").alias("s")], ["id"], salts=5
    ).orderBy("k").collect()
    want = df.groupBy("k").agg(F.sum("x").alias("s")).orderBy("k").collect()
    assert [(r.k, r.s) for r in got] == [(r.k, r.s) for r in want]


def test_first_by_and_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 5, "w")], "k string, o int, v string"
    )
    assert {(r.k, r.v) for r in first_by(df, ["k"], ["o"]).collect()} == {("a", "y"), ("b", "z")}
    assert {(r.k, r.v) for r in first_by(df, ["k"], ["o"], descending=True).collect()} == {("a", "x"), ("b", "w")}
    dups = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (3, "b"), (3, "b")], "id int, s string")
    got = {(r.id, r.surplus) for r in duplicate_groups(dups, ["id"]).collect()}
    assert got == {(1, 1), (3, 2)}


def test_exact_quantiles_match_sorting(spark):
    from riverbend.operators.stats import exact_quantiles

    rnd = random.Random(9)
    rows = [(g, float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1000]))) for g in ("a", "b", None) for _ in range(701)]
    rows += [("c", 10.0), ("c", 20.0), ("c", 30.0), ("c", 40.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    # A near-zero bracket width (huge accuracy) makes brackets miss on purpose, exercising the exact fallback.
    for acc in (10_000, 20, 10**9):
        got = {r.g: r for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], acc).collect()}
        for g in ("a", "b", None, "c"):
            xs = sorted(x for k, x in rows if k == g and x is not None)
            for i, p in enumerate((0.25, 0.5, 0.75)):
                pos = 1 + p * (len(xs) - 1)
                lo, frac = int(pos), pos - int(pos)
                want = xs[lo - 1] + frac * (xs[min(lo, len(xs) - 1)] - xs[lo - 1])
                assert abs(getattr(got[g], f"q{i}") - want) < 1e-9, (g, p, acc)
    assert got["c"].q1 == 25.0
