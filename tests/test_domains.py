"""Domain jobs on hand-built rows: worked examples, odd inputs and invariants."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from riverbend.functions.click_rules import parse_click_messages
from riverbend.operators import scd
from riverbend.plans import delivery as dl
from riverbend.plans import history as hs
from riverbend.plans import insurance as ins
from riverbend.plans import vault as dv
from riverbend.sources.topic import TOPIC_SCHEMA

GOOD = {
    "event_id": "evt_1_1",
    "user_id": 7,
    "product": "p",
    "action": "purchase",
    "timestamp": "2026-01-02T03:04:05.123456",
    "session_id": "s",
    "price": 10.5,
    "quantity": 2,
    "category": "c",
    "location": {"country": "NL", "city": "X"},
}


def _msg(offset, value):
    raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
    return (b"7", raw, "t", 0, offset, dt.datetime(2026, 1, 2, 3, 5), 0)


def _variant(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


def test_click_rules_on_odd_messages(spark):
    # Made-up messages exercising each ingest rule.
    cases = {
        0: (GOOD, True),
        1: (_variant(location="NL/X"), True),
        2: (_variant(user_id="7"), False),
        3: (_variant(quantity=1.5), False),
        4: (_variant(timestamp="1768478871"), False),
        5: (_variant(timestamp="2026-01-02T03:04:05+01:00"), True),
        6: (_variant(timestamp="2026-02-30T03:04:05"), False),
        7: (_variant(price=123456789.0), False),
        8: (_variant(event_id="x" * 256), False),
        9: (None, False),
        10: (b"not json", False),
        11: (b"[1, 2]", False),
        12: (_variant(action=...), False),
        13: (_variant(session_id=None), False),
        14: (_variant(price=7), True),
        15: (_variant(location=None, app_version="1"), True),
        16: (b'{"event_id": "evt', False),
        17: (_variant(quantity=0), True),
        18: (_variant(user_id=2**31), False),
        19: (_variant(timestamp="2026-01-02 03:04:05"), False),
    }
    rows = [_msg(o, v) for o, (v, _) in cases.items()]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {r.offset: r for r in parse_click_messages(df).collect()}
    for offset, (_, valid) in cases.items():
        assert (len(got[offset].reasons) == 0) == valid, (offset, got[offset].reasons)
    assert got[1].country is None
    assert got[5].event_ts == dt.datetime(2026, 1, 2, 2, 4, 5)
    assert got[14].price == Decimal("7.00")


def test_price_rounds_half_up_to_cents(spark):
    raw = json.dumps(GOOD).replace('"price": 10.5', '"price": 1.005').encode()
    df = spark.createDataFrame([_msg(0, raw)], TOPIC_SCHEMA)
    assert parse_click_messages(df).first().price == Decimal("1.01")


def test_earned_premium_worked_example(spark):
    pol = spark.createDataFrame(
        [("P1", "ACTIVE", dt.date(2025, 7, 1), dt.date(2026, 7, 1), Decimal("1200.00")),
         ("P2", "ACTIVE", dt.date(2025, 7, 1), dt.date(2025, 7, 1), Decimal("50.00")),
         ("P3", "ACTIVE", dt.date(2027, 1, 1), dt.date(2028, 1, 1), Decimal("10.00"))],
        "policy_id string, policy_status string, effective_date date, expiry_date date, premium_amount decimal(18,2)",
    )
    got = {r.policy_id: r for r in ins.earned_premium(pol, "2025-12-31").collect()}
    assert got["P1"].earned == Decimal("601.64") and got["P1"].unearned == Decimal("598.36")
    assert got["P2"].earned is None
    assert got["P3"].elapsed_days == 0 and got["P3"].earned == Decimal("0.00")


def test_premium_by_month_earns_the_whole_premium(spark):
    pol = spark.createDataFrame(
        [("P1", Decimal("1000.00"), dt.date(2025, 3, 17), dt.date(2026, 3, 17), "AUTO", "N")],
        "policy_id string, premium_amount decimal(18,2), effective_date date, expiry_date date, product_code string, region string",
    )
    rows = ins.premium_by_month(pol).orderBy("month").collect()
    assert len(rows) == 13
    assert abs(sum(r.earned for r in rows) - Decimal("1000.00")) <= Decimal("0.07")
    assert rows[0].written == Decimal("1000.00") and all(r.written == 0 for r in rows[1:])


def test_median_of_even_count(spark):
    pol = spark.createDataFrame([("A", Decimal(v)) for v in (10, 20, 30, 40)] + [("A", None)], "product_code string, premium_amount decimal(18,2)")
    r = ins.median_premium_by_product(pol).first()
    assert r.median_premium == 25.0 and r.policies == 4


def test_latest_claims_keep_ties(spark):
    c = spark.createDataFrame(
        [("c1", "P1", dt.date(2026, 1, 1)), ("c2", "P1", dt.date(2026, 1, 15)), ("c3", "P1", dt.date(2026, 1, 15)),
         ("c4", "P2", dt.date(2026, 1, 10))],
        "claim_id string, policy_id string, loss_date date",
    )
    assert sorted(r.claim_id for r in ins.latest_claim_per_policy(c).collect()) == ["c2", "c3", "c4"]


def test_renewal_chains_with_cycle(spark):
    pol = spark.createDataFrame(
        [("A", "B"), ("B", "A"), ("C", "A"), ("D", "E"), ("E", "F"), ("F", None), ("G", "missing")],
        "policy_id string, previous_policy_id string",
    )
    got = {r.policy_id: (r.root_policy_id, r.depth) for r in ins.renewal_chains(pol).collect()}
    assert got["D"] == ("F", 2) and got["E"] == ("F", 1) and got["F"] == ("F", 0)
    assert got["G"] == ("G", 0)
    assert got["A"] == (None, None) and got["C"] == (None, None)


def test_validate_claims_lists_rules_in_order(spark):
    pol = spark.createDataFrame([("P1", dt.date(2025, 1, 1), dt.date(2026, 1, 1), "AUTO", "N")],
                                "policy_id string, effective_date date, expiry_date date, product_code string, region string")
    claims = spark.createDataFrame(
        [("c1", "P1", dt.date(2026, 1, 1), dt.date(2025, 12, 1), Decimal("-1")),
         ("c2", "P9", dt.date(2025, 5, 1), None, None),
         ("c3", "P1", dt.date(2025, 5, 1), dt.date(2025, 5, 2), Decimal("10"))],
        "claim_id string, policy_id string, loss_date date, report_date date, claimed_amount decimal(18,2)",
    )
    got = {r.claim_id: list(r.failed_rules) for r in ins.validate_claims(claims, pol).collect()}
    assert got == {
        "c1": ["report_before_loss", "not_in_force", "negative_amount"],
        "c2": ["unknown_policy", "missing_amount"],
        "c3": [],
    }


HOLDER_COLS = "policyholder_id string, full_name string, email string, phone string, address string, segment string"


def test_scd2_day_by_day_equals_rebuild(spark):
    holders = spark.createDataFrame(
        [("H1", "Ann", "a@x", "1", "Road 1", "R", dt.date(2025, 1, 1)),
         ("H2", "Bob", None, "2", "Road 2", "R", dt.date(2025, 6, 1))],
        HOLDER_COLS + ", customer_since date",
    )
    ext = spark.createDataFrame(
        [(dt.date(2026, 1, 5), "H1", "Ann", "a@x", "1", "Road 9", "R", "CRM", dt.datetime(2026, 1, 5, 1)),
         (dt.date(2026, 1, 5), "H1", "Ann", "a@x", "1", "Road 8", "R", "CRM", dt.datetime(2026, 1, 5, 2)),
         (dt.date(2026, 1, 6), "H2", "Bob", None, "2", "Road 2", "R", "CRM", dt.datetime(2026, 1, 6, 1)),
         (dt.date(2026, 1, 7), "H1", "Ann", "a@x", "1", "Road 1", "R", "CRM", dt.datetime(2026, 1, 7, 1)),
         (dt.date(2026, 1, 7), "H3", "Cy", None, None, None, "R", "PORTAL", dt.datetime(2026, 1, 7, 1))],
        "extract_date date, " + HOLDER_COLS + ", record_source string, extracted_at timestamp",
    )
    rebuilt = hs.holder_scd2(holders, ext)
    dim = holders.select(
        "policyholder_id", F.col("customer_since").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"), *hs.HOLDER_TRACKED,
    )
    daily = hs.daily_holder_rows(ext)
    for day in ("2026-01-05", "2026-01-06", "2026-01-07", "2026-01-07"):
        staged = daily.filter(F.col("extract_date") == F.lit(day).cast("date"))
        dim = scd.scd2_apply_day(dim, staged, "policyholder_id", hs.HOLDER_TRACKED, day)
    assert sorted(map(tuple, dim.select(*rebuilt.columns).collect())) == sorted(map(tuple, rebuilt.collect()))
    h1 = sorted((r.valid_from, r.valid_to, r.address) for r in rebuilt.filter("policyholder_id = 'H1'").collect())
    assert h1 == [
        (dt.date(2025, 1, 1), dt.date(2026, 1, 4), "Road 1"),
        (dt.date(2026, 1, 5), dt.date(2026, 1, 6), "Road 8"),
        (dt.date(2026, 1, 7), None, "Road 1"),
    ]
    at = hs.holder_version_as_of(rebuilt, "2026-01-06")
    assert {r.policyholder_id: r.address for r in at.collect()} == {"H1": "Road 8", "H2": "Road 2"}


def test_vault_hashes(spark):
    df = spark.createDataFrame([(" ab ", "x;y", None), (None, "a\\b", "z")], "k string, a string, b string")
    got = df.select(dv.hash_key(F.col("k")).alias("hk"), dv.hash_diff(["a", "b"]).alias("hd")).collect()
    import hashlib

    assert got[0].hk == hashlib.md5(b"AB").hexdigest()
    assert got[1].hk == hashlib.md5(b"NULL").hexdigest()
    assert got[0].hd == hashlib.md5(b"x\\;y;\\N").hexdigest()
    assert got[1].hd == hashlib.md5(b"a\\\\b;z").hexdigest()


def test_satellite_inserts_on_change_only(spark):
    ext = spark.createDataFrame(
        [(dt.date(2026, 1, d), "H1", "Ann", None, None, addr, "R", "CRM", dt.datetime(2026, 1, d))
         for d, addr in ((1, "A"), (2, "A"), (3, "B"), (4, "A"))],
        "extract_date date, " + HOLDER_COLS + ", record_source string, extracted_at timestamp",
    )
    sat = dv.holder_satellite(ext)
    assert [r.address for r in sat.orderBy("load_ts").collect()] == ["A", "B", "A"]
    again = dv.holder_satellite(ext, sat)
    assert again.count() == 3


def test_mask_pii(spark):
    # Made-up contact details.
    df = spark.createDataFrame(
        [("H1", "123-45-6789", "  john@example.com ", "(555) 123-4567"), ("H2", None, "bad", "12"), ("H3", "1", None, None)],
        "policyholder_id string, national_id string, email string, phone string",
    )
    got = {r.policyholder_id: r for r in dv.mask_pii(df).collect()}
    assert got["H1"].email_masked == "j***@example.com" and got["H1"].phone_masked == "******4567"
    assert got["H2"].email_masked == "***" and got["H2"].phone_masked == "**********"
    assert got["H2"].national_id_hash is None and got["H3"].email_masked is None


def test_treaty_join_is_the_same_without_broadcast(spark, small_dir, monkeypatch):
    from riverbend.sources.tables import load

    claims, policies, treaties = (load(spark, small_dir, n) for n in ("claims", "policies", "treaties"))
    first = treaties.orderBy("treaty_id").limit(1)
    # A treaty that ends in a month before its start applies to nothing.
    backwards = first.withColumns({"treaty_id": F.lit("A0"), "end_date": F.add_months("start_date", -2)})
    split = sorted(ins.reinsurance_split(claims, policies, treaties).collect())
    assert split == sorted(ins.reinsurance_split(claims, policies, treaties.unionByName(backwards)).collect())
    monkeypatch.setattr(ins, "broadcast_checked", lambda df: df)
    assert split == sorted(ins.reinsurance_split(claims, policies, treaties.unionByName(backwards)).collect())


def test_every_wrong_first_step_is_flagged(spark):
    states = ["ORDER_PLACED", "ORDER_ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELLED", None]
    rows = [(i, i, state, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)) for i, state in enumerate(states)]
    events = spark.createDataFrame(rows, "event_id long, order_id long, event_type string, event_time timestamp, ingested_at timestamp")
    assert sorted(r.order_id for r in dl.order_transition_check(events).collect()) == [1, 2, 3, 4, 5]


def test_daily_versioned_runs_equal_the_rebuild(spark, small_dir):
    import tempfile

    from riverbend.sources.tables import load

    holders, ext = load(spark, small_dir, "policyholders"), load(spark, small_dir, "holder_extracts")
    base = tempfile.mkdtemp(prefix="riverbend-dim-")
    days = sorted({r.extract_date.isoformat() for r in ext.select("extract_date").distinct().collect()})
    for day in days:
        latest = hs.apply_holder_day(spark, base, holders, ext, day)
    cols = ["policyholder_id", "valid_from", "valid_to", "is_current", *hs.HOLDER_TRACKED]
    rebuilt = sorted(map(tuple, hs.holder_scd2(holders, ext).select(*cols).collect()), key=str)
    assert sorted(map(tuple, latest.select(*cols).collect()), key=str) == rebuilt
    rerun = hs.apply_holder_day(spark, base, holders, ext, days[-1])
    assert sorted(map(tuple, rerun.select(*cols).collect()), key=str) == rebuilt
