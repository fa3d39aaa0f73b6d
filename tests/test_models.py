"""Pricing arithmetic and held-out accuracy of the scoring models."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from riverbend.plans import models
from riverbend.sources.tables import load


def test_rated_premium_components(spark):
    quotes = spark.createDataFrame(
        [("P1", Decimal("1000.00"), "D", "DIRECT", "NORTH", "AUTO", True),
         ("P2", Decimal("100.00"), None, None, None, None, False)],
        "policy_id string, base_premium decimal(18,2), risk_band string, channel string, region string, "
        "product_code string, is_renewal boolean",
    )

    def t(rows, schema):
        return spark.createDataFrame(rows, schema)

    out = {
        r.policy_id: r
        for r in models.rated_premium(
            quotes,
            t([("D", Decimal("20"))], "risk_band string, surcharge_pct decimal(5,2)"),
            t([("DIRECT", Decimal("5"))], "channel string, discount_pct decimal(5,2)"),
            t([("NORTH", Decimal("6"))], "region string, tax_pct decimal(5,2)"),
            t([("AUTO", Decimal("15"))], "product_code string, fee decimal(18,2)"),
            3.0,
        ).collect()
    }
    p1 = out["P1"]
    assert (p1.surcharges, p1.discounts) == (Decimal("200.00"), Decimal("80.00"))
    assert p1.taxes_and_fees == Decimal("82.20")
    assert p1.rated_premium == Decimal("1202.20")
    assert out["P2"].rated_premium == Decimal("100.00")


def test_rated_premium_rounds_exact_cents(spark):
    quotes = spark.createDataFrame(
        [("P", Decimal("248.24"), "B", "C", "R", "AUTO", True)],
        "policy_id string, base_premium decimal(18,2), risk_band string, channel string, region string, "
        "product_code string, is_renewal boolean",
    )
    rates = {"risk_band": ("B", "surcharge_pct", 20), "channel": ("C", "discount_pct", 5), "region": ("R", "tax_pct", 6), "product_code": ("AUTO", "fee", 15)}
    tables = [
        spark.createDataFrame([(value, Decimal(rate))], f"{key} string, {name} decimal(18,2)") for key, (value, name, rate) in rates.items()
    ]
    for discount in range(0, 40):
        row = models.rated_premium(quotes, *tables, discount / 8).first()
        cent = lambda amount: amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        net = Decimal("248.24") + cent(Decimal("248.24") * 20 / 100) - cent(Decimal("248.24") * (5 + Decimal(discount) / 8) / 100)
        assert row.taxes_and_fees == cent(net * 6 / 100) + 15


def test_fraud_model_learns_a_planted_signal(spark):
    # Made-up book: fraud follows round amounts and early losses.
    rnd = random.Random(1)
    policies, holders, claims = [], [], []
    for i in range(400):
        pid, hid = f"P{i}", f"H{i}"
        eff = dt.date(2025, 1, 1)
        policies.append((pid, hid, eff, dt.date(2026, 1, 1), "ACTIVE"))
        holders.append((hid, f"street {i}"))
        fraud = rnd.random() < 0.3
        amount = Decimal(rnd.randint(1, 9) * 1000) if fraud else Decimal(rnd.randint(100, 9999)) + Decimal("0.37")
        loss = eff + dt.timedelta(days=rnd.randint(1, 20) if fraud else rnd.randint(60, 300))
        claims.append((f"C{i}", pid, "AUTO", amount, loss, loss + dt.timedelta(days=3), fraud))
    pol = spark.createDataFrame(policies, "policy_id string, policyholder_id string, effective_date date, expiry_date date, policy_status string")
    hol = spark.createDataFrame(holders, "policyholder_id string, address string")
    clm = spark.createDataFrame(
        claims,
        "claim_id string, policy_id string, claim_type string, claimed_amount decimal(18,2), loss_date date, report_date date, fraud_flag boolean",
    )
    scored = models.claim_fraud_scores(clm, pol, hol)
    assert scored.count() == 400
    assert scored.first().holdout_auc > 0.9


def test_training_reads_stored_features(spark, small_dir, monkeypatch):
    plans = []

    def fit(prepared, *_):
        plans.append(prepared._jdf.queryExecution().optimizedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(models, "_fit", fit)
    tables = [load(spark, small_dir, name) for name in ("claims", "policies", "policyholders")]
    with pytest.raises(InterruptedError):
        models.claim_fraud_scores(*tables)
    assert "Join" not in plans[0]
