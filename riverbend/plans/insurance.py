"""Insurance analytics over a policy book: premium, claims, reinsurance, renewals.

Facts are aggregated on their own grain before they meet another fact (a
claim total per policy, a premium total per group), so no amount is repeated
by a fact-to-fact join and premium without claims is never dropped.  Money
stays decimal until a ratio is taken; ratios with a zero or NULL denominator
are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators import ranking, sequences
from riverbend.operators.broadcast import broadcast_checked
from riverbend.operators.dedup import first_by
from riverbend.operators.skew import join_known
from riverbend.operators.stats import exact_quantiles
from riverbend.session import ensure_checkpoint_dir

MONEY = "decimal(38,2)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def standard_status(col: Column) -> Column:
    """Trim and upper-case a claim status; CL means CLOSED and O means OPEN."""
    s = F.upper(F.trim(col))
    return F.when(s == "CL", F.lit("CLOSED")).when(s == "O", F.lit("OPEN")).otherwise(s)


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (anniversary semantics)."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - before_anniversary.cast("int")).cast("int")


# ---------------------------------------------------------------- premium


def earned_premium(policies: DataFrame, as_of: str) -> DataFrame:
    """Pro-rata earned and unearned premium of ACTIVE policies as of a date.

    Elapsed days are clamped to [0, term]; a term of 0 or less or a NULL
    premium gives NULL earned and unearned.
    """
    at = F.to_date(F.lit(as_of))
    term = F.datediff("expiry_date", "effective_date")
    elapsed = F.greatest(F.lit(0), F.least(F.datediff(at, F.col("effective_date")), term))
    p = policies.filter(F.col("policy_status") == "ACTIVE").select(
        "policy_id", "premium_amount", term.alias("term_days"), elapsed.alias("elapsed_days")
    )
    earned = F.when(
        F.col("term_days") > 0,
        F.round(F.col("premium_amount") * F.col("elapsed_days") / F.col("term_days"), 2),
    ).cast("decimal(18,2)")
    return p.select(
        "policy_id",
        "premium_amount",
        F.col("term_days").cast("int"),
        F.col("elapsed_days").cast("int"),
        earned.alias("earned"),
        (F.col("premium_amount") - earned).cast("decimal(18,2)").alias("unearned"),
    )


def premium_by_month(policies: DataFrame) -> DataFrame:
    """Written, earned and unearned premium per policy and calendar month of its term.

    A policy's term [effective, expiry) is split into the months it
    overlaps; one row per policy and month, so the window over a policy's
    months is bounded by its term.
    """
    p = policies.filter(
        F.col("premium_amount").isNotNull() & (F.col("expiry_date") > F.col("effective_date"))
    ).select("policy_id", "premium_amount", "effective_date", "expiry_date", "product_code", "region")
    months = F.sequence(
        F.trunc("effective_date", "month"),
        F.trunc(F.date_sub("expiry_date", 1), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    m = p.withColumn("month", F.explode(months))
    month_end = F.add_months("month", 1)
    overlap = F.datediff(F.least(month_end, F.col("expiry_date")), F.greatest(F.col("month"), F.col("effective_date")))
    term = F.datediff("expiry_date", "effective_date")
    m = m.withColumn("overlap_days", overlap.cast("int")).withColumn(
        "earned", F.round(F.col("premium_amount") * F.col("overlap_days") / term, 2).cast("decimal(18,2)")
    )
    w = Window.partitionBy("policy_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "policy_id",
        "month",
        "overlap_days",
        F.when(F.col("month") == F.trunc("effective_date", "month"), F.col("premium_amount"))
        .otherwise(F.lit(0))
        .cast("decimal(18,2)")
        .alias("written"),
        "earned",
        (F.col("premium_amount") - F.sum("earned").over(w)).cast("decimal(18,2)").alias("unearned_end"),
        "product_code",
        "region",
    )


def policy_daily_snapshot(policies: DataFrame, start: str, end: str) -> DataFrame:
    """Policies in force and their total sum insured per day and product.

    In force on day d: effective <= d < expiry and no cancellation on or
    before d.  Each policy expands only over the requested range.
    """
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    first = F.greatest(F.col("effective_date"), lo)
    last = F.least(
        F.date_sub("expiry_date", 1),
        hi,
        F.coalesce(F.date_sub("cancellation_date", 1), hi),
    )
    days = policies.select("product_code", "sum_insured", first.alias("_f"), last.alias("_l")).filter(
        F.col("_f") <= F.col("_l")
    )
    days = days.withColumn("snapshot_date", F.explode(F.sequence("_f", "_l")))
    return days.groupBy("snapshot_date", "product_code").agg(
        F.count(F.lit(1)).alias("policies"),
        F.coalesce(F.sum("sum_insured"), F.lit(0)).cast(MONEY).alias("sum_insured"),
    )


def policy_cohorts(policies: DataFrame) -> DataFrame:
    """Count, premium and expected loss by product, effective year and quarter, and risk band."""
    return policies.groupBy(
        "product_code",
        F.year("effective_date").alias("effective_year"),
        F.quarter("effective_date").alias("effective_quarter"),
        "risk_band",
    ).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("premium_amount").cast(MONEY).alias("total_premium"),
        F.sum("expected_claim").cast(MONEY).alias("expected_loss"),
        (F.sum("premium_amount").cast("double") / F.count("premium_amount")).alias("avg_premium"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value (NULL groups meet NULL groups)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])


def treaty_matches(facts: DataFrame, treaties: DataFrame, date_col: str) -> DataFrame:
    """Pairs of a fact row and each treaty in force on its ``date_col`` for its product.

    ``treaties`` carries ``_tp`` (its product, NULL = all products),
    ``start_date`` and ``end_date``.  Each treaty is expanded to the months it
    covers, and facts meet it on their month; one that ends before it starts
    covers nothing.  The book is broadcast once its size is checked.
    """
    lasting = treaties.filter(F.col("start_date") <= F.col("end_date"))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    covered = broadcast_checked(lasting.withColumn("_month", F.explode(months)))
    in_force = (F.col("start_date") <= F.col(date_col)) & (F.col(date_col) <= F.col("end_date"))
    product = F.col("_tp").isNull() | (F.col("_tp") == F.col("product_code"))
    return facts.join(covered, (F.trunc(F.col(date_col), "month") == F.col("_month")) & in_force & product).drop("_month")


def premium_kpis(policies: DataFrame, treaties: DataFrame) -> DataFrame:
    """Gross and net written premium, new business and retention per product and year.

    Net premium removes the quota-share cession of every treaty whose product
    matches (NULL = all) and whose dates contain the effective date.  The
    treaty table is small by nature and joined by broadcast.
    """
    p = policies.select(
        "policy_id",
        "product_code",
        "premium_amount",
        "previous_policy_id",
        "effective_date",
        F.year("effective_date").alias("effective_year"),
    )
    qs = treaties.filter(F.col("treaty_type") == "QUOTA_SHARE").select(
        F.col("product_code").alias("_tp"), "start_date", "end_date", "cession_percentage"
    )
    ceded_pct = (
        treaty_matches(p, qs, "effective_date")
        .groupBy("policy_id")
        .agg(F.sum("cession_percentage").alias("_pct"))
    )
    p = p.join(ceded_pct, "policy_id", "left")
    renewed_ids = policies.filter(F.col("previous_policy_id").isNotNull()).select(
        F.col("previous_policy_id").alias("policy_id")
    ).distinct()
    p = p.join(renewed_ids.withColumn("_renewed", F.lit(1)), "policy_id", "left")
    groups = p.groupBy("product_code", "effective_year").agg(
        F.sum("premium_amount").alias("_gross"),
        F.sum(F.col("premium_amount") * F.coalesce(F.col("_pct"), F.lit(0)) / 100).alias("_ceded"),
        F.coalesce(
            F.sum(F.when(F.col("previous_policy_id").isNull(), F.col("premium_amount"))), F.lit(0)
        ).alias("_new"),
        F.count(F.lit(1)).alias("_due"),
        F.count("_renewed").alias("_renewed"),
    )
    prior = groups.select(
        "product_code",
        (F.col("effective_year") + 1).alias("effective_year"),
        F.col("_due").alias("_prev_due"),
        F.col("_renewed").alias("_prev_renewed"),
    )
    out = _null_safe_join(groups, prior, ["product_code", "effective_year"], "left")
    return out.select(
        "product_code",
        "effective_year",
        F.col("_gross").cast(MONEY).alias("gross_written"),
        F.round(F.col("_gross") - F.col("_ceded"), 2).cast(MONEY).alias("net_written"),
        F.col("_new").cast(MONEY).alias("new_business"),
        ratio(F.col("_prev_renewed"), F.col("_prev_due")).alias("retention_rate"),
    )


def median_premium_by_product(policies: DataFrame) -> DataFrame:
    """Exact median premium per product (mean of the two middle values for even counts).

    Products with no premium at all still get a row (0 policies, NULL median).
    """
    products = policies.select("product_code").distinct()
    q = exact_quantiles(policies, ["product_code"], "premium_amount", [0.5])
    return _null_safe_join(products, q, ["product_code"], "left").select(
        "product_code",
        F.coalesce(F.col("n"), F.lit(0)).alias("policies"),
        F.col("q0").alias("median_premium"),
    )


def premium_star_summary(policies: DataFrame, holders: DataFrame, coverages: DataFrame) -> DataFrame:
    """Premium and coverage limits by effective year, product and holder segment.

    Coverages are reduced to one total per policy before the join, so each
    policy is counted once whatever its number of coverages.
    """
    cov = coverages.groupBy("policy_id").agg(F.sum("coverage_limit").alias("_limit"))
    seg = holders.select("policyholder_id", "segment")
    fact = policies.select("policy_id", "policyholder_id", "product_code", "premium_amount", "effective_date")
    star = join_known(fact, seg, "policyholder_id", ["policy_id"]).join(cov, "policy_id", "left")
    return star.groupBy(
        F.year("effective_date").alias("effective_year"), "product_code", "segment"
    ).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("premium_amount").cast(MONEY).alias("premium"),
        F.coalesce(F.sum("_limit"), F.lit(0)).cast(MONEY).alias("coverage_limit"),
    )


def renewal_premium_increase(policies: DataFrame) -> DataFrame:
    """Renewals priced strictly above the policy they renew."""
    child = policies.select("policy_id", "previous_policy_id", "premium_amount")
    parent = policies.select(
        F.col("policy_id").alias("previous_policy_id"), F.col("premium_amount").alias("previous_premium")
    )
    pairs = child.join(parent, "previous_policy_id")
    return pairs.filter(F.col("premium_amount") > F.col("previous_premium")).select(
        "policy_id",
        "previous_policy_id",
        "premium_amount",
        "previous_premium",
        (F.col("premium_amount") - F.col("previous_premium")).cast("decimal(18,2)").alias("increase"),
    )


# ---------------------------------------------------------------- claims


def _claims_with_policy(claims: DataFrame, policies: DataFrame, cols: list[str]) -> DataFrame:
    return claims.join(policies.select("policy_id", *cols), "policy_id", "inner")


def loss_ratio_paid(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Paid over earned premium per product and loss month, each side aggregated first."""
    paid = (
        _claims_with_policy(claims, policies, ["product_code"])
        .groupBy("product_code", F.trunc("loss_date", "month").alias("month"))
        .agg(F.sum("paid_amount").alias("paid"))
    )
    earned = premium_by_month(policies).groupBy("product_code", "month").agg(F.sum("earned").alias("earned"))
    both = _null_safe_join(paid, earned, ["product_code", "month"], "full")
    p = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY)
    e = F.coalesce(F.col("earned"), F.lit(0)).cast(MONEY)
    return both.select("product_code", "month", p.alias("paid"), e.alias("earned"), ratio(p, e).alias("loss_ratio"))


def loss_ratio_incurred(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """(Paid + reserve) over earned premium in percent by year, month, product and region."""
    inc = F.coalesce(F.col("paid_amount"), F.lit(0)) + F.coalesce(F.col("reserve_amount"), F.lit(0))
    losses = (
        _claims_with_policy(claims, policies, ["product_code", "region"])
        .groupBy(
            F.year("loss_date").alias("loss_year"),
            F.month("loss_date").alias("loss_month"),
            "product_code",
            "region",
        )
        .agg(F.sum(inc).alias("incurred"))
    )
    earned = (
        premium_by_month(policies)
        .groupBy(
            F.year("month").alias("loss_year"), F.month("month").alias("loss_month"), "product_code", "region"
        )
        .agg(F.sum("earned").alias("earned"))
    )
    keys = ["loss_year", "loss_month", "product_code", "region"]
    both = _null_safe_join(losses, earned, keys, "full")
    i = F.coalesce(F.col("incurred"), F.lit(0)).cast(MONEY)
    e = F.coalesce(F.col("earned"), F.lit(0)).cast(MONEY)
    pct = F.when(e != 0, F.round(i * 100 / e, 2)).cast(MONEY)
    return both.select(*keys, i.alias("incurred"), e.alias("earned"), pct.alias("loss_ratio_pct"))


def claims_kpis(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Frequency, severity, settlement, reopening and fraud rates per product."""
    c = _claims_with_policy(claims, policies, ["product_code"]).withColumn(
        "_status", standard_status(F.col("claim_status"))
    )
    closed = F.col("_status") == "CLOSED"
    settle_days = F.when(
        closed & F.col("report_date").isNotNull() & F.col("closed_at").isNotNull(),
        F.datediff(F.to_date("closed_at"), F.col("report_date")),
    )
    per = c.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(F.col("claimed_amount").cast("double")).alias("severity"),
        F.count_if(closed).alias("_closed"),
        F.avg(settle_days).alias("avg_days_to_settle"),
        F.count_if(F.col("_status") == "REOPENED").alias("_reopened"),
        F.count_if(F.col("fraud_flag")).alias("_fraud"),
        F.count("fraud_flag").alias("_flagged"),
    )
    book = policies.groupBy("product_code").agg(F.count(F.lit(1)).alias("policies"))
    out = _null_safe_join(book, per, ["product_code"], "left")
    n = F.coalesce(F.col("claims"), F.lit(0))
    return out.select(
        "product_code",
        "policies",
        n.alias("claims"),
        (ratio(n, F.col("policies")) * 100).alias("frequency"),
        "severity",
        ratio(F.col("_closed"), n).alias("settlement_rate"),
        "avg_days_to_settle",
        ratio(F.col("_reopened"), n).alias("reopened_rate"),
        ratio(F.col("_fraud"), F.col("_flagged")).alias("fraud_rate"),
    )


# Business rules for claims, in reporting order.
CLAIM_RULES = ("unknown_policy", "report_before_loss", "not_in_force", "negative_amount", "missing_amount")


def validate_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Every claim with the business rules it breaks (empty list = valid).

    Keeps all claim columns plus ``is_valid`` and ``failed_rules`` so valid
    claims can be written onward and rejected ones quarantined.
    """
    pol = policies.select(
        "policy_id",
        F.lit(True).alias("_known"),
        F.col("effective_date").alias("_eff"),
        F.col("expiry_date").alias("_exp"),
        F.col("product_code").alias("_product"),
        F.col("region").alias("_region"),
    )
    c = claims.join(pol, "policy_id", "left")
    checks = [
        F.when(F.col("_known").isNull(), F.lit("unknown_policy")),
        F.when(F.col("report_date") < F.col("loss_date"), F.lit("report_before_loss")),
        F.when(
            F.col("_known") & ((F.col("loss_date") < F.col("_eff")) | (F.col("loss_date") >= F.col("_exp"))),
            F.lit("not_in_force"),
        ),
        F.when(F.col("claimed_amount") < 0, F.lit("negative_amount")),
        F.when(F.col("claimed_amount").isNull(), F.lit("missing_amount")),
    ]
    rules = F.array_compact(F.array(*checks))
    return c.withColumn("failed_rules", rules).withColumn("is_valid", F.size("failed_rules") == 0)


def write_claims_split(checked: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Write valid claims onward and quarantine rejected ones with the rules they break."""
    checked = checked.drop("_known", "_eff", "_exp", "_product", "_region")
    checked.filter(F.col("is_valid")).drop("failed_rules", "is_valid").write.mode("overwrite").parquet(valid_path)
    checked.filter(~F.col("is_valid")).drop("is_valid").write.mode("overwrite").parquet(rejected_path)


def claims_daily_mart(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Valid claims with a report date, by report day, product, region and status."""
    v = validate_claims(claims, policies).filter(F.col("is_valid") & F.col("report_date").isNotNull())
    g = v.groupBy(
        "report_date",
        F.col("_product").alias("product_code"),
        F.col("_region").alias("region"),
        standard_status(F.col("claim_status")).alias("status"),
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claimed_amount").cast(MONEY).alias("claimed"),
        F.sum("paid_amount").cast(MONEY).alias("paid"),
        F.sum("reserve_amount").cast(MONEY).alias("reserve"),
    )
    return g.withColumn("reserve_to_paid", ratio(F.col("reserve"), F.col("paid")))


def renewal_features(policies: DataFrame, claims: DataFrame, holders: DataFrame, as_of: str) -> DataFrame:
    """Features of ACTIVE policies expiring within 90 days of ``as_of``."""
    at = F.to_date(F.lit(as_of))
    due = policies.filter(
        (F.col("policy_status") == "ACTIVE")
        & (F.col("expiry_date") >= at)
        & (F.col("expiry_date") <= F.date_add(at, 90))
    )
    recent = (
        claims.filter((F.col("loss_date") >= F.add_months(at, -36)) & (F.col("loss_date") <= at))
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("claims_3y"), F.sum("claimed_amount").alias("claimed_3y"))
    )
    products = (
        policies.filter(F.col("policyholder_id").isNotNull())
        .groupBy("policyholder_id")
        .agg(F.countDistinct("product_code").alias("product_count"))
    )
    since = holders.select("policyholder_id", "customer_since")
    f = due.join(recent, "policy_id", "left").join(since, "policyholder_id", "left").join(
        products, "policyholder_id", "left"
    )
    claimed = F.col("claimed_3y").cast(MONEY)
    return f.select(
        "policy_id",
        "expiry_date",
        "premium_amount",
        F.coalesce(F.col("claims_3y"), F.lit(0)).alias("claims_3y"),
        claimed.alias("claimed_3y"),
        whole_years(F.col("customer_since"), at).alias("tenure_years"),
        F.when(F.col("policyholder_id").isNotNull(), F.col("product_count")).alias("product_count"),
        ratio(F.col("premium_amount"), claimed).alias("premium_to_claims"),
        ratio(claimed, F.col("premium_amount")).alias("loss_ratio"),
    )


def fraud_signals(claims: DataFrame, policies: DataFrame, holders: DataFrame) -> DataFrame:
    """Per claim: days since inception, position among its policy's claims, amount
    against its type's mean, and claims at the holder's address."""
    c = _claims_with_policy(claims, policies, ["effective_date", "policyholder_id"])
    addr = holders.select("policyholder_id", "address")
    c = join_known(c, addr, "policyholder_id", ["claim_id"])
    type_avg = claims.groupBy("claim_type").agg(F.avg(F.col("claimed_amount").cast("double")).alias("_type_avg"))
    c = _null_safe_join(c, broadcast_checked(type_avg), ["claim_type"], "left")
    per_addr = c.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("_at_addr"))
    c = join_known(c, per_addr, "address", ["claim_id"])
    # Position among the policy's claims, numbered per (policy, loss year) and
    # offset by earlier years, so a policy with very many claims is spread out.
    c = sequences.position_in_key(c, "policy_id", ["loss_date", "claim_id"], F.year("loss_date"), "claim_seq")
    return c.select(
        "claim_id",
        F.datediff("loss_date", "effective_date").alias("days_since_inception"),
        "claim_seq",
        ratio(F.col("claimed_amount"), F.col("_type_avg")).alias("amount_to_type_avg"),
        F.when(F.col("address").isNotNull(), F.col("_at_addr")).alias("claims_at_address"),
    )


def loss_triangle(claims: DataFrame) -> DataFrame:
    """Paid losses by accident year and months from loss to report, incremental and cumulative."""
    c = claims.filter(F.col("report_date") >= F.col("loss_date"))
    dev = (F.year("report_date") - F.year("loss_date")) * 12 + (F.month("report_date") - F.month("loss_date"))
    g = c.groupBy(F.year("loss_date").alias("accident_year"), dev.alias("dev_month")).agg(
        F.sum("paid_amount").alias("_paid")
    )
    w = Window.partitionBy("accident_year").orderBy("dev_month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "accident_year",
        F.col("dev_month").cast("int"),
        F.col("_paid").cast(MONEY).alias("incremental_paid"),
        F.sum("_paid").over(w).cast(MONEY).alias("cumulative_paid"),
    )


def claim_zscore_anomalies(claims: DataFrame) -> DataFrame:
    """z-score of the claimed amount within its claim type (sample deviation); |z| > 3 flags."""
    stats = claims.groupBy("claim_type").agg(
        F.avg(F.col("claimed_amount").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("claimed_amount").cast("double")).alias("_sd"),
    )
    amounts = claims.select("claim_id", "claim_type", "claimed_amount")
    c = _null_safe_join(amounts, broadcast_checked(stats), ["claim_type"], "left")
    z = F.when(F.col("_sd") > 0, (F.col("claimed_amount").cast("double") - F.col("_mean")) / F.col("_sd"))
    return c.select("claim_id", "claim_type", "claimed_amount", z.alias("z")).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z")) > 3, F.lit(False))
    )


def claim_rule_flags(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """0/1 flags per claim: early claim, round amount, frequent claimant (holder).

    The 365-day claim count runs as a range window over a holder's daily claim
    counts; claims with no known holder cannot be frequent and skip it.
    """
    pol = policies.select("policy_id", "effective_date", "policyholder_id")
    c = claims.join(pol, "policy_id", "left")
    early = F.coalesce((F.datediff("loss_date", "effective_date") < 30).cast("int"), F.lit(0))
    amt = F.col("claimed_amount")
    round_amount = F.coalesce(((amt != 0) & (F.pmod(amt, F.lit(1000)) == 0)).cast("int"), F.lit(0))
    # Claims per holder and day first, then a 365-day range window over days:
    # the window holds one row per day with claims, whatever a holder's volume.
    day = F.datediff(F.col("loss_date"), F.lit("1970-01-01").cast("date"))
    holders = c.filter(F.col("policyholder_id").isNotNull())
    daily = holders.groupBy("policyholder_id", day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("policyholder_id").orderBy("_day").rangeBetween(-364, 0)
    daily = daily.withColumn("_recent", F.sum("_n").over(w))
    known = holders.withColumn("_day", day).join(daily, ["policyholder_id", "_day"]).select(
        "claim_id", early.alias("early"), round_amount.alias("round_amount"),
        (F.col("_recent") > 3).cast("int").alias("frequent"),
    )
    unknown = c.filter(F.col("policyholder_id").isNull()).select(
        "claim_id", early.alias("early"), round_amount.alias("round_amount"), F.lit(0).alias("frequent")
    )
    return known.unionByName(unknown)


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose policy id matches no policy (anti join; NULL never matches)."""
    return claims.join(policies.select("policy_id"), "policy_id", "left_anti").select("claim_id", "policy_id")


def latest_claim_per_policy(claims: DataFrame) -> DataFrame:
    """Every claim at its policy's latest loss date, ties kept."""
    latest = claims.groupBy("policy_id").agg(F.max("loss_date").alias("loss_date"))
    return claims.join(latest, ["policy_id", "loss_date"], "left_semi").select("claim_id", "policy_id", "loss_date")


def second_largest_claim_by_type(claims: DataFrame) -> DataFrame:
    """Claims at the second-highest distinct claimed amount of their type."""
    return ranking.nth_highest(claims, ["claim_type"], "claimed_amount", 2).select(
        "claim_type", "claim_id", "claimed_amount"
    )


def claim_amount_profile(claims: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of claimed amounts per type."""
    x = F.col("claimed_amount").cast("double")
    moments = claims.filter(F.col("claimed_amount").isNotNull()).groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    q = exact_quantiles(claims, ["claim_type"], "claimed_amount", [0.25, 0.5, 0.75]).drop("n")
    return _null_safe_join(moments, q, ["claim_type"], "left").select(
        "claim_type",
        "n",
        "mean",
        "stddev",
        "min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        "max",
    )


def claim_amount_percentiles_approx(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of claimed amounts per type with a fixed-size sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``; each group's
    sketch is merged across partitions, so very large groups cost no more
    memory than small ones.
    """
    q = F.percentile_approx("claimed_amount", [0.5, 0.9, 0.99], accuracy)
    g = claims.filter(F.col("claimed_amount").isNotNull()).groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select(
        "claim_type",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def claim_description_words(claims: DataFrame) -> DataFrame:
    """Occurrences and claims per (claim type, lower-cased word) of loss descriptions.

    Words are split per claim (a distributed explode); repeats within a claim
    are counted once per claim before the final aggregate, so no distinct
    aggregate is needed.
    """
    words = claims.select(
        "claim_id",
        "claim_type",
        F.explode(F.split(F.lower(F.col("loss_description")), r"(?U)\s+")).alias("word"),
    ).filter(F.col("word") != "")
    per_claim = words.groupBy("claim_type", "word", "claim_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_claim.groupBy("claim_type", "word").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("claims")
    )


def reinsurance_split(claims: DataFrame, policies: DataFrame, treaties: DataFrame) -> DataFrame:
    """Ceded and retained shares of each claim under the treaty in force at the loss date.

    The treaty book is small and joined by broadcast once its size is checked; among
    applying treaties a product-specific one beats an all-products one, then
    the latest start, then the smallest id.  Quota share cedes a percentage;
    excess of loss cedes the part above the retention up to the limit.
    """
    gross = (F.coalesce(F.col("paid_amount"), F.lit(0)) + F.coalesce(F.col("reserve_amount"), F.lit(0))).cast(MONEY)
    c = _claims_with_policy(claims, policies, ["product_code"]).select(
        "claim_id", "loss_date", "product_code", gross.alias("gross")
    )
    t = treaties.select(
        "treaty_id",
        "treaty_type",
        F.col("product_code").alias("_tp"),
        "start_date",
        "end_date",
        "cession_percentage",
        "retention_limit",
        "treaty_limit",
    )
    cand = treaty_matches(c, t, "loss_date").select(
        "claim_id",
        F.col("_tp").isNull().cast("int").alias("_generic"),
        (-F.datediff("start_date", F.lit("1970-01-01").cast("date"))).alias("_latest"),
        "treaty_id",
        "treaty_type",
        "cession_percentage",
        "retention_limit",
        "treaty_limit",
    )
    best = first_by(cand, ["claim_id"], ["_generic", "_latest", "treaty_id"])
    j = c.join(best, "claim_id", "left")
    g = F.col("gross")
    ceded = (
        F.when(F.col("treaty_type") == "QUOTA_SHARE", F.round(g * F.col("cession_percentage") / 100, 2))
        .when(
            F.col("treaty_type") == "EXCESS_OF_LOSS",
            F.least(F.greatest(g - F.col("retention_limit"), F.lit(0)), F.col("treaty_limit")),
        )
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
    return j.select("claim_id", "treaty_id", g.alias("gross"), ceded.alias("ceded")).withColumn(
        "retained", (F.col("gross") - F.col("ceded")).cast(MONEY)
    )


def profitability_ratios(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Loss, expense, combined and investment ratios per product and effective year."""
    keys = ["product_code", "effective_year"]
    p = policies.withColumn("effective_year", F.year("effective_date"))
    prem = p.groupBy(*keys).agg(
        F.sum("premium_amount").alias("premium"),
        F.sum("expense_amount").alias("_exp"),
        F.sum("investment_income").alias("_inv"),
    )
    inc = F.coalesce(F.col("paid_amount"), F.lit(0)) + F.coalesce(F.col("reserve_amount"), F.lit(0))
    per_policy = claims.groupBy("policy_id").agg(F.sum(inc).alias("_inc"))
    losses = (
        per_policy.join(p.select("policy_id", *keys), "policy_id").groupBy(*keys).agg(F.sum("_inc").alias("_inc"))
    )
    j = _null_safe_join(prem, losses, keys, "left")
    pr = F.col("premium")
    incurred = F.coalesce(F.col("_inc"), F.lit(0))
    loss = ratio(incurred, pr)
    expense = ratio(F.col("_exp"), pr)
    return j.select(
        *keys,
        pr.cast(MONEY).alias("premium"),
        loss.alias("loss_ratio"),
        expense.alias("expense_ratio"),
        (loss + expense).alias("combined_ratio"),
        ratio(F.col("_inv"), pr).alias("investment_ratio"),
    )


def renewal_chains(policies: DataFrame) -> DataFrame:
    """Root policy and depth of every policy in its chain of renewals.

    Pointer jumping: each round replaces every unfinished policy's pointer by
    its target's pointer and adds the target's distance, so a chain of depth
    d finishes in about log2(d) rounds of joins.  A round that finishes no
    policy leaves only policies on or leading into a cycle; they get NULLs.
    Lineage is cut every round with ``checkpoint()`` in the session's
    checkpoint folder.
    """
    ensure_checkpoint_dir(policies.sparkSession)
    ids = policies.select("policy_id").distinct()
    parents = policies.select("policy_id", "previous_policy_id").join(
        ids.select(F.col("policy_id").alias("previous_policy_id"), F.lit(True).alias("_exists")),
        "previous_policy_id",
        "left",
    )
    parent = F.when(F.col("_exists"), F.col("previous_policy_id"))
    state = parents.select(
        "policy_id",
        F.coalesce(parent, F.col("policy_id")).alias("ptr"),
        F.when(parent.isNull(), 0).otherwise(1).alias("depth"),
        parent.isNull().alias("done"),
    ).checkpoint()
    open_rows = state.filter(~F.col("done")).count()
    while open_rows > 0:
        target = state.select(
            F.col("policy_id").alias("ptr"),
            F.col("ptr").alias("_ptr2"),
            F.col("depth").alias("_d2"),
            F.col("done").alias("_done2"),
        )
        stepped = state.join(target, "ptr", "left").select(
            "policy_id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr2")).alias("ptr"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("_d2")).alias("depth"),
            (F.col("done") | F.col("_done2")).alias("done"),
        ).checkpoint()
        now_open = stepped.filter(~F.col("done")).count()
        state = stepped
        if now_open == open_rows:
            break
        open_rows = now_open
    return state.select(
        "policy_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_policy_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
