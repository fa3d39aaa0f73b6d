"""Pricing and scoring: rated premium, fraud scoring and renewal propensity.

Models are Spark ML pipelines (distributed training and scoring; features
are built with DataFrame expressions).  Rows are split into training and
held-out sets by a hash of their id, so a rerun on the same data makes the
same split and the same model.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.operators.broadcast import broadcast_checked
from riverbend.plans import insurance as ins
from riverbend.session import materialize

MONEY18 = "decimal(18,2)"


# ---------------------------------------------------------------- rating


def rated_premium(
    quotes: DataFrame,
    band_surcharge: DataFrame,
    channel_discount: DataFrame,
    region_tax: DataFrame,
    policy_fee: DataFrame,
    renewal_discount_pct: Decimal | float,
) -> DataFrame:
    """Rated premium = base + surcharges - discounts + taxes and fees.

    ``quotes`` has ``policy_id``, ``base_premium``, ``risk_band``,
    ``channel``, ``region``, ``product_code`` and ``is_renewal``.  The rate
    tables are small lookups keyed by band, channel, region and product
    (percentages, and a flat fee per product); a missing rate counts as 0.
    Surcharges and discounts apply to the base; tax applies to the premium
    after them; every component is rounded half-up to cents.
    """
    q = (
        quotes.join(broadcast_checked(band_surcharge), "risk_band", "left")
        .join(broadcast_checked(channel_discount), "channel", "left")
        .join(broadcast_checked(region_tax), "region", "left")
        .join(broadcast_checked(policy_fee), "product_code", "left")
    )
    base = F.col("base_premium")
    surcharges = F.round(base * F.coalesce(F.col("surcharge_pct"), F.lit(0)) / 100, 2)
    disc_pct = F.coalesce(F.col("discount_pct"), F.lit(0)) + F.when(F.col("is_renewal"), F.lit(Decimal(str(renewal_discount_pct)))).otherwise(0)
    discounts = F.round(base * disc_pct / 100, 2)
    net = base + surcharges - discounts
    taxes = F.round(net * F.coalesce(F.col("tax_pct"), F.lit(0)) / 100, 2) + F.coalesce(F.col("fee"), F.lit(0))
    return q.select(
        "policy_id",
        base.cast(MONEY18).alias("base_premium"),
        surcharges.cast(MONEY18).alias("surcharges"),
        discounts.cast(MONEY18).alias("discounts"),
        taxes.cast(MONEY18).alias("taxes_and_fees"),
        (net + taxes).cast(MONEY18).alias("rated_premium"),
    )


def quotes_from_policies(policies: DataFrame) -> DataFrame:
    """Quotes for re-rating the book: the policy premium is the base premium."""
    return policies.filter(F.col("premium_amount").isNotNull()).select(
        "policy_id",
        F.col("premium_amount").alias("base_premium"),
        "risk_band",
        "channel",
        "region",
        "product_code",
        F.col("previous_policy_id").isNotNull().alias("is_renewal"),
    )


# ---------------------------------------------------------------- models


def _holdout(id_col: str, pct: int = 20) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < pct


def _prepare(rows: DataFrame, id_col: str, label: str, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Fill feature NULLs (0 / UNKNOWN), add ``_label`` and the id-hash ``is_holdout`` split."""
    d = rows
    for c in numeric:
        d = d.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in categorical:
        d = d.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("UNKNOWN")))
    return d.withColumn("_label", F.col(label).cast("double")).withColumn("is_holdout", _holdout(id_col))


def _fit(prepared: DataFrame, numeric: list[str], categorical: list[str]):
    """Class-weighted logistic regression on the labelled training split.

    Returns the fitted pipeline and the held-out area under the ROC curve
    (NaN when the held-out rows do not hold both classes).
    """
    train = prepared.filter(~F.col("is_holdout") & F.col("_label").isNotNull())
    p = train.agg(F.avg("_label")).first()[0] or 0.5
    p = min(max(p, 1e-6), 1 - 1e-6)
    weighted = train.withColumn("_w", F.when(F.col("_label") == 1, 0.5 / p).otherwise(0.5 / (1 - p)))
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", handleInvalid="keep"))
        encoded.append(f"_{c}_vec")
    stages += [
        VectorAssembler(inputCols=numeric, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_s", *encoded], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", weightCol="_w", maxIter=50, regParam=0.01,
            probabilityCol="_prob",
        ),
    ]
    model = Pipeline(stages=stages).fit(weighted)
    held = model.transform(prepared.filter(F.col("is_holdout") & F.col("_label").isNotNull()))
    auc = float("nan")
    if held.select("_label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="_label", metricName="areaUnderROC"
        ).evaluate(held)
    return model, auc


def _score(model, prepared: DataFrame, name: str) -> DataFrame:
    return model.transform(prepared).withColumn(name, vector_to_array("_prob")[1])


def fraud_features(claims: DataFrame, policies: DataFrame, holders: DataFrame) -> DataFrame:
    """Per claim: fraud signals, rule flags, amount and reporting delay, claim type, label."""
    signals = ins.fraud_signals(claims, policies, holders)
    flags = ins.claim_rule_flags(claims, policies)
    base = claims.select(
        "claim_id",
        "claim_type",
        "fraud_flag",
        F.log1p(F.greatest(F.col("claimed_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.datediff("report_date", "loss_date").alias("report_delay_days"),
    )
    return base.join(flags, "claim_id", "left").join(signals, "claim_id", "left")


FRAUD_NUMERIC = [
    "log_amount",
    "report_delay_days",
    "early",
    "round_amount",
    "frequent",
    "days_since_inception",
    "claim_seq",
    "amount_to_type_avg",
    "claims_at_address",
]


def claim_fraud_scores(claims: DataFrame, policies: DataFrame, holders: DataFrame) -> DataFrame:
    """Train on claims labelled by ``fraud_flag`` (80% by id hash) and score every claim.

    Returns ``claim_id``, ``fraud_flag``, ``is_holdout``, ``fraud_score``
    (probability of fraud) and ``holdout_auc`` (same value on every row).
    """
    feats = _prepare(fraud_features(claims, policies, holders), "claim_id", "fraud_flag", FRAUD_NUMERIC, ["claim_type"])
    # Training, evaluation and scoring each read the features; their joins run once.
    feats = materialize(feats, "fraud-features")
    model, auc = _fit(feats, FRAUD_NUMERIC, ["claim_type"])
    return _score(model, feats, "fraud_score").select("claim_id", "fraud_flag", "is_holdout", "fraud_score", F.lit(auc).alias("holdout_auc"))


RENEWAL_NUMERIC = [
    "premium_amount",
    "claims_3y",
    "claimed_3y",
    "tenure_years",
    "product_count",
    "loss_ratio",
]


def renewal_training_rows(policies: DataFrame, claims: DataFrame, holders: DataFrame, as_of: str) -> DataFrame:
    """Policies that expired before ``as_of``, with features as of their expiry and a renewed label."""
    renewed = policies.filter(F.col("previous_policy_id").isNotNull()).select(
        F.col("previous_policy_id").alias("policy_id")
    ).distinct().withColumn("renewed", F.lit(1))
    past = policies.filter(F.col("expiry_date") < F.to_date(F.lit(as_of)))
    window_start = F.add_months(F.col("expiry_date"), -36)
    c = claims.select("policy_id", "loss_date", "claimed_amount")
    recent = (
        past.select("policy_id", "expiry_date")
        .join(c, "policy_id")
        .filter((F.col("loss_date") >= window_start) & (F.col("loss_date") <= F.col("expiry_date")))
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("claims_3y"), F.sum("claimed_amount").alias("claimed_3y"))
    )
    # Products that the holder had bought before this policy expired; later ones would give the renewal away.
    bought = (
        policies.filter(F.col("policyholder_id").isNotNull())
        .groupBy("policyholder_id", "product_code")
        .agg(F.min("effective_date").alias("first_bought"))
    )
    products = (
        past.select("policy_id", "policyholder_id", "expiry_date")
        .join(bought, "policyholder_id")
        .filter(F.col("first_bought") < F.col("expiry_date"))
        .groupBy("policy_id")
        .agg(F.countDistinct("product_code").alias("product_count"))
    )
    since = holders.select("policyholder_id", "customer_since")
    rows = (
        past.join(recent, "policy_id", "left")
        .join(products, "policy_id", "left")
        .join(since, "policyholder_id", "left")
        .join(renewed, "policy_id", "left")
    )
    return rows.select(
        "policy_id",
        "product_code",
        "premium_amount",
        F.coalesce(F.col("claims_3y"), F.lit(0)).alias("claims_3y"),
        "claimed_3y",
        ins.whole_years(F.col("customer_since"), F.col("expiry_date")).alias("tenure_years"),
        "product_count",
        ins.ratio(F.col("claimed_3y"), F.col("premium_amount")).alias("loss_ratio"),
        F.coalesce(F.col("renewed"), F.lit(0)).alias("renewed"),
    )


def renewal_scores(policies: DataFrame, claims: DataFrame, holders: DataFrame, as_of: str) -> DataFrame:
    """Train on past expiries (renewed or not) and score the policies due for renewal.

    Returns the renewal feature rows of policies due within 90 days of
    ``as_of`` with ``renewal_score`` (probability of renewal) and the
    held-out AUC of the training history.
    """
    history = _prepare(
        renewal_training_rows(policies, claims, holders, as_of), "policy_id", "renewed", RENEWAL_NUMERIC, ["product_code"]
    )
    history = materialize(history, "renewal-history")
    model, auc = _fit(history, RENEWAL_NUMERIC, ["product_code"])
    due = ins.renewal_features(policies, claims, holders, as_of).join(
        policies.select("policy_id", "product_code"), "policy_id"
    ).withColumn("renewed", F.lit(None).cast("int"))
    due = _prepare(due, "policy_id", "renewed", RENEWAL_NUMERIC, ["product_code"])
    return _score(model, due, "renewal_score").select(
        "policy_id", "product_code", "premium_amount", "claims_3y", "tenure_years", "renewal_score",
        F.lit(auc).alias("holdout_auc"),
    )
