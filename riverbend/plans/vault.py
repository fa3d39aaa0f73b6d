"""Data Vault loading: hubs, links, satellites, point-in-time and bridge tables.

Hash keys are lower-case hex MD5 of the upper-cased, trimmed business key,
with a NULL key hashed as the text ``NULL``.  Loads are insert-only: a load
adds only keys (or attribute hashes) the target does not hold yet, so
loading the same staged rows again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators.dedup import first_by
from riverbend.operators.skew import join_known

# Record source stamped on rows loaded from the policy administration system.
POLICY_ADMIN = "POLICY_ADMIN"
# Holder attributes carried by the holder satellite, in hash order.
HOLDER_ATTRS = ("full_name", "email", "phone", "address", "segment")


def hash_key(col: Column) -> Column:
    """Hub hash key of a business key."""
    return F.md5(F.upper(F.trim(F.coalesce(col.cast("string"), F.lit("NULL")))))


def hash_diff(cols: Sequence[str]) -> Column:
    """Attribute hash: values as-is, backslash and ';' escaped, NULL as \\N, joined by ';'."""
    parts = [
        F.coalesce(
            F.regexp_replace(F.regexp_replace(F.col(c), r"\\", r"\\\\"), ";", r"\\;"),
            F.lit("\\N"),
        )
        for c in cols
    ]
    return F.md5(F.concat_ws(";", *parts))


def load_hub(hub: DataFrame | None, staged: DataFrame, key: str) -> DataFrame:
    """Insert unseen business keys: one row per hash key, earliest load date, then source.

    ``staged`` has ``key``, ``load_date`` and ``record_source``; the result
    is the hub after the load (existing rows unchanged).
    """
    s = staged.withColumn("hub_hk", hash_key(F.col(key)))
    first = first_by(s.select("hub_hk", "load_date", "record_source", key), ["hub_hk"], ["load_date", "record_source", key])
    fresh = first if hub is None else first.join(hub.select("hub_hk"), "hub_hk", "left_anti")
    fresh = fresh.select("hub_hk", key, "load_date", "record_source")
    return fresh if hub is None else hub.unionByName(fresh)


def holder_hub(holders: DataFrame, extracts: DataFrame, hub: DataFrame | None = None) -> DataFrame:
    """Policyholder hub from the holder master and the daily extracts."""
    staged = holders.select(
        "policyholder_id", F.to_date("created_at").alias("load_date"), F.lit(POLICY_ADMIN).alias("record_source")
    ).unionByName(extracts.select("policyholder_id", F.col("extract_date").alias("load_date"), "record_source"))
    return load_hub(hub, staged, "policyholder_id")


def policy_hub(policies: DataFrame, hub: DataFrame | None = None) -> DataFrame:
    """Policy hub from the policy table."""
    staged = policies.select(
        "policy_id", F.to_date("created_at").alias("load_date"), F.lit(POLICY_ADMIN).alias("record_source")
    )
    return load_hub(hub, staged, "policy_id")


def policy_holder_link(policies: DataFrame, link: DataFrame | None = None) -> DataFrame:
    """Link between the policy and holder hubs, keyed by a hash of both hub keys."""
    pairs = policies.filter(F.col("policyholder_id").isNotNull()).select(
        hash_key(F.col("policy_id")).alias("policy_hk"),
        hash_key(F.col("policyholder_id")).alias("holder_hk"),
        F.to_date("created_at").alias("_d"),
    )
    pairs = pairs.withColumn("link_hk", F.md5(F.concat_ws(";", "policy_hk", "holder_hk")))
    rows = pairs.groupBy("link_hk", "policy_hk", "holder_hk").agg(F.min("_d").alias("load_date")).withColumn(
        "record_source", F.lit(POLICY_ADMIN)
    )
    return rows if link is None else link.unionByName(rows.join(link.select("link_hk"), "link_hk", "left_anti"))


def holder_satellite(extracts: DataFrame, sat: DataFrame | None = None) -> DataFrame:
    """Insert-only holder satellite: a row when a key is new or its attribute hash changed.

    Staged rows are ordered per holder by (extract_date, extracted_at,
    record_source); a row is inserted when its hash differs from the
    previous row's, which equals the latest inserted hash.  With an existing
    satellite, rows it already holds are skipped and its rows for the staged
    keys take part in the comparison, so a reload inserts nothing.
    """
    staged = extracts.select(
        hash_key(F.col("policyholder_id")).alias("hub_hk"),
        F.col("extracted_at").alias("load_ts"),
        F.col("extract_date").alias("load_date"),
        "record_source",
        hash_diff(HOLDER_ATTRS).alias("hash_diff"),
        *HOLDER_ATTRS,
    )
    staged = staged.withColumn("_existing", F.lit(False))
    if sat is not None:
        loaded = sat.select(*staged.columns[:-1]).withColumn("_existing", F.lit(True))
        staged = staged.join(loaded.select("hub_hk", "load_ts", "hash_diff"), ["hub_hk", "load_ts", "hash_diff"], "left_anti")
        history = loaded.join(staged.select("hub_hk").distinct(), "hub_hk", "left_semi")
        staged = staged.unionByName(history)
    w = Window.partitionBy("hub_hk").orderBy("load_date", "load_ts", F.col("_existing").desc(), "record_source", "hash_diff")
    prev = F.lag("hash_diff").over(w)
    new_rows = staged.withColumn("_prev", prev).filter(
        ~F.col("_existing") & (F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
    ).select("hub_hk", "load_ts", "load_date", "record_source", "hash_diff", *HOLDER_ATTRS)
    return new_rows if sat is None else sat.unionByName(new_rows)


def point_in_time(sat: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Per hub key and snapshot date, the load time of the satellite row valid then.

    One aggregate pass computes every snapshot date's value per key (the
    date list is a parameter, not data), then the columns are unpivoted.
    """
    cols = [
        F.max(F.when(F.col("load_date") <= F.to_date(F.lit(d)), F.col("load_ts"))).alias(f"_p{i}")
        for i, d in enumerate(dates)
    ]
    wide = sat.groupBy("hub_hk").agg(*cols)
    pairs = ", ".join(f"DATE'{d}', _p{i}" for i, d in enumerate(dates))
    return wide.select("hub_hk", F.expr(f"stack({len(dates)}, {pairs}) AS (snapshot_date, sat_load_ts)"))


def sundays(first: str, last: str) -> list[str]:
    """ISO dates of every seventh day from ``first`` to ``last`` inclusive."""
    import datetime as dt

    d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d.isoformat())
        d += dt.timedelta(days=7)
    return out


def policy_claim_bridge(policies: DataFrame, claims: DataFrame, snapshot_date: str) -> DataFrame:
    """Claim, policy and holder keys for claims created on or before the snapshot date."""
    day = F.to_date(F.lit(snapshot_date))
    c = claims.filter(F.to_date("created_at") <= day).select("claim_id", "policy_id")
    p = policies.select("policy_id", "policyholder_id")
    j = c.join(p, "policy_id")
    return j.select(
        day.alias("snapshot_date"),
        "claim_id",
        hash_key(F.col("policy_id")).alias("policy_hk"),
        F.when(F.col("policyholder_id").isNotNull(), hash_key(F.col("policyholder_id"))).alias("holder_hk"),
    )


def same_as_holders(holders: DataFrame) -> DataFrame:
    """Surviving key per holder: earliest registration among holders sharing a national id."""
    known = holders.filter(F.col("national_id").isNotNull())
    survivor = first_by(
        known.select("national_id", "created_at", "policyholder_id"), ["national_id"], ["created_at", "policyholder_id"]
    ).select("national_id", F.col("policyholder_id").alias("surviving_id"))
    j = join_known(holders.select("policyholder_id", "national_id"), survivor, "national_id", ["policyholder_id"])
    sid = F.coalesce(F.col("surviving_id"), F.col("policyholder_id"))
    return j.select("policyholder_id", sid.alias("surviving_id"), (sid != F.col("policyholder_id")).alias("is_duplicate"))


def holder_mart(hub: DataFrame, sat: DataFrame, holders: DataFrame, policies: DataFrame) -> DataFrame:
    """Flat current holder view: latest satellite attributes (else the master's) and policy counts."""
    latest = first_by(sat.select("hub_hk", "load_ts", *HOLDER_ATTRS), ["hub_hk"], ["load_ts"], descending=True)
    master = first_by(
        holders.select(hash_key(F.col("policyholder_id")).alias("hub_hk"), "policyholder_id", *HOLDER_ATTRS),
        ["hub_hk"],
        ["policyholder_id"],
    ).select("hub_hk", *[F.col(c).alias("_m_" + c) for c in HOLDER_ATTRS])
    counts = (
        policies.filter(F.col("policyholder_id").isNotNull())
        .groupBy(hash_key(F.col("policyholder_id")).alias("hub_hk"))
        .agg(
            F.count(F.lit(1)).alias("policy_count"),
            F.count_if(F.col("policy_status") == "ACTIVE").alias("active_policies"),
        )
    )
    j = (
        hub.select("hub_hk", "policyholder_id")
        .join(latest.withColumn("_sat", F.lit(True)), "hub_hk", "left")
        .join(master.withColumn("_mst", F.lit(True)), "hub_hk", "left")
        .join(counts, "hub_hk", "left")
    )

    def attr(c: str) -> Column:
        return F.when(F.col("_sat"), F.col(c)).when(F.col("_mst"), F.col("_m_" + c))

    email = attr("email")
    domain = F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))
    return j.select(
        "hub_hk",
        "policyholder_id",
        attr("full_name").alias("full_name"),
        email.alias("email"),
        attr("address").alias("address"),
        attr("segment").alias("segment"),
        F.coalesce(F.col("policy_count"), F.lit(0)).alias("policy_count"),
        F.coalesce(F.col("active_policies"), F.lit(0)).alias("active_policies"),
        domain.alias("email_domain"),
    )


def mask_pii(holders: DataFrame, salt: str = "") -> DataFrame:
    """Pseudonymised holder contact data; the raw values are not returned.

    The national id is SHA-256 hashed after a salt; an email keeps its first
    character and domain; a phone keeps the last four of exactly ten digits.
    """
    email = F.trim(F.col("email"))
    email_masked = F.when(
        email.rlike("^[^@]+@[^@]+$"),
        F.concat(F.substring(email, 1, 1), F.lit("***@"), F.substring_index(email, "@", -1)),
    ).when(email.isNotNull(), F.lit("***"))
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    phone_masked = F.when(F.length(digits) == 10, F.concat(F.lit("******"), F.substring(digits, 7, 4))).when(
        F.col("phone").isNotNull(), F.lit("**********")
    )
    return holders.select(
        "policyholder_id",
        F.sha2(F.concat(F.lit(salt), F.col("national_id")), 256).alias("national_id_hash"),
        email_masked.alias("email_masked"),
        phone_masked.alias("phone_masked"),
    )
