"""Click analytics: from the landed click topic to the reports built on it.

Every job here starts from :func:`valid_click_events`: messages that pass the
ingest rules (:mod:`riverbend.functions.click_rules`), one per ``event_id``,
the earliest copy by broker arrival, then partition, then offset.  The
streaming ingest applies the same rules micro-batch by micro-batch; the batch
derivation lets reports be rebuilt from the raw topic at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.click_rules import EVENT_COLUMNS, parse_click_messages
from riverbend.functions.once import spread
from riverbend.operators import asof, ranking, sequences, skew
from riverbend.operators.broadcast import broadcast_checked
from riverbend.operators.dedup import first_by
from riverbend.operators.positions import with_positions
from riverbend.operators.stats import exact_quantiles, null_safe_join
from riverbend.session import materialize

MONEY = "decimal(38,2)"


def amount() -> Column:
    """price x quantity, exact."""
    return F.col("price") * F.col("quantity")


def checked_messages(messages: DataFrame, keep: str = "all") -> DataFrame:
    """Messages with their typed fields and the list of failed rules (``keep``: all, valid, invalid)."""
    spread_out = spread(messages.select("partition", "offset", "timestamp", "value"), keys=("partition", "offset"))
    return parse_click_messages(spread_out, keep)


def valid_click_events(messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """The typed, deduplicated click events, with their id and the named ``columns``.

    Only these columns are carried through the deduplication.

    ``created_at`` is the broker arrival of the kept message, which makes the
    batch derivation reproducible; the streaming ingest stamps its batch time.
    """
    columns = list(dict.fromkeys(["event_id", *columns]))
    return kept_messages(messages, columns).select(*columns, F.col("timestamp").alias("created_at"))


def kept_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the valid events, with the partition, offset and arrival of the message that counts."""
    valid = checked_messages(messages, "valid").select(*columns, "timestamp", "partition", "offset")
    return first_by(valid, ["event_id"], ["timestamp", "partition", "offset"])


def topic_arrival_lag(messages: DataFrame) -> DataFrame:
    """Seconds from event to arrival per topic partition and UTC hour of arrival, and events over two hours late."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / 1_000_000
    hour = F.date_trunc("hour", "timestamp").alias("arrival_hour")
    lags = materialize(kept_messages(messages, ["event_id", "event_ts"]).select("partition", hour, lag.alias("lag")), "arrival-lags")
    by = ["partition", "arrival_hour"]
    totals = lags.groupBy(*by).agg(F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > 7200).alias("late_events"))
    found = null_safe_join(totals, exact_quantiles(lags, by, "lag", [0.5, 0.95]), by)
    return found.select(
        *by, F.col("n").alias("events"), F.col("q0").alias("median_lag"), F.col("q1").alias("p95_lag"), "max_lag", "late_events"
    )


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Share of the users of each first week (from Monday) who are active in each later week."""
    weeks = events.select("user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = weeks.join(first, "user_id").groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = active.filter("week_number = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages rejected by the ingest rules, with the reasons."""
    return checked_messages(messages, "invalid").select("partition", "offset", "raw_value", "reasons")


def _summary_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.sum(amount()).cast(MONEY).alias("total_revenue"),
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("session_id").alias("unique_sessions"),
    ]


def events_daily_summary(events: DataFrame) -> DataFrame:
    """Activity per UTC day, action, product, category and country.

    Revenue sums price x quantity over every action; ``avg_price`` is the
    plain mean of price; users and sessions are exact distinct counts.
    """
    return events.groupBy(
        F.to_date("event_ts").alias("event_date"), "action", "product", "category", "country"
    ).agg(*_summary_measures())


def events_hourly_summary(events: DataFrame) -> DataFrame:
    """The daily summary's measures per UTC hour, action, category and country.

    Computed from the events, never by adding other rows, since distinct
    counts do not add up.
    """
    return events.groupBy(
        F.date_trunc("hour", "event_ts").alias("hour"), "action", "category", "country"
    ).agg(*_summary_measures())


def hourly_summary_serving(batch: DataFrame, speed: DataFrame, cutoff: str) -> DataFrame:
    """Serve hours before ``cutoff`` from a stored batch summary, and later ones from the summary that a stream keeps.

    ``cutoff`` is an hour boundary, so every hour comes from exactly one side.
    """
    edge = F.to_timestamp(F.lit(cutoff))
    old = batch.where(F.col("hour") < edge).withColumn("source", F.lit("batch"))
    return old.unionByName(speed.where(F.col("hour") >= edge).withColumn("source", F.lit("speed")))


def gold_daily(events: DataFrame) -> DataFrame:
    """Event count and purchase revenue per UTC day and country."""
    purchase = F.when(F.col("action") == "purchase", amount())
    return events.groupBy(F.to_date("event_ts").alias("event_date"), "country").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum(purchase), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def recent_events(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently stored events, numbered by ``rank``."""
    order = [F.col("created_at").desc(), F.col("event_ts").desc(), F.col("event_id").desc()]
    top = ranking.top_k(events, order, n, "rank")
    return top.select("rank", *EVENT_COLUMNS, "created_at")


def recent_action_counts(events: DataFrame, n: int = 100) -> DataFrame:
    """How often each action occurs among the ``n`` most recent events."""
    return recent_events(events, n).groupBy("action").agg(F.count(F.lit(1)).alias("events"))


def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user split by more than ``gap_seconds`` of inactivity."""
    return sequences.sessionize(events, "user_id", "event_ts", "event_id", gap_seconds)


def user_islands(events: DataFrame) -> DataFrame:
    """Unbroken runs of active UTC days per user."""
    days = sequences.active_days(events, "user_id", "event_ts")
    return sequences.islands(days, "user_id").select("user_id", "island_start", "island_end", "days")


def user_active_streaks(events: DataFrame, n: int = 3) -> DataFrame:
    """Users active on at least ``n`` consecutive days, with their longest run."""
    return (
        user_islands(events)
        .groupBy("user_id")
        .agg(F.max("days").cast("int").alias("longest_streak"))
        .filter(F.col("longest_streak") >= n)
    )


def user_day_gaps(events: DataFrame) -> DataFrame:
    """Per active day of a user, days since the previous and until the next active day."""
    days = sequences.active_days(events, "user_id", "event_ts")
    return (
        sequences.day_gaps(days, "user_id")
        .withColumnRenamed("day", "active_date")
        .select(
            "user_id",
            "active_date",
            F.col("days_since_previous").cast("int"),
            F.col("days_until_next").cast("int"),
        )
    )


def first_purchase_after_cart(events: DataFrame) -> DataFrame:
    """For each add-to-cart event, the user's first purchase at or after it."""
    carts = events.filter(F.col("action") == "add_to_cart").select(
        F.col("event_id").alias("cart_event_id"), "user_id", F.col("event_ts").alias("cart_ts")
    )
    buys = events.filter(F.col("action") == "purchase").select("user_id", "event_ts", "event_id")
    joined = asof.asof_join(
        carts,
        buys,
        key="user_id",
        left_ts="cart_ts",
        right_ts="event_ts",
        right_cols=["event_id", "event_ts"],
        direction="forward",
        right_tie=["event_id"],
    )
    return joined.filter(F.col("match_event_id").isNotNull()).select(
        "cart_event_id",
        "user_id",
        "cart_ts",
        F.col("match_event_id").alias("purchase_event_id"),
        F.col("match_event_ts").alias("purchase_ts"),
        F.floor(
            (F.unix_micros("match_event_ts") - F.unix_micros("cart_ts")) / F.lit(1_000_000)
        ).cast("bigint").alias("seconds_to_purchase"),
    )


def _purchases(events: DataFrame) -> DataFrame:
    return events.filter(F.col("action") == "purchase")


def top_products_with_ties(events: DataFrame, n: int = 3) -> DataFrame:
    """Per category, products whose purchase revenue is among the ``n`` highest distinct values."""
    rev = _purchases(events).groupBy("category", "product").agg(F.sum(amount()).cast(MONEY).alias("revenue"))
    return ranking.top_n_with_ties(rev, ["category"], "revenue", n, "revenue_rank").select(
        "category", "product", "revenue", "revenue_rank"
    )


def top_products_per_country(events: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` best-selling products per country by units, ties by product name."""
    units = _purchases(events).groupBy("country", "product").agg(F.sum("quantity").cast("bigint").alias("units"))
    return ranking.top_n_per_group(
        units, ["country"], [F.col("units").desc(), F.col("product").asc()], n, "position"
    ).select("country", "position", "product", "units")


def product_daily_rank(events: DataFrame) -> DataFrame:
    """Products ranked within each day by purchase revenue: row number, rank, dense rank."""
    rev = _purchases(events).groupBy(F.to_date("event_ts").alias("event_date"), "product").agg(
        F.sum(amount()).cast(MONEY).alias("revenue")
    )
    return ranking.rank_rows(rev, ["event_date"], [F.col("revenue").desc()], [F.col("product").asc()]).select(
        "event_date", "product", "revenue", "row_number", "rank", "dense_rank"
    )


def user_skew_profile(messages: DataFrame) -> DataFrame:
    """Messages per user key (message key as text) and their share of the topic."""
    return skew.key_profile(messages, F.expr("make_valid_utf8(cast(key as string))"), "user_key").select(
        "user_key", F.col("rows").alias("messages"), "share"
    )


def user_revenue_totals(events: DataFrame) -> DataFrame:
    """Events, purchases and purchase revenue per user.

    All three measures are decomposable, so Spark's map-side partial
    aggregation reduces a hot user to one row per task before the shuffle.
    """
    is_buy = F.col("action") == "purchase"
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_buy).alias("purchases"),
        F.coalesce(F.sum(F.when(is_buy, amount())), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def user_event_enrichment(events: DataFrame, salts: int = 16) -> DataFrame:
    """Each event with its user's event count, first event time and purchase revenue.

    The per-user totals are joined back with hot users salted over ``salts``
    tasks, so one user with a large share of events does not land in a
    single join task.
    """
    is_buy = F.col("action") == "purchase"
    totals = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_events"),
        F.min("event_ts").alias("first_seen"),
        F.coalesce(F.sum(F.when(is_buy, amount())), F.lit(0)).cast(MONEY).alias("user_revenue"),
    )
    slim = events.select("event_id", "user_id", "event_ts")
    # The totals already count each user's events: hot users are read off them,
    # and at most 1 / min_share users can hold min_share of all events.
    min_share = 0.01
    everything = totals.agg(F.sum("user_events")).scalar()
    hot = totals.select("user_id", "user_events").filter(F.col("user_events") >= everything * min_share)
    joined = skew.join_salted(slim, totals, "user_id", ["event_id"], salts=salts, min_share=min_share, hot=hot)
    return joined.select("event_id", "user_id", "event_ts", "user_events", "first_seen", "user_revenue")


def price_zscore_by_product(events: DataFrame) -> DataFrame:
    """z-score of price within its product, population deviation; NULL when it is 0."""
    stats = events.groupBy("product").agg(
        F.avg(F.col("price").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("price").cast("double")).alias("_sd"),
    )
    z = F.when(F.col("_sd") > 0, (F.col("price").cast("double") - F.col("_mean")) / F.col("_sd"))
    return events.join(broadcast_checked(stats), "product").select("event_id", "product", "price", z.alias("z"))


def user_running_spend(events: DataFrame) -> DataFrame:
    """Running purchase spend per user in time order, plus a 3-purchase moving average."""
    buys = _purchases(events).select(
        "event_id", "user_id", "event_ts", amount().cast("decimal(21,2)").alias("amount")
    )
    return sequences.running_amounts(buys, "user_id", "event_ts", "event_id", "amount").select(
        "event_id",
        "user_id",
        "event_ts",
        "amount",
        "running_total",
        "running_count",
        "running_avg",
        F.col("running_max").cast("decimal(21,2)"),
        "moving_avg_3",
    )


def hourly_unique_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and HyperLogLog++ distinct users per UTC hour and action.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps nearly all
    groups within a 5% error bound, and the sketch merges across partitions
    and micro-batches with fixed memory.
    """
    return events.groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def topic_partition_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and arrival range, NULL values and keys."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )


def json_paths(messages: DataFrame) -> DataFrame:
    """Typed fields pulled by JSON path with no fixed schema.

    ``app_version`` only when it is a JSON string, ``country`` only when
    ``location`` is an object and country a string, ``quantity`` only when it
    is a JSON integer in 32-bit range.
    """
    v = "try_parse_json(make_valid_utf8(cast(value as string)))"
    d = messages.select("partition", "offset", F.expr(v).alias("_v"))

    def typed(path: str, kind: str, cast: str) -> Column:
        return F.when(
            F.expr(f"schema_of_variant(variant_get(_v, '{path}'))") == kind,
            F.expr(f"try_variant_get(_v, '{path}', '{cast}')"),
        )

    return d.select(
        "partition",
        "offset",
        typed("$.app_version", "STRING", "string").alias("app_version"),
        typed("$.location.country", "STRING", "string").alias("country"),
        typed("$.quantity", "BIGINT", "int").alias("quantity"),
    )


def silver_events(bronze: DataFrame) -> DataFrame:
    """Silver click events from the bronze copy.

    Bronze rows are parsed with the ingest rules; invalid rows are dropped
    *before* deduplication so an invalid copy never wins; the earliest valid
    copy by arrival, partition and offset is kept.  Adds ``event_date`` and
    takes ``created_at`` from the kept message's arrival.
    """
    as_messages = bronze.select(
        "partition",
        "offset",
        F.col("arrival").alias("timestamp"),
        "value",
    )
    events = valid_click_events(as_messages)
    return events.select(
        "event_id",
        "user_id",
        "product",
        "action",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        "session_id",
        "price",
        "quantity",
        "category",
        "country",
        "city",
        "created_at",
    )


def keyed_json_messages(events: DataFrame) -> DataFrame:
    """Events as keyed JSON messages ready to publish.

    ``key`` is the user id as decimal text (only a NULL user id gives a NULL
    key; 0 is a real key).  ``value`` is one JSON object with the wire fields,
    the timestamp as ISO-8601 UTC text with six fractional digits, nulls
    written explicitly, and ``location`` NULL when country and city both are.
    """
    location = F.when(
        F.col("country").isNotNull() | F.col("city").isNotNull(),
        F.struct("country", "city"),
    )
    body = F.struct(
        "event_id",
        "user_id",
        "product",
        "action",
        F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        "session_id",
        "price",
        "quantity",
        "category",
        location.alias("location"),
    )
    return events.select(
        "event_id",
        F.col("user_id").cast("string").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def published_events(messages: DataFrame) -> DataFrame:
    """Published messages with the id of their event."""
    return messages.select(F.get_json_object(F.col("value").cast("string"), "$.event_id").alias("event_id"), "key", "value")


def reprocess_window(events_with_arrival: DataFrame, as_of: str, days: int = 3) -> DataFrame:
    """Daily summary rows for event dates from ``as_of - days`` on.

    Uses valid events whose broker arrival is before the day after ``as_of``
    (UTC midnight), so a rerun with the same input gives the same rows.
    """
    start = F.date_sub(F.to_date(F.lit(as_of)), days)
    end = F.to_timestamp(F.date_add(F.to_date(F.lit(as_of)), 1))
    scoped = events_with_arrival.filter(F.col("created_at") < end)
    return events_daily_summary(scoped).filter(F.col("event_date") >= start)


def window_stats(events: DataFrame) -> DataFrame:
    """Event counts and revenue per hourly event-time window and action."""
    w = F.window("event_ts", "1 hour")
    return events.groupBy(w.alias("w"), "action").agg(
        F.count(F.lit(1)).alias("events"), F.sum(amount()).cast(MONEY).alias("revenue")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "events", "revenue")



def conversion_funnel(events: DataFrame) -> DataFrame:
    """Daily view -> add-to-cart -> purchase funnel per product.

    Counts distinct users reaching each step on the UTC day (a user counts
    at a step when they have at least one event of that action for the
    product that day) and the step-to-step conversion rates.  Users are
    first reduced to one row per (day, product, user), so the distinct
    counts need no per-group buffers.
    """
    per_user = events.groupBy(F.to_date("event_ts").alias("event_date"), "product", "user_id").agg(
        F.max((F.col("action") == "view").cast("int")).alias("_v"),
        F.max((F.col("action") == "add_to_cart").cast("int")).alias("_c"),
        F.max((F.col("action") == "purchase").cast("int")).alias("_p"),
    )
    g = per_user.groupBy("event_date", "product").agg(
        F.sum("_v").cast("bigint").alias("viewers"),
        F.sum("_c").cast("bigint").alias("carters"),
        F.sum("_p").cast("bigint").alias("buyers"),
    )
    return g.select(
        "*",
        F.when(F.col("viewers") > 0, F.col("carters") / F.col("viewers")).alias("view_to_cart"),
        F.when(F.col("carters") > 0, F.col("buyers") / F.col("carters")).alias("cart_to_purchase"),
    )


def session_attribution(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Purchase revenue credited to the first and the last product viewed in each session.

    Sessions are computed per user (a gap strictly above ``gap_seconds``
    starts a new one).  Per session: the first and last viewed product (by
    time, then event id) and the session's purchase revenue.  Per product:
    sessions whose first view it was, and the revenue of sessions it opened
    (first touch) and closed (last touch).  Sessions without a view credit
    no product.
    """
    rows = sequences.session_starts(
        events.select("user_id", "event_ts", "event_id", "action", "product", "price", "quantity"),
        "user_id",
        "event_ts",
        "event_id",
        gap_seconds,
    )
    is_view = F.col("action") == "view"
    viewed = F.struct("event_ts", "event_id", "product")
    per_session = rows.groupBy("user_id", "session_start").agg(
        F.min(F.when(is_view, viewed)).alias("_first"),
        F.max(F.when(is_view, viewed)).alias("_last"),
        F.coalesce(F.sum(F.when(F.col("action") == "purchase", amount())), F.lit(0)).alias("_rev"),
    )
    first = per_session.filter(F.col("_first").isNotNull()).groupBy(F.col("_first.product").alias("product")).agg(
        F.count(F.lit(1)).alias("sessions_started"), F.sum("_rev").alias("_ft")
    )
    last = per_session.filter(F.col("_last").isNotNull()).groupBy(F.col("_last.product").alias("product")).agg(
        F.sum("_rev").alias("_lt")
    )
    j = first.join(last, "product", "full")
    return j.select(
        "product",
        F.coalesce(F.col("sessions_started"), F.lit(0)).alias("sessions_started"),
        F.coalesce(F.col("_ft"), F.lit(0)).cast(MONEY).alias("first_touch_revenue"),
        F.coalesce(F.col("_lt"), F.lit(0)).cast(MONEY).alias("last_touch_revenue"),
    )


def products_bought_together(events: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products that one user bought in one session.

    Sessions with the same products are counted once, with their number, before
    pairs are formed.  The pairs of a large basket are spread by their first product.
    """
    bought = events.where("action = 'purchase'").select("user_id", "session_id", "product").distinct()
    baskets = bought.groupBy("user_id", "session_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
    baskets = materialize(baskets.groupBy("products").agg(F.count("*").alias("baskets")), "baskets")
    firsts = baskets.select("baskets", "products", F.posexplode("products").alias("at", "product_a"))
    total = baskets.agg(F.sum("baskets")).scalar()
    single = firsts.groupBy(F.col("product_a").alias("product")).agg(F.sum("baskets").alias("n"))
    later = firsts.where(F.col("at") + 1 < F.size("products")).select("baskets", "product_a", F.expr("slice(products, at + 2, size(products))").alias("later"))
    spread_out = later.repartition(F.xxhash64("product_a", "later"))
    pairs = spread_out.select("baskets", "product_a", F.explode("later").alias("product_b")).groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets"))
    a, b = (single.select(F.col("product").alias(f"product_{c}"), F.col("n").alias(f"n_{c}")) for c in "ab")
    confidence = F.col("baskets") / F.col("n_a")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        *("product_a", "product_b", "baskets", (F.col("baskets") / total).alias("support"), confidence.alias("confidence_a_b")),
        *((F.col("baskets") / F.col("n_b")).alias("confidence_b_a"), (confidence / (F.col("n_b") / total)).alias("lift")),
    )


def write_event_pages(events: DataFrame, path: str, size: int = 100) -> DataFrame:
    """Write all events as pages of ``size``, the latest first, and return them.

    Files hold consecutive positions, so a page is opened by its positions alone.
    """
    order = [F.desc("created_at"), F.desc("event_ts"), F.desc("event_id")]
    numbered = with_positions(events.select("event_id", "event_ts", "created_at"), order)
    total = numbered.agg(F.count("*")).scalar()
    position = F.col("position") + 1
    pages = numbered.select(
        position.alias("position"), (F.floor(F.col("position") / size) + 1).alias("page"), (total - F.col("position")).alias("from_end"), "event_id", "created_at"
    )
    pages.repartitionByRange("position").sortWithinPartitions("position").write.mode("overwrite").parquet(path)
    return events.sparkSession.read.parquet(path)


def open_page(pages: DataFrame, page: int, size: int = 100) -> DataFrame:
    """The events of one page; -1 is the last one.  Only files with its positions are read."""
    if page < 0:
        last = pages.where("from_end = 1").select("page").first()
        page = last[0] + 1 + page if last else 0
    return pages.where(F.col("position").between((page - 1) * size + 1, page * size)).orderBy("position")
