"""Reference SQL (DuckDB dialect) for the click analytics jobs.

Each constant states, independently of the Spark code, what one job returns
when the landed tables are registered as views under their own names
(``click_messages``).  The test suite runs both and compares the rows.
Session time zone must be UTC.
"""

# Messages passing the ingest rules, with their typed fields.
VALID_CLICK_MESSAGES = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp" AS arrival, TRY(decode(value)) AS txt
    FROM click_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
    FROM msg
), typed AS (
    SELECT "partition", "offset", arrival,
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
        CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j->>'$.user_id' AS INTEGER) END AS user_id,
        CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN j->>'$.product' END AS product,
        CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j->>'$.action' END AS action,
        CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j->>'$.timestamp' END AS ts_text,
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN j->>'$.session_id' END AS session_id,
        CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN round(TRY_CAST(j->>'$.price' AS DECIMAL(38, 18)), 2) END AS price_cents,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j->>'$.quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN j->>'$.category' END AS category,
        CASE WHEN json_type(j, '$.location') = 'OBJECT' AND json_type(j, '$.location.country') = 'VARCHAR'
             THEN j->>'$.location.country' END AS country,
        CASE WHEN json_type(j, '$.location') = 'OBJECT' AND json_type(j, '$.location.city') = 'VARCHAR'
             THEN j->>'$.location.city' END AS city
    FROM parsed
), checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text
                                ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS event_ts
    FROM typed
), valid AS (
    SELECT event_id, user_id, product, action, event_ts, session_id,
           CAST(price_cents AS DECIMAL(10, 2)) AS price, quantity, category, country, city,
           arrival AS created_at, "partition", "offset"
    FROM checked
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND product IS NOT NULL AND action IS NOT NULL
      AND event_ts IS NOT NULL AND session_id IS NOT NULL AND price_cents IS NOT NULL
      AND abs(price_cents) < 100000000 AND quantity IS NOT NULL AND category IS NOT NULL
      AND length(event_id) <= 255 AND length(product) <= 255 AND length(session_id) <= 255
      AND length(action) <= 100 AND length(category) <= 100
      AND coalesce(length(country), 0) <= 100 AND coalesce(length(city), 0) <= 100
)
SELECT * FROM valid
"""

# The valid click events: the earliest valid copy per event id.
VALID_CLICK_EVENTS = f"""
SELECT event_id, user_id, product, action, event_ts, session_id, price, quantity, category, country, city,
       created_at
FROM ({VALID_CLICK_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, "partition", "offset") = 1
"""


def _with_events(body: str) -> str:
    return f"WITH events AS ({VALID_CLICK_EVENTS})\n{body}"


_SUMMARY = """
    count(*) AS event_count,
    CAST(sum(price * quantity) AS DECIMAL(38, 2)) AS total_revenue,
    CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions
"""

EVENTS_DAILY_SUMMARY = _with_events(f"""
SELECT CAST(event_ts AS DATE) AS event_date, action, product, category, country, {_SUMMARY}
FROM events GROUP BY ALL
""")

EVENTS_HOURLY_SUMMARY = _with_events(f"""
SELECT date_trunc('hour', event_ts) AS hour, action, category, country, {_SUMMARY}
FROM events GROUP BY ALL
""")

HOURLY_SUMMARY_SERVING = _with_events(f"""
SELECT date_trunc('hour', event_ts) AS hour, action, category, country, {_SUMMARY},
       CASE WHEN date_trunc('hour', event_ts) < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'batch'
            ELSE 'speed' END AS source
FROM events GROUP BY ALL
""")

CLICK_GOLD_DAILY = _with_events("""
SELECT CAST(event_ts AS DATE) AS event_date, country, count(*) AS event_count,
       CAST(coalesce(sum(price * quantity) FILTER (WHERE action = 'purchase'), 0) AS DECIMAL(38, 2)) AS revenue
FROM events GROUP BY ALL
""")

RECENT_EVENTS = _with_events("""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_ts DESC, event_id DESC) AS INTEGER) AS rank,
       event_id, user_id, product, action, event_ts, session_id, price, quantity, category, country, city,
       created_at
FROM events
ORDER BY created_at DESC, event_ts DESC, event_id DESC
LIMIT 100
""")

RECENT_ACTION_COUNTS = _with_events("""
SELECT action, count(*) AS events FROM (
    SELECT action FROM events ORDER BY created_at DESC, event_ts DESC, event_id DESC LIMIT 100
) GROUP BY action
""")

CLICK_SESSIONS = _with_events("""
, flagged AS (
    SELECT user_id, event_ts, event_id,
        CASE WHEN lag(event_ts) OVER w IS NULL
              OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT user_id, event_ts,
           sum(s) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_ts) AS session_start,
       max(event_ts) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session_no
""")

_DAYS = """
, days AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS d FROM events)
, isl AS (
    SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS g FROM days
)
"""

USER_ACTIVITY_ISLANDS = _with_events(_DAYS + """
SELECT user_id, min(d) AS island_start, max(d) AS island_end, CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY user_id, g
""")

USER_ACTIVE_STREAKS = _with_events(_DAYS + """
SELECT user_id, CAST(max(n) AS INTEGER) AS longest_streak
FROM (SELECT user_id, g, count(*) AS n FROM isl GROUP BY user_id, g)
GROUP BY user_id HAVING max(n) >= 3
""")

USER_DAY_GAPS = _with_events("""
, days AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS d FROM events)
SELECT user_id, d AS active_date,
       CAST(d - lag(d) OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS days_since_previous,
       CAST(lead(d) OVER (PARTITION BY user_id ORDER BY d) - d AS INTEGER) AS days_until_next
FROM days
""")

FIRST_PURCHASE_AFTER_CART = _with_events("""
, carts AS (SELECT event_id, user_id, event_ts FROM events WHERE action = 'add_to_cart')
, buys AS (SELECT event_id, user_id, event_ts FROM events WHERE action = 'purchase')
SELECT c.event_id AS cart_event_id, c.user_id, c.event_ts AS cart_ts,
       b.event_id AS purchase_event_id, b.event_ts AS purchase_ts,
       CAST(floor((epoch_us(b.event_ts) - epoch_us(c.event_ts)) / 1000000) AS BIGINT) AS seconds_to_purchase
FROM carts c JOIN buys b ON b.user_id = c.user_id AND b.event_ts >= c.event_ts
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY b.event_ts, b.event_id) = 1
""")

TOP_PRODUCTS_WITH_TIES = _with_events("""
, rev AS (
    SELECT category, product, CAST(sum(price * quantity) AS DECIMAL(38, 2)) AS revenue
    FROM events WHERE action = 'purchase' GROUP BY ALL
)
SELECT category, product, revenue, revenue_rank FROM (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
    FROM rev
) WHERE revenue_rank <= 3
""")

TOP_PRODUCTS_PER_COUNTRY = _with_events("""
, units AS (
    SELECT country, product, CAST(sum(quantity) AS BIGINT) AS units
    FROM events WHERE action = 'purchase' GROUP BY ALL
)
SELECT country, position, product, units FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY units DESC, product) AS INTEGER) AS position
    FROM units
) WHERE position <= 5
""")

PRODUCT_DAILY_RANK = _with_events("""
, rev AS (
    SELECT CAST(event_ts AS DATE) AS event_date, product, CAST(sum(price * quantity) AS DECIMAL(38, 2)) AS revenue
    FROM events WHERE action = 'purchase' GROUP BY ALL
)
SELECT event_date, product, revenue,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, product) AS INTEGER) AS row_number,
    CAST(rank() OVER (PARTITION BY event_date ORDER BY revenue DESC) AS INTEGER) AS rank,
    CAST(dense_rank() OVER (PARTITION BY event_date ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM rev
""")

USER_SKEW_PROFILE = """
SELECT decode(key) AS user_key, count(*) AS messages,
       count(*) / (SELECT count(*) FROM click_messages) AS share
FROM click_messages GROUP BY 1
"""

USER_REVENUE_TOTALS = _with_events("""
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       CAST(coalesce(sum(price * quantity) FILTER (WHERE action = 'purchase'), 0) AS DECIMAL(38, 2)) AS revenue
FROM events GROUP BY user_id
""")

USER_EVENT_ENRICHMENT = _with_events("""
SELECT event_id, user_id, event_ts,
       count(*) OVER (PARTITION BY user_id) AS user_events,
       min(event_ts) OVER (PARTITION BY user_id) AS first_seen,
       CAST(coalesce(sum(price * quantity) FILTER (WHERE action = 'purchase') OVER (PARTITION BY user_id), 0)
            AS DECIMAL(38, 2)) AS user_revenue
FROM events
""")

PRICE_ZSCORE_BY_PRODUCT = _with_events("""
SELECT event_id, product, price,
       CASE WHEN stddev_pop(CAST(price AS DOUBLE)) OVER p > 0
            THEN (CAST(price AS DOUBLE) - avg(CAST(price AS DOUBLE)) OVER p) / stddev_pop(CAST(price AS DOUBLE)) OVER p
       END AS z
FROM events WINDOW p AS (PARTITION BY product)
""")

USER_RUNNING_SPEND = _with_events("""
, buys AS (
    SELECT event_id, user_id, event_ts, CAST(price * quantity AS DECIMAL(21, 2)) AS amount
    FROM events WHERE action = 'purchase'
)
SELECT event_id, user_id, event_ts, amount,
       CAST(sum(amount) OVER w AS DECIMAL(38, 2)) AS running_total,
       count(amount) OVER w AS running_count,
       CAST(sum(amount) OVER w AS DOUBLE) / count(amount) OVER w AS running_avg,
       max(amount) OVER w AS running_max,
       avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM buys
WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING)
""")

CLICK_TOPIC_BATCH_READ = """
SELECT "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM click_messages GROUP BY "partition"
"""

CLICK_JSON_PATHS = r"""
WITH p AS (
    SELECT "partition", "offset",
           CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))::JSON END AS j
    FROM click_messages
)
SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.app_version') = 'VARCHAR' THEN j->>'$.app_version' END AS app_version,
    CASE WHEN json_type(j, '$.location') = 'OBJECT' AND json_type(j, '$.location.country') = 'VARCHAR'
         THEN j->>'$.location.country' END AS country,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.quantity' AS INTEGER) END
        AS quantity
FROM p
"""

CLICK_QUARANTINE_KEYS = f"""
WITH valid_messages AS ({VALID_CLICK_MESSAGES})
SELECT m."partition", m."offset", TRY(decode(m.value)) AS raw_value
FROM click_messages m
ANTI JOIN valid_messages v ON v."partition" = m."partition" AND v."offset" = m."offset"
"""

# Tables written by the click writers and streams, as their final contents.

CLICK_BRONZE_LOAD = """
SELECT "partition", "offset", "timestamp" AS arrival, TRY(decode(key)) AS key_text, TRY(decode(value)) AS value_text,
       CAST("timestamp" AS DATE) AS load_date
FROM click_messages
"""

CLICK_SILVER_EVENTS = _with_events("""
SELECT event_id, user_id, product, action, event_ts, CAST(event_ts AS DATE) AS event_date, session_id, price,
       quantity, category, country, city, created_at
FROM events
""")

EVENTS_COMPACTION = _with_events("""
SELECT event_id, user_id, product, action, event_ts, session_id, price, quantity, category, country, city FROM events
""")

CLICK_INCREMENTAL_LOAD = """
WITH marks AS (
    SELECT "partition", max("offset") AS m FROM click_messages
    WHERE "timestamp" < TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY "partition"
)
SELECT c."partition", c."offset", c."timestamp" AS arrival
FROM click_messages c LEFT JOIN marks USING ("partition")
WHERE marks.m IS NULL OR c."offset" > marks.m
"""

DAILY_SUMMARY_REPROCESS = f"""
WITH events AS (
    SELECT * FROM ({VALID_CLICK_EVENTS}) WHERE created_at < TIMESTAMPTZ '2026-02-21 00:00:00+00'
)
SELECT CAST(event_ts AS DATE) AS event_date, action, product, category, country, {_SUMMARY}
FROM events WHERE CAST(event_ts AS DATE) >= DATE '2026-02-17'
GROUP BY ALL
"""

STREAM_USER_REVENUE = _with_events("""
SELECT user_id, count(*) AS purchases, CAST(sum(price * quantity) AS DECIMAL(38, 2)) AS revenue
FROM events WHERE action = 'purchase' GROUP BY user_id
""")

STREAM_HOURLY_WINDOWS = _with_events("""
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       action, count(*) AS events, CAST(sum(price * quantity) AS DECIMAL(38, 2)) AS revenue
FROM events WHERE created_at <= date_trunc('hour', event_ts) + INTERVAL 3 HOUR
GROUP BY ALL
""")

CLICK_CONVERSION_FUNNEL = _with_events("""
, u AS (
    SELECT CAST(event_ts AS DATE) AS event_date, product, user_id,
           max(CASE WHEN action = 'view' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM events GROUP BY ALL
)
SELECT event_date, product, CAST(sum(v) AS BIGINT) AS viewers, CAST(sum(c) AS BIGINT) AS carters,
       CAST(sum(p) AS BIGINT) AS buyers,
       CASE WHEN sum(v) > 0 THEN CAST(sum(c) AS DOUBLE) / sum(v) END AS view_to_cart,
       CASE WHEN sum(c) > 0 THEN CAST(sum(p) AS DOUBLE) / sum(c) END AS cart_to_purchase
FROM u GROUP BY ALL
""")

CLICK_SESSION_ATTRIBUTION = _with_events("""
, flagged AS (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM flagged
), per_session AS (
    SELECT user_id, session_no,
           arg_min(product, (event_ts, event_id)) FILTER (WHERE action = 'view') AS first_product,
           arg_max(product, (event_ts, event_id)) FILTER (WHERE action = 'view') AS last_product,
           coalesce(sum(price * quantity) FILTER (WHERE action = 'purchase'), 0) AS rev
    FROM numbered GROUP BY ALL
), f AS (
    SELECT first_product AS product, count(*) AS n, sum(rev) AS ft FROM per_session
    WHERE first_product IS NOT NULL GROUP BY 1
), l AS (
    SELECT last_product AS product, sum(rev) AS lt FROM per_session WHERE last_product IS NOT NULL GROUP BY 1
)
SELECT coalesce(f.product, l.product) AS product, coalesce(f.n, 0) AS sessions_started,
       CAST(coalesce(f.ft, 0) AS DECIMAL(38, 2)) AS first_touch_revenue,
       CAST(coalesce(l.lt, 0) AS DECIMAL(38, 2)) AS last_touch_revenue
FROM f FULL JOIN l ON f.product = l.product
""")

TOPIC_ARRIVAL_LAG = f"""
WITH kept AS (
    SELECT * FROM ({VALID_CLICK_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, "partition", "offset") = 1
), lags AS (
    SELECT "partition", date_trunc('hour', created_at) AS arrival_hour,
           (epoch_us(created_at) - epoch_us(event_ts)) / 1000000.0 AS lag
    FROM kept
)
SELECT "partition", arrival_hour, count(*) AS events, quantile_cont(CAST(lag AS DOUBLE), 0.5) AS median_lag,
       quantile_cont(CAST(lag AS DOUBLE), 0.95) AS p95_lag, CAST(max(lag) AS DOUBLE) AS max_lag,
       count(*) FILTER (lag > 7200) AS late_events
FROM lags GROUP BY ALL
"""

USER_RETENTION_COHORTS = _with_events("""
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM events)
, cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks)
, sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
""")

PRODUCTS_BOUGHT_TOGETHER = _with_events("""
, bought AS (SELECT DISTINCT user_id, session_id, product FROM events WHERE action = 'purchase'),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, session_id FROM bought)),
single AS (SELECT product, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
          FROM bought a JOIN bought b USING (user_id, session_id) WHERE a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / total.n AS support, baskets / a.n AS confidence_a_b, baskets / b.n AS confidence_b_a,
       (baskets / a.n) / (b.n / total.n) AS lift
FROM pairs, total, single a, single b WHERE a.product = product_a AND b.product = product_b
""")

CLICK_EVENT_PAGES = _with_events("""
, numbered AS (SELECT row_number() OVER (ORDER BY created_at DESC, event_ts DESC, event_id DESC) AS position, event_id, created_at FROM events)
SELECT position, (position - 1) // 100 + 1 AS page, (SELECT count(*) FROM events) - position + 1 AS from_end, event_id, created_at FROM numbered
""")
