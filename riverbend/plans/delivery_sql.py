"""Reference SQL (DuckDB dialect) for the delivery jobs, over the landed tables as views."""

DELIVERY_TIMES = """
SELECT order_id, placed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 60000000.0 AS delivery_minutes
FROM (
    SELECT order_id,
           min(event_time) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed_at,
           max(event_time) FILTER (WHERE event_type = 'DELIVERED') AS delivered_at
    FROM order_events GROUP BY order_id
) WHERE placed_at IS NOT NULL
"""

DELIVERY_DELAY_FLAGS = f"""
WITH t AS ({DELIVERY_TIMES})
SELECT t.order_id, t.delivery_minutes,
       (epoch_us(o.expected_delivery_time) - epoch_us(o.order_time)) / 60000000.0 AS expected_minutes,
       CASE WHEN t.delivery_minutes > (epoch_us(o.expected_delivery_time) - epoch_us(o.order_time)) / 60000000.0 THEN 1
            WHEN t.delivery_minutes <= (epoch_us(o.expected_delivery_time) - epoch_us(o.order_time)) / 60000000.0 THEN 0
       END AS is_late
FROM t JOIN delivery_orders o USING (order_id)
"""

ORDERS_PER_MINUTE = """
WITH first AS (
    SELECT order_id, zone, event_time FROM order_events WHERE event_type = 'ORDER_PLACED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
)
SELECT zone, date_trunc('minute', event_time) AS minute, count(*) AS orders FROM first GROUP BY ALL
"""

_INTERVALS = """
intervals AS (
    SELECT p.order_id, p.start, d.event_time AS "end", d.rider_id
    FROM (SELECT order_id, min(event_time) AS start FROM order_events WHERE event_type = 'PICKED_UP' GROUP BY order_id) p
    JOIN (SELECT order_id, event_time, rider_id FROM order_events WHERE event_type = 'DELIVERED'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1) d
    USING (order_id)
    WHERE d.rider_id IS NOT NULL AND d.event_time > p.start
)
"""

RIDER_UTILIZATION = f"""
WITH {_INTERVALS},
busy AS (SELECT rider_id, sum((epoch_us("end") - epoch_us(start)) / 3600000000.0) AS h FROM intervals GROUP BY rider_id),
shift AS (
    SELECT rider_id, sum((epoch_us(shift_end) - epoch_us(shift_start)) / 3600000000.0) AS shift_hours
    FROM rider_shifts WHERE shift_end IS NOT NULL GROUP BY rider_id
)
SELECT s.rider_id, coalesce(b.h, 0.0) AS delivery_hours, s.shift_hours,
       CASE WHEN s.shift_hours <> 0 THEN coalesce(b.h, 0.0) / s.shift_hours * 100 END AS utilization_pct
FROM shift s LEFT JOIN busy b USING (rider_id)
"""

CANCELLATION_RATE = """
WITH ev AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
first AS (
    SELECT order_id, city, CAST(event_time AS DATE) AS order_date FROM ev
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
),
c AS (SELECT order_id, max(CASE WHEN event_type = 'CANCELLED' THEN 1 ELSE 0 END) AS x FROM ev GROUP BY order_id)
SELECT city, order_date, count(*) AS orders, CAST(sum(x) AS BIGINT) AS cancelled,
       CAST(sum(x) AS DOUBLE) / count(*) * 100 AS cancellation_pct
FROM first JOIN c USING (order_id) GROUP BY ALL
"""

ZONE_DEMAND_SUPPLY = """
WITH seen AS (SELECT * FROM order_events WHERE event_time <= TIMESTAMPTZ '2026-02-14 19:30:00+00'),
latest AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
),
active AS (SELECT * FROM latest WHERE event_type NOT IN ('DELIVERED', 'CANCELLED')),
demand AS (SELECT zone, count(*) AS active_orders FROM active GROUP BY zone),
on_shift AS (
    SELECT DISTINCT rider_id FROM rider_shifts
    WHERE shift_start <= TIMESTAMPTZ '2026-02-14 19:30:00+00'
      AND (shift_end IS NULL OR TIMESTAMPTZ '2026-02-14 19:30:00+00' < shift_end)
),
rider_zone AS (
    SELECT rider_id, zone FROM seen WHERE rider_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY event_time DESC, event_id DESC) = 1
),
idle AS (
    SELECT z.zone, count(*) AS idle_riders FROM on_shift s JOIN rider_zone z USING (rider_id)
    WHERE s.rider_id NOT IN (SELECT rider_id FROM active WHERE rider_id IS NOT NULL) AND z.zone IS NOT NULL
    GROUP BY z.zone
)
SELECT coalesce(d.zone, i.zone) AS zone, coalesce(active_orders, 0) AS active_orders,
       coalesce(idle_riders, 0) AS idle_riders,
       CASE WHEN coalesce(idle_riders, 0) <> 0 THEN CAST(coalesce(active_orders, 0) AS DOUBLE) / idle_riders END AS ratio
FROM demand d FULL JOIN idle i ON d.zone IS NOT DISTINCT FROM i.zone
"""

ORDER_TRANSITION_CHECK = """
WITH ev AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
s AS (
    SELECT event_id, order_id, event_type, event_time,
           lag(event_type) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS previous_type
    FROM ev
)
SELECT event_id, order_id, previous_type, event_type, event_time FROM s
WHERE NOT coalesce(
    (previous_type IS NULL AND event_type = 'ORDER_PLACED')
    OR (previous_type = 'ORDER_PLACED' AND event_type IN ('ORDER_ACCEPTED', 'CANCELLED'))
    OR (previous_type = 'ORDER_ACCEPTED' AND event_type IN ('PICKED_UP', 'CANCELLED'))
    OR (previous_type = 'PICKED_UP' AND event_type IN ('DELIVERED', 'CANCELLED')), false)
"""

RIDER_OVERLAPPING_DELIVERIES = f"""
WITH {_INTERVALS}
SELECT a.rider_id, a.order_id AS order_a, b.order_id AS order_b,
       CAST(floor((epoch_us(least(a."end", b."end")) - epoch_us(greatest(a.start, b.start))) / 1000000) AS BIGINT)
           AS overlap_seconds
FROM intervals a JOIN intervals b
  ON a.rider_id = b.rider_id AND a.order_id < b.order_id AND a.start < b."end" AND b.start < a."end"
"""

EVENT_SHIFT_ASOF = """
WITH ev AS (
    SELECT event_id, rider_id, event_time FROM order_events WHERE rider_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
m AS (
    SELECT e.event_id, e.rider_id, e.event_time, s.shift_id, s.shift_end FROM ev e
    LEFT JOIN rider_shifts s ON s.rider_id = e.rider_id AND s.shift_start <= e.event_time
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY s.shift_start DESC NULLS LAST, s.shift_id DESC NULLS LAST) = 1
)
SELECT event_id, rider_id, event_time, shift_id,
       shift_id IS NOT NULL AND (shift_end IS NULL OR event_time < shift_end) AS on_shift
FROM m
"""

CUSTOMER_INACTIVITY_GAPS = """
WITH o AS (
    SELECT order_id, customer_id, order_time,
           lag(order_id) OVER w AS previous_order_id,
           CAST(CAST(order_time AS DATE) - CAST(lag(order_time) OVER w AS DATE) AS INTEGER) AS gap_days
    FROM delivery_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, order_id)
)
SELECT * FROM o WHERE gap_days > 30
"""

ORDER_STATUS_STREAM = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM order_events ORDER BY event_id, ingested_at)
SELECT order_id, arg_max(event_type, (event_time, event_id)) AS status, max(event_time) AS last_event_time,
       count(*) AS events
FROM ev GROUP BY order_id
"""

ZONE_HOURLY_ON_TIME = f"""
WITH f AS ({DELIVERY_DELAY_FLAGS})
SELECT o.zone, date_trunc('hour', o.order_time) AS hour, count(*) AS delivered,
       CAST(sum(1 - f.is_late) AS BIGINT) AS on_time, CAST(sum(1 - f.is_late) AS DOUBLE) / count(*) * 100 AS on_time_pct
FROM f JOIN delivery_orders o USING (order_id) WHERE f.is_late IS NOT NULL GROUP BY ALL
"""

RESTAURANT_KITCHEN_LOAD = """
SELECT order_id, restaurant_id, order_time, count(*) OVER h AS orders_last_hour,
       CAST(sum(coalesce(amount, 0)) OVER h AS DECIMAL(38,2)) AS amount_last_hour,
       CAST(sum(coalesce(amount, 0)) OVER d AS DECIMAL(38,2)) AS amount_today
FROM delivery_orders
WINDOW h AS (PARTITION BY restaurant_id ORDER BY order_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY restaurant_id, CAST(order_time AS DATE) ORDER BY order_time)
"""

LATE_ACCEPTANCE_ALERTS = """
WITH orders AS (
  SELECT order_id,
         min(event_time) FILTER (event_type = 'ORDER_PLACED') AS placed_at,
         min(event_time) FILTER (event_type = 'ORDER_ACCEPTED') AS accepted_at
  FROM order_events GROUP BY order_id
), zones AS (
  SELECT order_id, zone FROM order_events WHERE event_type = 'ORDER_PLACED'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
)
SELECT order_id, zone, placed_at, accepted_at
FROM orders JOIN zones USING (order_id)
WHERE accepted_at IS NULL OR accepted_at > placed_at + INTERVAL 5 MINUTE
"""

ORDER_MILESTONES = """
WITH orders AS (
  SELECT order_id,
         min(event_time) FILTER (event_type = 'ORDER_PLACED') AS placed_at,
         min(event_time) FILTER (event_type = 'ORDER_ACCEPTED') AS accepted_at,
         min(event_time) FILTER (event_type = 'PICKED_UP') AS picked_up_at,
         max(event_time) FILTER (event_type = 'DELIVERED') AS delivered_at,
         min(event_time) FILTER (event_type = 'CANCELLED') AS cancelled_at
  FROM order_events
  WHERE event_type IN ('ORDER_PLACED', 'ORDER_ACCEPTED', 'PICKED_UP', 'DELIVERED', 'CANCELLED')
  GROUP BY order_id
)
SELECT *,
       (epoch_us(accepted_at) - epoch_us(placed_at)) / 1e6 AS accept_seconds,
       (epoch_us(picked_up_at) - epoch_us(accepted_at)) / 1e6 AS pickup_seconds,
       (epoch_us(delivered_at) - epoch_us(picked_up_at)) / 1e6 AS ride_seconds
FROM orders
"""

RIDER_SHIFT_GAPS = """
WITH ends AS (
  SELECT rider_id, shift_start, coalesce(shift_end,
           (SELECT min(n.shift_start) FROM rider_shifts n WHERE n.rider_id = s.rider_id AND n.shift_start > s.shift_start),
           TIMESTAMPTZ '9999-01-01') AS shift_end
  FROM rider_shifts s
), covered AS (SELECT * FROM ends WHERE shift_end > shift_start),
riders AS (
  SELECT rider_id FROM rider_shifts UNION SELECT rider_id FROM order_events WHERE event_type = 'DELIVERED' AND rider_id IS NOT NULL
), starts AS (
  SELECT rider_id, CAST(NULL AS TIMESTAMPTZ) AS gap_start FROM riders
  UNION
  SELECT rider_id, shift_end FROM covered c WHERE shift_end < TIMESTAMPTZ '9999-01-01' AND NOT EXISTS (
    SELECT 1 FROM covered o WHERE o.rider_id = c.rider_id AND o.shift_start <= c.shift_end AND o.shift_end > c.shift_end)
), gaps AS (
  SELECT rider_id, gap_start, (SELECT min(shift_start) FROM covered c WHERE c.rider_id = s.rider_id
                               AND (s.gap_start IS NULL OR c.shift_start > s.gap_start)) AS gap_end
  FROM starts s
), filled AS (
  SELECT *, coalesce((SELECT list(DISTINCT order_id ORDER BY order_id) FROM order_events e
    WHERE e.event_type = 'DELIVERED' AND e.rider_id = g.rider_id
      AND (gap_start IS NULL OR event_time >= gap_start) AND (gap_end IS NULL OR event_time < gap_end)), []) AS outside_orders
  FROM gaps g
)
SELECT rider_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours, outside_orders
FROM filled WHERE (gap_start IS NOT NULL AND gap_end IS NOT NULL) OR len(outside_orders) > 0
"""
