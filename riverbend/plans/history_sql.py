"""Reference SQL (DuckDB dialect) for the policy-log and holder-history jobs.

Run parameters are the jobs' fixed valuation instants.
"""

_TRACKED = "premium_amount, sum_insured, risk_band, policy_status"
_HOLDER = "full_name, email, phone, address, segment"

POLICY_VERSIONS_FROM_LOG = f"""
WITH c AS (SELECT DISTINCT * FROM policy_changes),
d AS (
    SELECT policy_id, CAST(changed_at AS DATE) AS day, {_TRACKED} FROM c
    QUALIFY row_number() OVER (PARTITION BY policy_id, CAST(changed_at AS DATE)
                               ORDER BY changed_at DESC, change_seq DESC, change_id DESC) = 1
),
f AS (
    SELECT *, lag(({_TRACKED})) OVER (PARTITION BY policy_id ORDER BY day) AS prev,
           row_number() OVER (PARTITION BY policy_id ORDER BY day) AS rn
    FROM d
),
v AS (SELECT * FROM f WHERE rn = 1 OR prev IS DISTINCT FROM ({_TRACKED}))
SELECT policy_id, CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from,
       CAST(lead(day) OVER w - 1 AS DATE) AS valid_to, lead(day) OVER w IS NULL AS is_current, {_TRACKED}
FROM v WINDOW w AS (PARTITION BY policy_id ORDER BY day)
"""

_STATE = """
SELECT policy_id, change_seq, changed_at, {tracked} FROM (
    SELECT * FROM policy_changes WHERE changed_at <= TIMESTAMPTZ '{as_of}' {known}
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, change_seq DESC, change_id DESC) = 1
) WHERE change_type <> 'CANCEL'
"""

POLICY_STATE_AS_OF = _STATE.format(tracked=_TRACKED, as_of="2025-06-30 23:59:59.999999+00", known="")

POLICY_BITEMPORAL_VIEW = _STATE.format(
    tracked=_TRACKED,
    as_of="2025-12-31 23:59:59.999999+00",
    known="AND loaded_at <= TIMESTAMPTZ '2026-01-05 00:00:00+00'",
)

POLICY_CHANGE_TRANSITIONS = """
WITH c AS (SELECT DISTINCT * FROM policy_changes),
s AS (
    SELECT change_id, policy_id, change_seq, change_type,
           lag(change_type) OVER (PARTITION BY policy_id ORDER BY change_seq, changed_at, change_id) AS previous_type
    FROM c
)
SELECT change_id, policy_id, change_seq, previous_type, change_type FROM s
WHERE NOT coalesce(
    (previous_type IS NULL AND change_type = 'NEW')
    OR (previous_type IN ('NEW', 'ENDORSE', 'REINSTATE') AND change_type IN ('ENDORSE', 'CANCEL'))
    OR (previous_type = 'CANCEL' AND change_type = 'REINSTATE'), false)
"""

POLICY_CHANGE_DUPLICATES = """
SELECT change_id, policy_id, count(*) - 1 AS surplus FROM policy_changes
GROUP BY ALL HAVING count(*) > 1
"""

_LATEST_EXTRACT = f"""
SELECT policyholder_id, {_HOLDER} FROM holder_extracts {{where}}
QUALIFY row_number() OVER (PARTITION BY policyholder_id
    ORDER BY extract_date DESC, extracted_at DESC, record_source DESC NULLS LAST, email DESC NULLS LAST) = 1
"""


def _current(where: str) -> str:
    src = _LATEST_EXTRACT.format(where=where)
    return f"""
    SELECT coalesce(t.policyholder_id, s.policyholder_id) AS policyholder_id,
           {", ".join(f"CASE WHEN s.policyholder_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in _HOLDER.split(", "))}
    FROM (SELECT policyholder_id, {_HOLDER} FROM policyholders) t
    FULL JOIN ({src}) s ON s.policyholder_id = t.policyholder_id
    """


HOLDER_CURRENT_UPSERT = _current("")

HOLDER_SNAPSHOT_DIFF = f"""
WITH o AS ({_current("WHERE extract_date <= DATE '2026-01-31'")}),
n AS ({_current("WHERE extract_date <= DATE '2026-02-28'")})
SELECT coalesce(o.policyholder_id, n.policyholder_id) AS policyholder_id,
       CASE WHEN o.policyholder_id IS NULL THEN 'insert' WHEN n.policyholder_id IS NULL THEN 'delete' ELSE 'update' END
           AS change
FROM o FULL JOIN n ON o.policyholder_id = n.policyholder_id
WHERE o.policyholder_id IS NULL OR n.policyholder_id IS NULL
   OR (o.full_name, o.email, o.phone, o.address, o.segment) IS DISTINCT FROM
      (n.full_name, n.email, n.phone, n.address, n.segment)
"""

HOLDER_SCD2_MERGE = f"""
WITH daily AS (
    SELECT policyholder_id, extract_date AS day, 1 AS src, {_HOLDER} FROM holder_extracts
    QUALIFY row_number() OVER (PARTITION BY policyholder_id, extract_date
        ORDER BY extracted_at DESC, record_source DESC NULLS LAST, email DESC NULLS LAST) = 1
),
rows AS (
    SELECT policyholder_id, customer_since AS day, 0 AS src, {_HOLDER} FROM policyholders
    UNION ALL SELECT * FROM daily
),
per_day AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY policyholder_id, day ORDER BY src DESC) = 1
),
f AS (
    SELECT *, lag(({_HOLDER})) OVER (PARTITION BY policyholder_id ORDER BY day) AS prev,
           row_number() OVER (PARTITION BY policyholder_id ORDER BY day) AS rn
    FROM per_day
),
v AS (SELECT * FROM f WHERE rn = 1 OR prev IS DISTINCT FROM ({_HOLDER}))
SELECT policyholder_id, day AS valid_from, CAST(lead(day) OVER w - 1 AS DATE) AS valid_to,
       lead(day) OVER w IS NULL AS is_current, {_HOLDER}
FROM v WINDOW w AS (PARTITION BY policyholder_id ORDER BY day)
"""

HOLDER_VERSION_AS_OF = f"""
WITH d AS ({HOLDER_SCD2_MERGE})
SELECT policyholder_id, valid_from, {_HOLDER} FROM d
WHERE valid_from <= DATE '2026-02-01' AND (valid_to IS NULL OR DATE '2026-02-01' <= valid_to)
"""

_EXTRACT_ORDER = (
    "extract_date, extracted_at, record_source NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, "
    "address NULLS FIRST, full_name NULLS FIRST, segment NULLS FIRST"
)

HOLDER_CHANGE_FLAGS = f"""
WITH r AS (SELECT DISTINCT * FROM holder_extracts)
SELECT policyholder_id, extract_date, extracted_at, address,
       lag(address) OVER w AS previous_address,
       CASE WHEN row_number() OVER w = 1 THEN 0
            WHEN address IS DISTINCT FROM lag(address) OVER w THEN 1 ELSE 0 END AS changed
FROM r WINDOW w AS (PARTITION BY policyholder_id ORDER BY {_EXTRACT_ORDER})
"""

HOLDER_CONTACT_FILL_FORWARD = f"""
WITH r AS (SELECT DISTINCT * FROM holder_extracts)
SELECT policyholder_id, extract_date, extracted_at,
       last_value(email IGNORE NULLS) OVER w AS email_filled,
       last_value(phone IGNORE NULLS) OVER w AS phone_filled
FROM r WINDOW w AS (PARTITION BY policyholder_id ORDER BY {_EXTRACT_ORDER} ROWS UNBOUNDED PRECEDING)
"""

HOLDER_ADDRESS_SCD3 = f"""
WITH r AS (
    SELECT policyholder_id, 0 AS src, NULL::DATE AS extract_date, NULL::TIMESTAMPTZ AS extracted_at,
           NULL::VARCHAR AS record_source, NULL::VARCHAR AS email, NULL::VARCHAR AS phone,
           address, NULL::VARCHAR AS full_name, NULL::VARCHAR AS segment
    FROM policyholders
    UNION ALL
    SELECT policyholder_id, 1, extract_date, extracted_at, record_source, email, phone, address, full_name, segment
    FROM holder_extracts
),
s AS (
    SELECT policyholder_id, address, lag(address) OVER w AS prev, row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY policyholder_id ORDER BY src, {_EXTRACT_ORDER})
),
cur AS (SELECT policyholder_id, address FROM s QUALIFY rn = max(rn) OVER (PARTITION BY policyholder_id)),
chg AS (
    SELECT policyholder_id, prev FROM s WHERE rn > 1 AND address IS DISTINCT FROM prev
    QUALIFY rn = max(rn) OVER (PARTITION BY policyholder_id)
)
SELECT cur.policyholder_id, cur.address AS current_address, chg.prev AS previous_address
FROM cur LEFT JOIN chg USING (policyholder_id)
"""

POLICY_CHANGE_STREAM_UPSERT = f"""
SELECT policy_id, change_id, change_seq, change_type, changed_at, {_TRACKED} FROM policy_changes
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, change_seq DESC, change_id DESC) = 1
"""
