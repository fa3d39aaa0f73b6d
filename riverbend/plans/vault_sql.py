"""Reference SQL (DuckDB dialect) for the Data Vault jobs, loading into empty targets."""


def _hk(col: str) -> str:
    return f"md5(upper(trim(coalesce(CAST({col} AS VARCHAR), 'NULL'), ' ')))"


def _esc(col: str) -> str:
    return f"coalesce(replace(replace({col}, '\\', '\\\\'), ';', '\\;'), '\\N')"


VAULT_HUB_POLICYHOLDER = f"""
WITH staged AS (
    SELECT policyholder_id, CAST(created_at AS DATE) AS load_date, 'POLICY_ADMIN' AS record_source FROM policyholders
    UNION ALL
    SELECT policyholder_id, extract_date, record_source FROM holder_extracts
)
SELECT {_hk("policyholder_id")} AS hub_hk, policyholder_id, load_date, record_source FROM staged
QUALIFY row_number() OVER (PARTITION BY {_hk("policyholder_id")}
    ORDER BY load_date NULLS FIRST, record_source NULLS FIRST, policyholder_id NULLS FIRST) = 1
"""

VAULT_HUB_POLICY = f"""
SELECT {_hk("policy_id")} AS hub_hk, policy_id, CAST(created_at AS DATE) AS load_date, 'POLICY_ADMIN' AS record_source
FROM policies
QUALIFY row_number() OVER (PARTITION BY {_hk("policy_id")}
    ORDER BY CAST(created_at AS DATE) NULLS FIRST, policy_id) = 1
"""

VAULT_LINK_POLICY_HOLDER = f"""
WITH p AS (
    SELECT {_hk("policy_id")} AS policy_hk, {_hk("policyholder_id")} AS holder_hk, CAST(created_at AS DATE) AS d
    FROM policies WHERE policyholder_id IS NOT NULL
)
SELECT md5(policy_hk || ';' || holder_hk) AS link_hk, policy_hk, holder_hk, min(d) AS load_date,
       'POLICY_ADMIN' AS record_source
FROM p GROUP BY ALL
"""

VAULT_SAT_POLICYHOLDER = f"""
WITH s AS (
    SELECT {_hk("policyholder_id")} AS hub_hk, extracted_at AS load_ts, extract_date AS load_date, record_source,
           md5({_esc("full_name")} || ';' || {_esc("email")} || ';' || {_esc("phone")} || ';' || {_esc("address")}
               || ';' || {_esc("segment")}) AS hash_diff,
           full_name, email, phone, address, segment
    FROM holder_extracts
), o AS (
    SELECT *, lag(hash_diff) OVER (PARTITION BY hub_hk ORDER BY load_date, load_ts, record_source, hash_diff) AS prev
    FROM s
)
SELECT hub_hk, load_ts, load_date, record_source, hash_diff, full_name, email, phone, address, segment
FROM o WHERE prev IS NULL OR prev <> hash_diff
"""

VAULT_PIT_POLICYHOLDER = f"""
WITH sat AS ({VAULT_SAT_POLICYHOLDER}),
dates AS (
    SELECT CAST(unnest(generate_series(DATE '2026-01-04', DATE '2026-02-22', INTERVAL 7 DAY)) AS DATE) AS snapshot_date
),
keys AS (SELECT DISTINCT hub_hk FROM sat)
SELECT k.hub_hk, d.snapshot_date,
       (SELECT max(load_ts) FROM sat WHERE sat.hub_hk = k.hub_hk AND sat.load_date <= d.snapshot_date) AS sat_load_ts
FROM keys k CROSS JOIN dates d
"""

VAULT_BRIDGE_POLICY_CLAIM = f"""
SELECT DATE '2026-01-31' AS snapshot_date, c.claim_id, {_hk("p.policy_id")} AS policy_hk,
       CASE WHEN p.policyholder_id IS NOT NULL THEN {_hk("p.policyholder_id")} END AS holder_hk
FROM claims c JOIN policies p USING (policy_id)
WHERE CAST(c.created_at AS DATE) <= DATE '2026-01-31'
"""

VAULT_SAME_AS_HOLDERS = """
WITH s AS (
    SELECT national_id, policyholder_id AS surviving_id FROM policyholders WHERE national_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY national_id ORDER BY created_at, policyholder_id) = 1
)
SELECT h.policyholder_id, coalesce(s.surviving_id, h.policyholder_id) AS surviving_id,
       coalesce(s.surviving_id, h.policyholder_id) <> h.policyholder_id AS is_duplicate
FROM policyholders h LEFT JOIN s USING (national_id)
"""

VAULT_HOLDER_MART = f"""
WITH hub AS ({VAULT_HUB_POLICYHOLDER}),
sat AS ({VAULT_SAT_POLICYHOLDER}),
latest AS (SELECT * FROM sat QUALIFY row_number() OVER (PARTITION BY hub_hk ORDER BY load_ts DESC) = 1),
master AS (
    SELECT {_hk("policyholder_id")} AS hub_hk, full_name, email, address, segment FROM policyholders
    QUALIFY row_number() OVER (PARTITION BY {_hk("policyholder_id")} ORDER BY policyholder_id) = 1
),
counts AS (
    SELECT {_hk("policyholder_id")} AS hub_hk, count(*) AS n, count(*) FILTER (WHERE policy_status = 'ACTIVE') AS a
    FROM policies WHERE policyholder_id IS NOT NULL GROUP BY 1
),
j AS (
    SELECT hub.hub_hk, hub.policyholder_id,
           CASE WHEN l.hub_hk IS NOT NULL THEN l.full_name ELSE m.full_name END AS full_name,
           CASE WHEN l.hub_hk IS NOT NULL THEN l.email ELSE m.email END AS email,
           CASE WHEN l.hub_hk IS NOT NULL THEN l.address ELSE m.address END AS address,
           CASE WHEN l.hub_hk IS NOT NULL THEN l.segment ELSE m.segment END AS segment,
           coalesce(c.n, 0) AS policy_count, coalesce(c.a, 0) AS active_policies
    FROM hub LEFT JOIN latest l USING (hub_hk) LEFT JOIN master m USING (hub_hk) LEFT JOIN counts c USING (hub_hk)
)
SELECT *, CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END AS email_domain FROM j
"""

MASK_POLICYHOLDER_PII = r"""
WITH h AS (
    SELECT policyholder_id, national_id, trim(email, ' ') AS e, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, phone
    FROM policyholders
)
SELECT policyholder_id, sha256('' || national_id) AS national_id_hash,
       CASE WHEN regexp_full_match(e, '[^@]+@[^@]+') THEN left(e, 1) || '***@' || split_part(e, '@', 2)
            WHEN e IS NOT NULL THEN '***' END AS email_masked,
       CASE WHEN length(digits) = 10 THEN '******' || right(digits, 4)
            WHEN phone IS NOT NULL THEN '**********' END AS phone_masked
FROM h
"""
