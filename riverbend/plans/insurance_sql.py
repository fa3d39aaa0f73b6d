"""Reference SQL (DuckDB dialect) for the insurance jobs.

Each constant states what one job returns, with the landed tables registered
as views under their own names.  Pro-rata money is computed on integer cents
with half-up rounding so both engines round the same exact quotient.
"""

# premium x days / term, in cents, rounded half-up (premium and term positive or zero).
_PRORATA_CENTS = "((2 * CAST(premium_amount * 100 AS HUGEINT) * ({days}) + ({term})) // (2 * ({term})))"

EARNED_PREMIUM = f"""
WITH p AS (
    SELECT policy_id, premium_amount,
           CAST(expiry_date - effective_date AS INTEGER) AS term_days,
           greatest(0, least(CAST(DATE '2026-01-01' - effective_date AS INTEGER),
                             CAST(expiry_date - effective_date AS INTEGER))) AS elapsed_days
    FROM policies WHERE policy_status = 'ACTIVE'
)
SELECT policy_id, premium_amount, term_days, elapsed_days,
       CASE WHEN term_days > 0 THEN CAST({_PRORATA_CENTS.format(days="elapsed_days", term="term_days")} / 100.0 AS DECIMAL(18, 2)) END AS earned,
       CASE WHEN term_days > 0 THEN premium_amount - CAST({_PRORATA_CENTS.format(days="elapsed_days", term="term_days")} / 100.0 AS DECIMAL(18, 2)) END AS unearned
FROM p
"""

_MONTHS = f"""
m AS (
    SELECT policy_id, premium_amount, effective_date, expiry_date, product_code, region,
           CAST(expiry_date - effective_date AS INTEGER) AS term,
           CAST(unnest(generate_series(date_trunc('month', effective_date),
                                       date_trunc('month', expiry_date - 1), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM policies WHERE premium_amount IS NOT NULL AND expiry_date > effective_date
), e AS (
    SELECT *, CAST(least(CAST(month + INTERVAL 1 MONTH AS DATE), expiry_date) - greatest(month, effective_date) AS INTEGER) AS overlap_days
    FROM m
), earned AS (
    SELECT *, CAST({_PRORATA_CENTS.format(days="overlap_days", term="term")} / 100.0 AS DECIMAL(18, 2)) AS earned FROM e
)
"""

PREMIUM_BY_MONTH = f"""
WITH {_MONTHS}
SELECT policy_id, month, overlap_days,
       CAST(CASE WHEN month = date_trunc('month', effective_date) THEN premium_amount ELSE 0 END AS DECIMAL(18, 2)) AS written,
       earned,
       CAST(premium_amount - sum(earned) OVER (PARTITION BY policy_id ORDER BY month ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(18, 2)) AS unearned_end
FROM earned
"""

POLICY_DAILY_SNAPSHOT = """
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT d AS snapshot_date, product_code, count(*) AS policies,
       CAST(coalesce(sum(sum_insured), 0) AS DECIMAL(38, 2)) AS sum_insured
FROM days JOIN policies ON effective_date <= d AND d < expiry_date
     AND (cancellation_date IS NULL OR cancellation_date > d)
GROUP BY ALL
"""

POLICY_COHORTS = """
SELECT product_code, CAST(year(effective_date) AS INTEGER) AS effective_year,
       CAST(quarter(effective_date) AS INTEGER) AS effective_quarter, risk_band,
       count(*) AS policies, CAST(sum(premium_amount) AS DECIMAL(38, 2)) AS total_premium,
       CAST(sum(expected_claim) AS DECIMAL(38, 2)) AS expected_loss,
       CAST(sum(premium_amount) AS DOUBLE) / count(premium_amount) AS avg_premium
FROM policies GROUP BY ALL
"""

MEDIAN_PREMIUM_BY_PRODUCT = """
SELECT product_code, count(premium_amount) AS policies, median(CAST(premium_amount AS DOUBLE)) AS median_premium
FROM policies GROUP BY product_code
"""

PREMIUM_STAR_SUMMARY = """
WITH cov AS (SELECT policy_id, sum(coverage_limit) AS lim FROM coverages GROUP BY policy_id)
SELECT CAST(year(p.effective_date) AS INTEGER) AS effective_year, p.product_code, h.segment,
       count(*) AS policies, CAST(sum(p.premium_amount) AS DECIMAL(38, 2)) AS premium,
       CAST(coalesce(sum(cov.lim), 0) AS DECIMAL(38, 2)) AS coverage_limit
FROM policies p LEFT JOIN policyholders h USING (policyholder_id) LEFT JOIN cov USING (policy_id)
GROUP BY ALL
"""

RENEWAL_PREMIUM_INCREASE = """
SELECT c.policy_id, c.previous_policy_id, c.premium_amount, p.premium_amount AS previous_premium,
       CAST(c.premium_amount - p.premium_amount AS DECIMAL(18, 2)) AS increase
FROM policies c JOIN policies p ON p.policy_id = c.previous_policy_id
WHERE c.premium_amount > p.premium_amount
"""

LOSS_RATIO_PAID = f"""
WITH {_MONTHS},
paid AS (
    SELECT p.product_code, CAST(date_trunc('month', c.loss_date) AS DATE) AS month, sum(c.paid_amount) AS paid
    FROM claims c JOIN policies p USING (policy_id) GROUP BY ALL
), earn AS (SELECT product_code, month, sum(earned) AS earned FROM earned GROUP BY ALL)
SELECT coalesce(paid.product_code, earn.product_code) AS product_code, coalesce(paid.month, earn.month) AS month,
       CAST(coalesce(paid, 0) AS DECIMAL(38, 2)) AS paid, CAST(coalesce(earned, 0) AS DECIMAL(38, 2)) AS earned,
       CASE WHEN coalesce(earned, 0) <> 0 THEN CAST(coalesce(paid, 0) AS DOUBLE) / CAST(earned AS DOUBLE) END AS loss_ratio
FROM paid FULL JOIN earn ON paid.product_code IS NOT DISTINCT FROM earn.product_code AND paid.month = earn.month
"""

LOSS_RATIO_INCURRED = f"""
WITH {_MONTHS},
inc AS (
    SELECT CAST(year(c.loss_date) AS INTEGER) AS y, CAST(month(c.loss_date) AS INTEGER) AS mo, p.product_code, p.region,
           sum(coalesce(c.paid_amount, 0) + coalesce(c.reserve_amount, 0)) AS incurred
    FROM claims c JOIN policies p USING (policy_id) GROUP BY ALL
), earn AS (
    SELECT CAST(year(month) AS INTEGER) AS y, CAST(month(month) AS INTEGER) AS mo, product_code, region, sum(earned) AS earned
    FROM earned GROUP BY ALL
), j AS (
    SELECT coalesce(inc.y, earn.y) AS loss_year, coalesce(inc.mo, earn.mo) AS loss_month,
           coalesce(inc.product_code, earn.product_code) AS product_code, coalesce(inc.region, earn.region) AS region,
           CAST(coalesce(incurred, 0) AS DECIMAL(38, 2)) AS incurred, CAST(coalesce(earned, 0) AS DECIMAL(38, 2)) AS earned
    FROM inc FULL JOIN earn ON inc.y = earn.y AND inc.mo = earn.mo
        AND inc.product_code IS NOT DISTINCT FROM earn.product_code AND inc.region IS NOT DISTINCT FROM earn.region
)
SELECT *, CASE WHEN earned <> 0 THEN CAST(
    sign(incurred) * ((2 * abs(CAST(incurred * 100 AS HUGEINT)) * 10000 + CAST(earned * 100 AS HUGEINT))
                      // (2 * CAST(earned * 100 AS HUGEINT))) / 100.0 AS DECIMAL(38, 2)) END AS loss_ratio_pct
FROM j
"""

_STATUS = """CASE upper(trim(claim_status, ' ')) WHEN 'CL' THEN 'CLOSED' WHEN 'O' THEN 'OPEN'
              ELSE upper(trim(claim_status, ' ')) END"""

CLAIMS_KPIS = f"""
WITH c AS (
    SELECT p.product_code, {_STATUS} AS status, c.claimed_amount, c.report_date, c.closed_at, c.fraud_flag
    FROM claims c JOIN policies p USING (policy_id)
), per AS (
    SELECT product_code, count(*) AS claims, avg(CAST(claimed_amount AS DOUBLE)) AS severity,
           count(*) FILTER (WHERE status = 'CLOSED') AS closed,
           avg(CASE WHEN status = 'CLOSED' AND report_date IS NOT NULL AND closed_at IS NOT NULL
                    THEN CAST(CAST(closed_at AS DATE) - report_date AS DOUBLE) END) AS avg_days_to_settle,
           count(*) FILTER (WHERE status = 'REOPENED') AS reopened,
           count(*) FILTER (WHERE fraud_flag) AS fraud, count(fraud_flag) AS flagged
    FROM c GROUP BY product_code
), book AS (SELECT product_code, count(*) AS policies FROM policies GROUP BY product_code)
SELECT b.product_code, b.policies, coalesce(claims, 0) AS claims,
       CAST(coalesce(claims, 0) AS DOUBLE) / b.policies * 100 AS frequency, severity,
       CAST(closed AS DOUBLE) / nullif(claims, 0) AS settlement_rate, avg_days_to_settle,
       CAST(reopened AS DOUBLE) / nullif(claims, 0) AS reopened_rate,
       CAST(fraud AS DOUBLE) / nullif(flagged, 0) AS fraud_rate
FROM book b LEFT JOIN per ON b.product_code IS NOT DISTINCT FROM per.product_code
"""

_VALIDATED = """
v AS (
    SELECT c.*, p.product_code AS pol_product, p.region AS pol_region,
        list_filter([
            CASE WHEN p.policy_id IS NULL THEN 'unknown_policy' END,
            CASE WHEN c.report_date < c.loss_date THEN 'report_before_loss' END,
            CASE WHEN p.policy_id IS NOT NULL AND (c.loss_date < p.effective_date OR c.loss_date >= p.expiry_date)
                 THEN 'not_in_force' END,
            CASE WHEN c.claimed_amount < 0 THEN 'negative_amount' END,
            CASE WHEN c.claimed_amount IS NULL THEN 'missing_amount' END
        ], lambda x: x IS NOT NULL) AS failed_rules
    FROM claims c LEFT JOIN policies p USING (policy_id)
)
"""

VALIDATE_CLAIMS = f"""
WITH {_VALIDATED}
SELECT claim_id, len(failed_rules) = 0 AS is_valid, failed_rules FROM v
"""

CLAIMS_DAILY_MART = f"""
WITH {_VALIDATED}
SELECT report_date, pol_product AS product_code, pol_region AS region, {_STATUS} AS status,
       count(*) AS claims, CAST(sum(claimed_amount) AS DECIMAL(38, 2)) AS claimed,
       CAST(sum(paid_amount) AS DECIMAL(38, 2)) AS paid, CAST(sum(reserve_amount) AS DECIMAL(38, 2)) AS reserve,
       CASE WHEN sum(paid_amount) <> 0 THEN CAST(sum(reserve_amount) AS DOUBLE) / CAST(sum(paid_amount) AS DOUBLE) END
           AS reserve_to_paid
FROM v WHERE len(failed_rules) = 0 AND report_date IS NOT NULL
GROUP BY ALL
"""

RENEWAL_FEATURES = """
WITH due AS (
    SELECT * FROM policies WHERE policy_status = 'ACTIVE'
        AND expiry_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-01' + 90
), recent AS (
    SELECT policy_id, count(*) AS n, sum(claimed_amount) AS amt FROM claims
    WHERE loss_date BETWEEN DATE '2023-01-01' AND DATE '2026-01-01' GROUP BY policy_id
), products AS (
    SELECT policyholder_id, count(DISTINCT product_code) AS product_count FROM policies
    WHERE policyholder_id IS NOT NULL GROUP BY policyholder_id
)
SELECT d.policy_id, d.expiry_date, d.premium_amount, coalesce(r.n, 0) AS claims_3y,
       CAST(r.amt AS DECIMAL(38, 2)) AS claimed_3y,
       CAST(2026 - year(h.customer_since) - CASE WHEN (month(h.customer_since), day(h.customer_since)) > (1, 1)
            THEN 1 ELSE 0 END AS INTEGER) AS tenure_years,
       pr.product_count,
       CASE WHEN r.amt <> 0 THEN CAST(d.premium_amount AS DOUBLE) / CAST(r.amt AS DOUBLE) END AS premium_to_claims,
       CASE WHEN d.premium_amount <> 0 THEN CAST(r.amt AS DOUBLE) / CAST(d.premium_amount AS DOUBLE) END AS loss_ratio
FROM due d LEFT JOIN recent r USING (policy_id)
     LEFT JOIN policyholders h USING (policyholder_id)
     LEFT JOIN products pr USING (policyholder_id)
"""

FRAUD_SIGNALS = """
WITH c AS (
    SELECT c.*, p.effective_date, h.address
    FROM claims c JOIN policies p USING (policy_id) LEFT JOIN policyholders h ON h.policyholder_id = p.policyholder_id
), ta AS (SELECT claim_type, avg(CAST(claimed_amount AS DOUBLE)) AS mean FROM claims GROUP BY claim_type),
addr AS (SELECT address, count(*) AS n FROM c WHERE address IS NOT NULL GROUP BY address)
SELECT c.claim_id, CAST(c.loss_date - c.effective_date AS INTEGER) AS days_since_inception,
       CAST(row_number() OVER (PARTITION BY c.policy_id ORDER BY c.loss_date, c.claim_id) AS INTEGER) AS claim_seq,
       CASE WHEN ta.mean <> 0 THEN CAST(c.claimed_amount AS DOUBLE) / ta.mean END AS amount_to_type_avg,
       addr.n AS claims_at_address
FROM c LEFT JOIN ta ON c.claim_type IS NOT DISTINCT FROM ta.claim_type LEFT JOIN addr ON addr.address = c.address
"""

LOSS_TRIANGLE = """
WITH g AS (
    SELECT CAST(year(loss_date) AS INTEGER) AS accident_year,
           CAST(12 * (year(report_date) - year(loss_date)) + month(report_date) - month(loss_date) AS INTEGER) AS dev_month,
           sum(paid_amount) AS paid
    FROM claims WHERE report_date >= loss_date GROUP BY ALL
)
SELECT accident_year, dev_month, CAST(paid AS DECIMAL(38, 2)) AS incremental_paid,
       CAST(sum(paid) OVER (PARTITION BY accident_year ORDER BY dev_month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2))
           AS cumulative_paid
FROM g
"""

CLAIM_ZSCORE_ANOMALIES = """
WITH s AS (
    SELECT claim_type, avg(CAST(claimed_amount AS DOUBLE)) AS mean, stddev_samp(CAST(claimed_amount AS DOUBLE)) AS sd
    FROM claims GROUP BY claim_type
), z AS (
    SELECT c.claim_id, c.claim_type, c.claimed_amount,
           CASE WHEN s.sd > 0 THEN (CAST(c.claimed_amount AS DOUBLE) - s.mean) / s.sd END AS z
    FROM claims c LEFT JOIN s ON c.claim_type IS NOT DISTINCT FROM s.claim_type
)
SELECT *, coalesce(abs(z) > 3, false) AS is_anomaly FROM z
"""

CLAIM_RULE_FLAGS = """
WITH c AS (SELECT c.*, p.effective_date, p.policyholder_id FROM claims c LEFT JOIN policies p USING (policy_id))
SELECT a.claim_id,
       CASE WHEN a.loss_date - a.effective_date < 30 THEN 1 ELSE 0 END AS early,
       CASE WHEN a.claimed_amount <> 0 AND a.claimed_amount % 1000 = 0 THEN 1 ELSE 0 END AS round_amount,
       CASE WHEN a.policyholder_id IS NOT NULL AND (
            SELECT count(*) FROM c b WHERE b.policyholder_id = a.policyholder_id
                AND b.loss_date BETWEEN a.loss_date - 364 AND a.loss_date) > 3 THEN 1 ELSE 0 END AS frequent
FROM c a
"""

ORPHAN_CLAIMS = """
SELECT claim_id, policy_id FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
"""

LATEST_CLAIM_PER_POLICY = """
SELECT claim_id, policy_id, loss_date FROM claims
QUALIFY loss_date = max(loss_date) OVER (PARTITION BY policy_id)
"""

SECOND_LARGEST_CLAIM_BY_TYPE = """
WITH d AS (
    SELECT claim_type, claimed_amount, dense_rank() OVER (PARTITION BY claim_type ORDER BY claimed_amount DESC) AS r
    FROM (SELECT DISTINCT claim_type, claimed_amount FROM claims WHERE claimed_amount IS NOT NULL)
)
SELECT c.claim_type, c.claim_id, c.claimed_amount
FROM claims c JOIN d ON c.claim_type IS NOT DISTINCT FROM d.claim_type AND c.claimed_amount = d.claimed_amount
WHERE d.r = 2
"""

CLAIM_AMOUNT_PROFILE = """
SELECT claim_type, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT claim_type, CAST(claimed_amount AS DOUBLE) AS x FROM claims WHERE claimed_amount IS NOT NULL)
GROUP BY claim_type
"""

CLAIM_DESCRIPTION_WORDS = r"""
WITH w AS (
    SELECT claim_id, claim_type, unnest(regexp_split_to_array(lower(loss_description), '\s+')) AS word FROM claims
)
SELECT claim_type, word, count(*) AS occurrences, count(DISTINCT claim_id) AS claims
FROM w WHERE word <> '' GROUP BY ALL
"""

REINSURANCE_SPLIT = """
WITH c AS (
    SELECT c.claim_id, c.loss_date, p.product_code,
           CAST(coalesce(c.paid_amount, 0) + coalesce(c.reserve_amount, 0) AS DECIMAL(38, 2)) AS gross
    FROM claims c JOIN policies p USING (policy_id)
), best AS (
    SELECT c.claim_id, t.* FROM c JOIN treaties t
        ON t.start_date <= c.loss_date AND c.loss_date <= t.end_date
        AND (t.product_code IS NULL OR t.product_code = c.product_code)
    QUALIFY row_number() OVER (PARTITION BY c.claim_id
        ORDER BY CASE WHEN t.product_code IS NULL THEN 1 ELSE 0 END, t.start_date DESC, t.treaty_id) = 1
)
SELECT c.claim_id, b.treaty_id, c.gross,
       CAST(CASE b.treaty_type
            WHEN 'QUOTA_SHARE' THEN sign(c.gross) * ((2 * abs(CAST(c.gross * 100 AS HUGEINT)) * CAST(b.cession_percentage * 100 AS HUGEINT) + 10000) // 20000) / 100.0
            WHEN 'EXCESS_OF_LOSS' THEN least(greatest(c.gross - b.retention_limit, 0), b.treaty_limit)
            ELSE 0 END AS DECIMAL(38, 2)) AS ceded,
       CAST(c.gross - CAST(CASE b.treaty_type
            WHEN 'QUOTA_SHARE' THEN sign(c.gross) * ((2 * abs(CAST(c.gross * 100 AS HUGEINT)) * CAST(b.cession_percentage * 100 AS HUGEINT) + 10000) // 20000) / 100.0
            WHEN 'EXCESS_OF_LOSS' THEN least(greatest(c.gross - b.retention_limit, 0), b.treaty_limit)
            ELSE 0 END AS DECIMAL(38, 2)) AS DECIMAL(38, 2)) AS retained
FROM c LEFT JOIN best b USING (claim_id)
"""

PROFITABILITY_RATIOS = """
WITH prem AS (
    SELECT product_code, CAST(year(effective_date) AS INTEGER) AS effective_year, sum(premium_amount) AS premium,
           sum(expense_amount) AS expenses, sum(investment_income) AS investment
    FROM policies GROUP BY ALL
), losses AS (
    SELECT p.product_code, CAST(year(p.effective_date) AS INTEGER) AS effective_year,
           sum(coalesce(c.paid_amount, 0) + coalesce(c.reserve_amount, 0)) AS incurred
    FROM claims c JOIN policies p USING (policy_id) GROUP BY ALL
), j AS (
    SELECT prem.*, coalesce(losses.incurred, 0) AS incurred FROM prem LEFT JOIN losses
        ON prem.product_code IS NOT DISTINCT FROM losses.product_code AND prem.effective_year = losses.effective_year
)
SELECT product_code, effective_year, CAST(premium AS DECIMAL(38, 2)) AS premium,
       CASE WHEN premium <> 0 THEN CAST(incurred AS DOUBLE) / CAST(premium AS DOUBLE) END AS loss_ratio,
       CASE WHEN premium <> 0 THEN CAST(expenses AS DOUBLE) / CAST(premium AS DOUBLE) END AS expense_ratio,
       CASE WHEN premium <> 0 THEN CAST(incurred AS DOUBLE) / CAST(premium AS DOUBLE)
                                  + CAST(expenses AS DOUBLE) / CAST(premium AS DOUBLE) END AS combined_ratio,
       CASE WHEN premium <> 0 THEN CAST(investment AS DOUBLE) / CAST(premium AS DOUBLE) END AS investment_ratio
FROM j
"""

POLICY_FILE_ROUNDTRIP = """
SELECT f.format, policy_id, product_code, policy_status, effective_date, expiry_date, policyholder_id,
       premium_amount, sum_insured, risk_band
FROM policies CROSS JOIN (VALUES ('csv'), ('json'), ('orc')) f(format)
"""

PREMIUM_KPIS = """
WITH p AS (
    SELECT p.*, CAST(year(effective_date) AS INTEGER) AS effective_year,
           coalesce((SELECT sum(t.cession_percentage) FROM treaties t
                     WHERE t.treaty_type = 'QUOTA_SHARE' AND (t.product_code IS NULL OR t.product_code = p.product_code)
                       AND t.start_date <= p.effective_date AND p.effective_date <= t.end_date), 0) AS pct,
           p.policy_id IN (SELECT previous_policy_id FROM policies WHERE previous_policy_id IS NOT NULL) AS renewed
    FROM policies p
), g AS (
    SELECT product_code, effective_year, sum(premium_amount) AS gross,
           sum(CAST(premium_amount * 100 AS HUGEINT) * CAST(pct * 100 AS HUGEINT)) AS ceded_e4,
           coalesce(sum(premium_amount) FILTER (WHERE previous_policy_id IS NULL), 0) AS new_business,
           count(*) AS due, count(*) FILTER (WHERE renewed) AS renewed
    FROM p GROUP BY ALL
)
SELECT g.product_code, g.effective_year, CAST(g.gross AS DECIMAL(38, 2)) AS gross_written,
       CAST((2 * (CAST(g.gross * 100 AS HUGEINT) * 10000 - g.ceded_e4) + 10000) // 20000 / 100.0 AS DECIMAL(38, 2))
           AS net_written,
       CAST(g.new_business AS DECIMAL(38, 2)) AS new_business,
       CAST(prev.renewed AS DOUBLE) / nullif(prev.due, 0) AS retention_rate
FROM g LEFT JOIN g prev ON prev.product_code IS NOT DISTINCT FROM g.product_code
    AND prev.effective_year = g.effective_year - 1
"""

RATED_PREMIUM = """
WITH q AS (
    SELECT policy_id, premium_amount AS base,
           CASE risk_band WHEN 'A' THEN 0.0 WHEN 'B' THEN 5.0 WHEN 'C' THEN 10.0 WHEN 'D' THEN 20.0 WHEN 'E' THEN 35.0
                ELSE 0 END AS s_pct,
           CASE channel WHEN 'DIRECT' THEN 5.0 WHEN 'AGENT' THEN 0.0 WHEN 'BROKER' THEN 2.5 ELSE 0 END
               + CASE WHEN previous_policy_id IS NOT NULL THEN 3.0 ELSE 0 END AS d_pct,
           CASE region WHEN 'NORTH' THEN 6.0 WHEN 'SOUTH' THEN 5.0 WHEN 'EAST' THEN 5.5 WHEN 'WEST' THEN 6.5
                WHEN 'CENTRAL' THEN 5.0 ELSE 0 END AS t_pct,
           CASE product_code WHEN 'AUTO' THEN 15 WHEN 'HOME' THEN 25 WHEN 'LIFE' THEN 10 WHEN 'HEALTH' THEN 20
                WHEN 'TRAVEL' THEN 5 ELSE 0 END AS fee
    FROM policies WHERE premium_amount IS NOT NULL
), c AS (
    SELECT policy_id, base,
           sign(base) * ((2 * abs(CAST(base * 100 AS HUGEINT)) * CAST(s_pct * 100 AS HUGEINT) + 10000) // 20000) / 100.0 AS s,
           sign(base) * ((2 * abs(CAST(base * 100 AS HUGEINT)) * CAST(d_pct * 100 AS HUGEINT) + 10000) // 20000) / 100.0 AS d,
           t_pct, fee
    FROM q
), n AS (SELECT *, CAST(base + s - d AS DECIMAL(38, 2)) AS net FROM c)
SELECT policy_id, CAST(base AS DECIMAL(18, 2)) AS base_premium, CAST(s AS DECIMAL(18, 2)) AS surcharges,
       CAST(d AS DECIMAL(18, 2)) AS discounts,
       CAST(sign(net) * ((2 * abs(CAST(net * 100 AS HUGEINT)) * CAST(t_pct * 100 AS HUGEINT) + 10000) // 20000) / 100.0
            + fee AS DECIMAL(18, 2)) AS taxes_and_fees,
       CAST(net + sign(net) * ((2 * abs(CAST(net * 100 AS HUGEINT)) * CAST(t_pct * 100 AS HUGEINT) + 10000) // 20000) / 100.0
            + fee AS DECIMAL(18, 2)) AS rated_premium
FROM n
"""

_COUNTED = """
counted AS (
    SELECT DISTINCT transaction_id, claim_id, transaction_date, upper(trim(transaction_type)) AS kind, coalesce(amount, 0) AS amount
    FROM claim_transactions WHERE upper(trim(transaction_type)) IN ('PAYMENT', 'RESERVE')
)
"""

CLAIM_RESERVE_DEVELOPMENT = f"""
WITH {_COUNTED}, days AS (
    SELECT claim_id, transaction_date, coalesce(sum(amount) FILTER (kind = 'PAYMENT'), 0) AS p,
           coalesce(sum(amount) FILTER (kind = 'RESERVE'), 0) AS r
    FROM counted GROUP BY ALL
)
SELECT d.claim_id, d.transaction_date, CAST(date_diff('day', c.report_date, d.transaction_date) AS INTEGER) AS development_days,
       CAST(p AS DECIMAL(38,2)) AS paid_change, CAST(r AS DECIMAL(38,2)) AS reserve_change,
       CAST(sum(p) OVER w AS DECIMAL(38,2)) AS paid_to_date, CAST(sum(r) OVER w AS DECIMAL(38,2)) AS open_reserve,
       CAST(sum(p + r) OVER w AS DECIMAL(38,2)) AS incurred
FROM days d LEFT JOIN claims c USING (claim_id) WINDOW w AS (PARTITION BY d.claim_id ORDER BY d.transaction_date)
"""

CLAIM_LEDGER_RECONCILIATION = f"""
WITH {_COUNTED}, booked AS (
    SELECT claim_id, coalesce(sum(amount) FILTER (kind = 'PAYMENT'), 0) AS p, coalesce(sum(amount) FILTER (kind = 'RESERVE'), 0) AS r
    FROM counted GROUP BY ALL
)
SELECT coalesce(c.claim_id, b.claim_id) AS claim_id, c.paid_amount AS claim_paid, c.reserve_amount AS claim_reserve,
       CAST(b.p AS DECIMAL(38,2)) AS ledger_paid, CAST(b.r AS DECIMAL(38,2)) AS ledger_reserve,
       CASE WHEN c.claim_id IS NULL THEN 'missing_in_claims' WHEN b.claim_id IS NULL THEN 'missing_in_ledger'
            WHEN c.paid_amount = b.p AND c.reserve_amount = b.r THEN 'matched' ELSE 'different' END AS result
FROM claims c FULL JOIN booked b ON c.claim_id = b.claim_id
"""

IBNR_ESTIMATE = f"""
WITH {_COUNTED}, known AS (
    SELECT year(loss_date) AS y, greatest(year(transaction_date) - year(loss_date), 0) AS age, kind, amount
    FROM counted JOIN claims USING (claim_id)
    WHERE transaction_date <= DATE '2025-12-31' AND loss_date <= DATE '2025-12-31'
), years AS (SELECT DISTINCT y FROM known),
c AS (
    SELECT y, a, (SELECT coalesce(sum(amount), 0) FROM known k WHERE k.y = years.y AND k.age <= a AND kind = 'PAYMENT') AS paid
    FROM years, range(0, 60) r(a) WHERE a <= 2025 - y
), f AS (
    SELECT n.a - 1 AS a, CASE WHEN sum(o.paid) = 0 THEN 1 ELSE CAST(sum(n.paid) AS DOUBLE) / CAST(sum(o.paid) AS DOUBLE) END AS factor
    FROM c n JOIN c o ON n.y = o.y AND n.a = o.a + 1 GROUP BY n.a
), done AS (
    SELECT y, paid, (SELECT coalesce(sum(amount), 0) FROM known k WHERE k.y = c.y AND kind = 'RESERVE') AS reserve,
           paid * coalesce((SELECT product(factor) FROM f WHERE f.a >= 2025 - c.y), 1) AS ultimate
    FROM c WHERE a = 2025 - y
)
SELECT CAST(y AS INTEGER) AS accident_year, CAST(paid AS DECIMAL(38,2)) AS paid_to_date, CAST(ultimate AS DOUBLE) AS ultimate,
       CAST(reserve AS DECIMAL(38,2)) AS open_reserve, CAST(round(ultimate - paid - reserve, 2) AS DECIMAL(38,2)) AS ibnr
FROM done
"""
