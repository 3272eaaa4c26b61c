-- Pending orders per currency: convertible, blocked, EUR value and age.
WITH valid AS (
    SELECT lower(order_id) AS order_id, customer_email, order_date,
           CAST(amount AS DECIMAL(10,2)) AS amount, currency, created_at
    FROM order_feed
    WHERE order_id IS NOT NULL AND length(order_id) = 36
      AND regexp_full_match(order_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      AND customer_email IS NOT NULL AND length(customer_email) <= 255
      AND order_date IS NOT NULL
      AND amount IS NOT NULL AND abs(amount) < 100000000
      AND currency IS NOT NULL AND length(currency) <= 3
),
store AS (
    SELECT order_id, customer_email, order_date, amount, currency, created_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY order_id
                 ORDER BY created_at IS NULL, created_at, amount, customer_email, order_date, currency) AS rn
          FROM valid)
    WHERE rn = 1
),
pending AS (
    SELECT s.*, CASE WHEN l.order_id IS NULL THEN 'no_row' ELSE 'false' END AS ledger_state
    FROM store s LEFT JOIN order_ledger l ON s.order_id = l.order_id
    WHERE l.order_id IS NULL OR l.processed = FALSE
),
rate_bodies AS (
    SELECT payload_id, fetched_at, http_status, payload,
           make_timestamp(CAST(json_extract(payload, '$.timestamp') AS BIGINT) * 1000000) AS snapshot_ts,
           json_extract_string(payload, '$.base') AS base
    FROM api_payloads
    WHERE endpoint = 'latest.json' AND http_status = 200 AND json_valid(payload)
      AND json_type(payload, '$.rates') = 'OBJECT'
      AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT')
),
live_pick AS (
    SELECT payload_id, fetched_at, payload,
           CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE) AS base_rate
    FROM rate_bodies
    WHERE fetched_at <= TIMESTAMP '2025-07-01 00:00:00'
      AND json_type(payload, '$.rates.EUR') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
      AND CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE) > 0
    ORDER BY fetched_at DESC, payload_id DESC
    LIMIT 1
),
live AS (
    SELECT e.key AS currency,
           CASE WHEN e.key = 'EUR' THEN 1.0 ELSE CAST(e.value AS DOUBLE) / p.base_rate END AS rate,
           p.fetched_at AS rate_date, p.payload_id
    FROM live_pick p, json_each(p.payload, '$.rates') e
    WHERE e.type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND CAST(e.value AS DOUBLE) > 0
),
fb AS (SELECT currency, rate, rate_date FROM fallback_rates WHERE rate > 0),
dim AS (
    SELECT coalesce(l.currency, f.currency) AS currency,
           CASE WHEN l.currency IS NOT NULL THEN l.rate ELSE f.rate END AS rate,
           CASE WHEN l.currency IS NOT NULL THEN l.rate_date ELSE f.rate_date END AS rate_date,
           CASE WHEN l.currency IS NOT NULL THEN 'live' ELSE 'fallback' END AS rate_source
    FROM live l FULL OUTER JOIN fb f ON l.currency = f.currency
),
priced AS (
    SELECT t.*, d.rate, d.rate_date, d.rate_source,
           CAST(CAST(CAST(d.rate AS VARCHAR) AS DECIMAL(38,22)) AS DECIMAL(16,6)) AS exchange_rate,
           CASE WHEN d.rate > 0 THEN
               CAST(replace(CAST(CAST(CAST(d.rate AS VARCHAR) AS DECIMAL(38,22)) AS VARCHAR), '.', '') AS HUGEINT)
           END AS r,
           CAST(abs(t.amount) * 100 AS HUGEINT) AS c
    FROM pending t LEFT JOIN dim d ON t.currency = d.currency
),
cents AS (
    -- half away from zero: floor((2c + r) / 2r) on magnitudes, sign restored
    SELECT *, CASE WHEN r > 0 THEN sign(amount) * ((2 * c * CAST('10000000000000000000000' AS HUGEINT) + r) // (2 * r)) END AS q
    FROM priced
),
converted AS (
    SELECT *,
           CASE WHEN rate IS NULL THEN 'no_rate' WHEN abs(q) >= 10000000000 THEN 'overflow' END AS reject_reason,
           CAST(CAST(q AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS q_money
    FROM cents
)
SELECT currency AS original_currency, count(*) AS n_pending,
       count(*) FILTER (WHERE reject_reason IS NULL) AS n_convertible,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS n_rejected,
       CAST(coalesce(sum(CASE WHEN reject_reason IS NULL THEN q_money END), 0) AS DECIMAL(20,2)) AS eur_total,
       min(order_date) AS oldest_order_date, min(created_at) AS oldest_created_at
FROM converted GROUP BY currency
