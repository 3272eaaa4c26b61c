-- Each stored order at the latest positive snapshot rate at or before its order date (as-of join).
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
rate_bodies AS (
    SELECT payload_id, fetched_at, http_status, payload,
           make_timestamp(CAST(json_extract(payload, '$.timestamp') AS BIGINT) * 1000000) AS snapshot_ts,
           json_extract_string(payload, '$.base') AS base
    FROM api_payloads
    WHERE endpoint = 'latest.json' AND http_status = 200 AND json_valid(payload)
      AND json_type(payload, '$.rates') = 'OBJECT'
      AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT')
),
reps AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY fetched_at, payload_id) AS rn
                   FROM rate_bodies)
    WHERE rn = 1
),
snapshots AS (
    SELECT r.snapshot_ts, r.payload_id, r.fetched_at, r.base, e.key AS currency,
           CASE WHEN e.type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(e.value AS DOUBLE) END AS rate_per_usd
    FROM reps r, json_each(r.payload, '$.rates') e
),
base_rows AS (
    SELECT snapshot_ts, rate_per_usd AS base_rate FROM snapshots
    WHERE currency = 'EUR' AND rate_per_usd > 0
),
rebased AS (
    SELECT s.snapshot_ts, s.payload_id, s.fetched_at, s.currency,
           CASE WHEN s.currency = 'EUR' THEN 1.0 ELSE s.rate_per_usd / b.base_rate END AS rate
    FROM snapshots s JOIN base_rows b ON s.snapshot_ts = b.snapshot_ts
),
pos AS (SELECT currency, snapshot_ts, rate FROM rebased WHERE rate > 0),
m AS (
    SELECT s.order_id, s.order_date, s.amount, s.currency, p.snapshot_ts, p.rate AS live_rate
    FROM store s ASOF LEFT JOIN pos p ON s.currency = p.currency AND s.order_date >= p.snapshot_ts
),
r AS (
    SELECT m.*, f.rate AS fb_rate,
           CASE WHEN m.live_rate IS NOT NULL THEN m.live_rate ELSE f.rate END AS rate,
           CASE WHEN m.live_rate IS NOT NULL THEN 'live' WHEN f.rate IS NOT NULL THEN 'fallback' END AS rate_source
    FROM m LEFT JOIN (SELECT * FROM fallback_rates WHERE rate > 0) f ON m.currency = f.currency
),
c AS (
    SELECT *, CAST(replace(CAST(CAST(CAST(rate AS VARCHAR) AS DECIMAL(38,22)) AS VARCHAR), '.', '') AS HUGEINT) AS rr,
           CAST(abs(amount) * 100 AS HUGEINT) AS cc
    FROM r
),
q AS (
    SELECT *, CASE WHEN rr > 0 THEN sign(amount) * ((2 * cc * CAST('10000000000000000000000' AS HUGEINT) + rr) // (2 * rr)) END AS q FROM c
),
x AS (
    SELECT *, CASE WHEN rate IS NULL THEN 'no_rate' WHEN abs(q) >= 10000000000 THEN 'overflow' END AS reject_reason FROM q
)
SELECT order_id, order_date, amount AS original_amount, currency AS original_currency,
       CASE WHEN reject_reason IS NULL AND rate_source = 'live' THEN snapshot_ts END AS snapshot_ts,
       CASE WHEN reject_reason IS NULL THEN rate END AS rate,
       CASE WHEN reject_reason IS NULL THEN rate_source END AS rate_source,
       CASE WHEN reject_reason IS NULL THEN CAST(CAST(q AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS amount_eur,
       reject_reason
FROM x
