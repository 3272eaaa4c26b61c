-- Each stored order with its live rate, or NULL.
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
)
SELECT s.order_id, s.currency, l.rate AS live_rate
FROM store s LEFT JOIN live l ON s.currency = l.currency
