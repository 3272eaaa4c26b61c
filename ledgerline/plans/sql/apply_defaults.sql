-- Generated-style inserts without created_at, which takes the load time.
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
)
SELECT order_id, customer_email, order_date, amount, currency, TIMESTAMP '2025-07-01 00:00:00' AS created_at FROM store
