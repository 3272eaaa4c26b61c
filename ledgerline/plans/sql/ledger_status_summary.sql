-- Orders per ledger state, plus ledger rows naming no order.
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
ids AS (
    SELECT s.order_id IS NOT NULL AS in_orders, l.order_id IS NOT NULL AS in_ledger, l.processed
    FROM store s FULL OUTER JOIN order_ledger l ON s.order_id = l.order_id
),
counted AS (
    SELECT CASE WHEN NOT in_orders THEN 'orphan' WHEN NOT in_ledger THEN 'no_row'
                WHEN processed IS NULL THEN 'null' WHEN processed THEN 'true' ELSE 'false' END AS state,
           count(*) AS n
    FROM ids GROUP BY 1
),
states AS (SELECT * FROM (VALUES ('no_row'), ('false'), ('null'), ('true'), ('orphan')) v(state))
SELECT s.state, coalesce(c.n, 0) AS n, s.state IN ('no_row', 'false') AS pending
FROM states s LEFT JOIN counted c ON s.state = c.state
