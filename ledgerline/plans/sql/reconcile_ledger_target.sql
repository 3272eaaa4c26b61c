-- Ids whose ledger state and target presence disagree.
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
j AS (
    SELECT coalesce(s.order_id, l.order_id, t.order_id) AS order_id,
           s.order_id IS NOT NULL AS in_orders, l.order_id IS NOT NULL AS in_ledger,
           t.order_id IS NOT NULL AS in_target, l.processed
    FROM store s
    FULL OUTER JOIN order_ledger l ON s.order_id = l.order_id
    FULL OUTER JOIN converted_orders t ON coalesce(s.order_id, l.order_id) = t.order_id
),
classified AS (
    SELECT *, CASE
        WHEN in_ledger AND NOT in_orders THEN 'ledger_orphan'
        WHEN in_target AND NOT in_orders THEN 'target_orphan'
        WHEN in_target AND (NOT in_ledger OR processed = FALSE) THEN 'in_target_not_marked'
        WHEN processed = TRUE AND NOT in_target THEN 'marked_not_in_target'
        WHEN in_ledger AND processed IS NULL THEN 'null_flag' END AS issue
    FROM j
)
SELECT order_id, issue, in_orders, in_ledger, in_target, processed
FROM classified WHERE issue IS NOT NULL
