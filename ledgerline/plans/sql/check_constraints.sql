-- Landed rows breaking a table rule, with every rule broken, in rule order.
SELECT * FROM (
    SELECT order_id, customer_email, order_date, amount, currency, created_at,
           list_filter([
               CASE WHEN order_id IS NULL THEN 'order_id_null' END,
               CASE WHEN order_id IS NOT NULL AND NOT (length(order_id) = 36 AND regexp_full_match(order_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) THEN 'order_id_malformed' END,
               CASE WHEN customer_email IS NULL THEN 'email_null' END,
               CASE WHEN length(customer_email) > 255 THEN 'email_too_long' END,
               CASE WHEN order_date IS NULL THEN 'order_date_null' END,
               CASE WHEN amount IS NULL THEN 'amount_null' END,
               CASE WHEN abs(amount) >= 100000000 THEN 'amount_overflow' END,
               CASE WHEN currency IS NULL THEN 'currency_null' END,
               CASE WHEN length(currency) > 3 THEN 'currency_too_long' END
           ], lambda x: x IS NOT NULL) AS violations
    FROM order_feed)
WHERE len(violations) > 0
