-- The landed feed as it is.
SELECT order_id, customer_email, order_date, amount, currency, created_at FROM order_feed
