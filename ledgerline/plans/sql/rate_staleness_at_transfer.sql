-- Per converted order: age of its rate at transfer time, and its class.
WITH a AS (
  SELECT order_id, original_currency, rate_date, transferred_at,
         date_diff('microsecond', rate_date, transferred_at) / 1e6 AS rate_age_s
  FROM converted_orders
)
SELECT *, CASE WHEN rate_age_s IS NULL THEN 'unknown'
               WHEN rate_age_s < 0 THEN 'ahead'
               WHEN rate_age_s <= 7 * 3600 THEN 'current'
               ELSE 'stale' END AS age_class
FROM a
