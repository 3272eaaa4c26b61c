-- Per landing day: rows read, rows that break a rule, ids seen for the first time, and all other valid rows.
WITH landed AS (
    SELECT lower(order_id) AS order_id, CAST(created_at AS DATE) AS batch_day,
           coalesce(CAST(created_at AS DATE), DATE '9999-12-31') AS place,
           coalesce(length(order_id) = 36
                    AND regexp_full_match(order_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                    AND length(customer_email) <= 255 AND order_date IS NOT NULL AND abs(amount) < 100000000
                    AND length(currency) <= 3, FALSE) AS valid
    FROM order_feed
),
first_days AS (SELECT order_id, min(place) AS place FROM landed WHERE valid GROUP BY order_id),
added AS (SELECT place, count(*) AS n_added FROM first_days GROUP BY place)
SELECT batch_day, count(*) AS n_read, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       coalesce(any_value(n_added), 0) AS n_added,
       count(*) FILTER (WHERE valid) - coalesce(any_value(n_added), 0) AS n_repeated
FROM landed LEFT JOIN added USING (place)
GROUP BY batch_day
