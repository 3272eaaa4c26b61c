-- Lower-cased ids in two or more landed rows; versions are distinct rows (NULLs equal).
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (customer_email, order_date, amount, currency, created_at)) AS n_versions,
       count(DISTINCT (customer_email, order_date, amount, currency, created_at)) > 1 AS conflict
FROM (SELECT lower(order_id) AS order_id, customer_email, order_date, amount, currency, created_at
      FROM order_feed WHERE order_id IS NOT NULL)
GROUP BY order_id
HAVING count(*) > 1
