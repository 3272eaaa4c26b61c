-- Per load of the mart: upload rows, orders, first uploads, reloads and unknown orders.
WITH pairs AS (
  SELECT order_id, load_id, count(*) AS n_rows, count(*) FILTER (WHERE uploaded_at IS NULL) AS n_untimed,
         min(uploaded_at) AS lo, max(uploaded_at) AS hi
  FROM purchases GROUP BY order_id, load_id
), firsts AS (
  SELECT order_id, min(load_id) AS first_load FROM purchases GROUP BY order_id
)
SELECT p.load_id, sum(p.n_rows) AS n_rows, count(*) AS n_orders,
       count(*) FILTER (WHERE p.load_id = f.first_load) AS n_new_orders,
       count(*) FILTER (WHERE p.load_id > f.first_load) AS n_reloaded_orders,
       count(*) FILTER (WHERE s.id IS NULL) AS n_unknown_orders,
       sum(p.n_untimed) AS n_without_upload_time,
       min(p.lo) AS first_uploaded_at, max(p.hi) AS last_uploaded_at
FROM pairs p JOIN firsts f ON f.order_id = p.order_id
LEFT JOIN shop_orders s ON s.id = p.order_id
GROUP BY p.load_id
