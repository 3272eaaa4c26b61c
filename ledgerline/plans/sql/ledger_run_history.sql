-- Per transfer run hour (of processed_at on rows marked done): marked orders and target rows.
SELECT date_trunc('hour', l.processed_at) AS run_hour, min(l.processed_at) AS first_marked_at,
       max(l.processed_at) AS last_marked_at, count(*) AS n_marked, count(t.order_id) AS n_in_target,
       count(*) FILTER (WHERE t.order_id IS NULL) AS n_missing_from_target,
       CAST(sum(t.amount_eur) AS DECIMAL(20,2)) AS eur_total
FROM order_ledger l LEFT JOIN converted_orders t ON t.order_id = l.order_id
WHERE l.processed
GROUP BY date_trunc('hour', l.processed_at)
