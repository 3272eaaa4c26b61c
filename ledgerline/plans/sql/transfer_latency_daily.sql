-- Per transfer day: wait between landing and transfer, in seconds, with bands.
WITH w AS (
  SELECT CAST(transferred_at AS DATE) AS transfer_day,
         date_diff('microsecond', created_at, transferred_at) / 1e6 AS wait_s
  FROM converted_orders
)
SELECT transfer_day, count(*) AS n_orders, count(wait_s) AS n_timed,
       min(wait_s) AS min_wait_s, avg(wait_s) AS avg_wait_s, max(wait_s) AS max_wait_s,
       count(*) FILTER (WHERE wait_s < 0) AS n_negative,
       count(*) FILTER (WHERE wait_s >= 0 AND wait_s <= 3600) AS n_within_hour,
       count(*) FILTER (WHERE wait_s > 3600 AND wait_s <= 86400) AS n_within_day,
       count(*) FILTER (WHERE wait_s > 86400) AS n_over_day
FROM w GROUP BY transfer_day
