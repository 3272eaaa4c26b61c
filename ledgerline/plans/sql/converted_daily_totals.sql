-- Per order day and currency: counts and exact totals.
SELECT CAST(order_date AS DATE) AS order_day, original_currency, count(*) AS n_orders,
       CAST(sum(original_amount) AS DECIMAL(20,2)) AS original_total,
       CAST(sum(amount_eur) AS DECIMAL(20,2)) AS eur_total
FROM converted_orders GROUP BY 1, 2
