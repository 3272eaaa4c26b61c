-- Per exact e-mail text: orders, EUR total and date range.
SELECT customer_email, count(*) AS n_orders, CAST(sum(amount_eur) AS DECIMAL(20,2)) AS eur_total,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM converted_orders GROUP BY customer_email
