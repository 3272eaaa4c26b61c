-- Orders whose approved payments in their own currency do not sum to their amount.
SELECT * FROM (
    SELECT o.id AS order_id, o.status, o.currency, o.amount,
           count(t.id) AS n_payments,
           count(t.id) FILTER (WHERE t.amount IS NULL OR (t.currency = o.currency) IS NOT TRUE) AS n_unsummed,
           CAST(coalesce(sum(t.amount) FILTER (WHERE t.currency = o.currency), 0) AS DECIMAL(22,2)) AS paid_total,
           CAST(coalesce(sum(t.amount) FILTER (WHERE t.currency = o.currency), 0) - o.amount AS DECIMAL(23,2)) AS difference
    FROM shop_orders o LEFT JOIN payment_transactions t ON t.order_id = o.id AND t.status = 'approved'
    GROUP BY o.id, o.status, o.currency, o.amount)
WHERE difference IS DISTINCT FROM 0 OR n_unsummed > 0
