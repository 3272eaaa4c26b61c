-- Payments-store rows the purchase join drops, with the reason.
SELECT 'shop_orders' AS source_table, o.id AS source_id, 'order_without_transaction' AS reason, o.id AS parent_id
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM payment_transactions t WHERE t.order_id = o.id)
UNION ALL
SELECT 'payment_transactions', t.id, 'transaction_without_order', t.order_id
FROM payment_transactions t WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = t.order_id)
UNION ALL
SELECT 'payment_transactions', t.id, 'transaction_without_verification', t.order_id
FROM payment_transactions t
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = t.order_id)
  AND NOT EXISTS (SELECT 1 FROM verifications v WHERE v.transaction_id = t.id)
UNION ALL
SELECT 'verifications', v.id, 'verification_without_transaction', v.transaction_id
FROM verifications v WHERE NOT EXISTS (SELECT 1 FROM payment_transactions t WHERE t.id = v.transaction_id)
UNION ALL
SELECT 'verifications', v.id, 'verification_of_orphan_transaction', v.transaction_id
FROM verifications v JOIN payment_transactions t ON t.id = v.transaction_id
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = t.order_id)
