-- Order, transaction and verification rows joined, columns prefixed.
SELECT o.id AS orders_id,
       o.merchant_id AS orders_merchant_id,
       o.status AS orders_status,
       o.amount AS orders_amount,
       o.currency AS orders_currency,
       o.created_at AS orders_created_at,
       o.updated_at AS orders_updated_at,
       t.id AS transactions_id,
       t.order_id AS transactions_order_id,
       t.status AS transactions_status,
       t.processor AS transactions_processor,
       t.amount AS transactions_amount,
       t.currency AS transactions_currency,
       t.created_at AS transactions_created_at,
       t.updated_at AS transactions_updated_at,
       v.id AS verification_id,
       v.transaction_id AS verification_transaction_id,
       v.method AS verification_method,
       v.outcome AS verification_outcome,
       v.updated_at AS verification_updated_at
FROM shop_orders o
INNER JOIN payment_transactions t ON o.id = t.order_id
INNER JOIN verifications v ON t.id = v.transaction_id
