-- Target rows whose EUR amount does not follow from the stored rate.
WITH r AS (
    SELECT *, CAST(exchange_rate * 1000000 AS HUGEINT) AS rr, CAST(abs(original_amount) * 100 AS HUGEINT) AS c
    FROM converted_orders
),
q AS (
    SELECT *, CASE WHEN rr <> 0 THEN
        CAST(CAST(sign(original_amount) * ((2 * c * 1000000 + rr) // (2 * rr)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
    END AS recomputed_eur
    FROM r
)
SELECT order_id, original_currency, original_amount, exchange_rate, amount_eur, recomputed_eur,
       CAST(amount_eur - recomputed_eur AS DECIMAL(38,2)) AS diff_eur
FROM q WHERE recomputed_eur IS NULL OR recomputed_eur <> amount_eur
