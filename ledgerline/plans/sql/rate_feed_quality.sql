-- Per rate response: parse outcome, value counts, repeats and status.
WITH b AS (
    SELECT payload_id, fetched_at, http_status, payload,
           (http_status = 200 AND CASE WHEN json_valid(payload)
                                       THEN coalesce(json_type(payload, '$.rates') = 'OBJECT', FALSE)
                                       ELSE FALSE END) AS parse_ok
    FROM api_payloads WHERE endpoint = 'latest.json'
),
counts AS (
    SELECT b.payload_id, count(*) AS n_rates,
           count(*) FILTER (WHERE e.type NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')) AS n_null,
           count(*) FILTER (WHERE e.type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND CAST(e.value AS DOUBLE) = 0) AS n_zero
    FROM (SELECT * FROM b WHERE parse_ok) b,
         json_each(CASE WHEN b.parse_ok THEN b.payload ELSE '{}' END, '$.rates') e
    GROUP BY b.payload_id
),
q AS (
    SELECT b.payload_id, b.fetched_at, b.http_status, b.parse_ok,
           CASE WHEN b.parse_ok THEN CAST(coalesce(c.n_rates, 0) AS INTEGER) END AS n_rates,
           CASE WHEN b.parse_ok THEN CAST(coalesce(c.n_null, 0) AS INTEGER) END AS n_null,
           CASE WHEN b.parse_ok THEN CAST(coalesce(c.n_zero, 0) AS INTEGER) END AS n_zero,
           CASE WHEN b.parse_ok THEN coalesce(json_type(b.payload, '$.rates.EUR') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                                              AND CAST(json_extract(b.payload, '$.rates.EUR') AS DOUBLE) > 0, FALSE)
                ELSE FALSE END AS has_base,
           (SELECT min(b2.payload_id) FROM b b2
            WHERE b2.payload = b.payload
              AND (b2.fetched_at < b.fetched_at OR (b2.fetched_at = b.fetched_at AND b2.payload_id < b.payload_id))) AS duplicate_of
    FROM b LEFT JOIN counts c ON b.payload_id = c.payload_id
)
SELECT *, CASE WHEN http_status <> 200 THEN 'error' WHEN NOT parse_ok THEN 'broken'
                 WHEN duplicate_of IS NOT NULL THEN 'duplicate' WHEN NOT has_base THEN 'no_base' ELSE 'ok' END AS status
FROM q
