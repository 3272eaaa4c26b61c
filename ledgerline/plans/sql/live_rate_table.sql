-- Live EUR rates of the latest usable response fetched by the run time.
WITH rate_bodies AS (
    SELECT payload_id, fetched_at, http_status, payload,
           make_timestamp(CAST(json_extract(payload, '$.timestamp') AS BIGINT) * 1000000) AS snapshot_ts,
           json_extract_string(payload, '$.base') AS base
    FROM api_payloads
    WHERE endpoint = 'latest.json' AND http_status = 200 AND json_valid(payload)
      AND json_type(payload, '$.rates') = 'OBJECT'
      AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT')
),
live_pick AS (
    SELECT payload_id, fetched_at, payload,
           CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE) AS base_rate
    FROM rate_bodies
    WHERE fetched_at <= TIMESTAMP '2025-07-01 00:00:00'
      AND json_type(payload, '$.rates.EUR') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
      AND CAST(json_extract(payload, '$.rates.EUR') AS DOUBLE) > 0
    ORDER BY fetched_at DESC, payload_id DESC
    LIMIT 1
),
live AS (
    SELECT e.key AS currency,
           CASE WHEN e.key = 'EUR' THEN 1.0 ELSE CAST(e.value AS DOUBLE) / p.base_rate END AS rate,
           p.fetched_at AS rate_date, p.payload_id
    FROM live_pick p, json_each(p.payload, '$.rates') e
    WHERE e.type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') AND CAST(e.value AS DOUBLE) > 0
)
SELECT currency, rate, rate_date, payload_id FROM live
