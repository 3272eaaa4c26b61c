-- Daily closing rate, range and snapshot count per currency.
WITH rate_bodies AS (
    SELECT payload_id, fetched_at, http_status, payload,
           make_timestamp(CAST(json_extract(payload, '$.timestamp') AS BIGINT) * 1000000) AS snapshot_ts,
           json_extract_string(payload, '$.base') AS base
    FROM api_payloads
    WHERE endpoint = 'latest.json' AND http_status = 200 AND json_valid(payload)
      AND json_type(payload, '$.rates') = 'OBJECT'
      AND json_type(payload, '$.timestamp') IN ('UBIGINT', 'BIGINT')
),
reps AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY fetched_at, payload_id) AS rn
                   FROM rate_bodies)
    WHERE rn = 1
),
snapshots AS (
    SELECT r.snapshot_ts, r.payload_id, r.fetched_at, r.base, e.key AS currency,
           CASE WHEN e.type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(e.value AS DOUBLE) END AS rate_per_usd
    FROM reps r, json_each(r.payload, '$.rates') e
),
base_rows AS (
    SELECT snapshot_ts, rate_per_usd AS base_rate FROM snapshots
    WHERE currency = 'EUR' AND rate_per_usd > 0
),
rebased AS (
    SELECT s.snapshot_ts, s.payload_id, s.fetched_at, s.currency,
           CASE WHEN s.currency = 'EUR' THEN 1.0 ELSE s.rate_per_usd / b.base_rate END AS rate
    FROM snapshots s JOIN base_rows b ON s.snapshot_ts = b.snapshot_ts
)
SELECT CAST(snapshot_ts AS DATE) AS rate_day, currency, count(*) AS n_snapshots,
       arg_max(rate, snapshot_ts) AS close_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       max(snapshot_ts) AS close_snapshot_ts
FROM rebased WHERE rate > 0 GROUP BY 1, 2
