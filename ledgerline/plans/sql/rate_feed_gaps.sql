-- Consecutive usable snapshots more than seven hours apart.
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
t AS (SELECT DISTINCT snapshot_ts FROM snapshots WHERE currency = 'EUR' AND rate_per_usd > 0),
p AS (SELECT snapshot_ts AS from_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS to_ts FROM t),
g AS (SELECT from_ts, to_ts, (epoch_us(to_ts) - epoch_us(from_ts)) / 3600000000.0 AS gap_hours FROM p WHERE to_ts IS NOT NULL)
SELECT from_ts, to_ts, gap_hours, CAST(round(gap_hours / 6) AS INTEGER) - 1 AS missed FROM g WHERE gap_hours > 7
