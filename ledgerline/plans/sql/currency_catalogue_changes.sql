-- First and last listing, listing count and gaps per catalogue code.
WITH cat AS (
    SELECT payload_id, fetched_at, payload FROM api_payloads
    WHERE endpoint = 'currencies.json' AND http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
seq AS (SELECT *, row_number() OVER (ORDER BY fetched_at, payload_id) AS seq FROM cat),
listed AS (SELECT e.key AS code, s.seq, s.fetched_at FROM seq s, json_each(s.payload) e),
g AS (SELECT *, seq - lag(seq) OVER (PARTITION BY code ORDER BY seq) AS step FROM listed)
SELECT code, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_payloads,
       max(seq) = (SELECT max(seq) FROM seq) AS in_latest, count(*) FILTER (WHERE step > 1) AS gaps
FROM g GROUP BY code
