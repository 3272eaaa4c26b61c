-- Codes of the latest usable catalogue fetched by the run time.
WITH cat AS (
    SELECT payload_id, fetched_at, payload FROM api_payloads
    WHERE endpoint = 'currencies.json' AND http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
pick AS (SELECT * FROM cat WHERE fetched_at <= TIMESTAMP '2025-07-01 00:00:00' ORDER BY fetched_at DESC, payload_id DESC LIMIT 1)
SELECT e.key AS code, CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') END AS name, p.payload_id
FROM pick p, json_each(p.payload) e
