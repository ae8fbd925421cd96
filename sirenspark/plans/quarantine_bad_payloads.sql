-- Deliveries whose payload is not a strict JSON object, with the reason.
SELECT run_id, received_at, payload,
       CASE WHEN regexp_matches(payload, '^[\s\p{Z}\x{85}]*$') THEN 'empty' ELSE 'malformed' END AS reason
FROM statuses
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)
