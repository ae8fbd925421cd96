-- Statuses whose full text holds their run's keyword as a whole ASCII word, any case.
WITH valid AS (
  SELECT run_id, received_at, payload, CASE WHEN json_valid(payload) THEN payload END AS pj
  FROM statuses
), parsed AS (
  SELECT run_id, received_at,
         CAST(pj->>'$.id' AS BIGINT) AS status_id,
         pj->>'$.created_at' AS created_text,
         pj->>'$.lang' AS lang,
         pj->>'$.text' AS text,
         pj->>'$.extended_tweet.full_text' AS full_text,
         CAST(pj->>'$.user.id' AS BIGINT) AS user_id,
         pj->>'$.user.location' AS user_location,
         CAST(pj->>'$.coordinates.coordinates[0]' AS DOUBLE) AS lon,
         CAST(pj->>'$.coordinates.coordinates[1]' AS DOUBLE) AS lat,
         payload
  FROM valid
  WHERE json_type(pj) = 'OBJECT'
),
first_delivery AS (
  SELECT * FROM parsed WHERE status_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, run_id) = 1
),
full_texts AS (
  SELECT status_id, run_id, coalesce(full_text, text) AS "full", full_text IS NOT NULL AS used_extended
  FROM first_delivery WHERE coalesce(full_text, text) IS NOT NULL
)
SELECT f.status_id, f.run_id, r.keyword
FROM full_texts f JOIN capture_runs r ON r.run_id = f.run_id
WHERE r.keyword IS NOT NULL
  AND list_contains(list_transform(regexp_extract_all(f."full", '[A-Za-z0-9_]+'), lambda w: lower(w)), lower(r.keyword))
