-- Statuses in exactly English whose author has a non-empty profile location.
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
)
SELECT status_id, lang, user_location FROM first_delivery
WHERE lang = 'en' AND length(user_location) > 0
