-- Each status's full text cleaned: emoji, https links, retweet markers, mentions, white space.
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
SELECT status_id, regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("full", '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g'), 'https://[\pL\pN_./]+', '', 'g'), 'RT @[\pL\pN_]+: ', '', 'g'), '@[\pL\pN_]+ ', '', 'g'), chr(10), ' '), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+\z', '', 'g') AS cleaned FROM full_texts
