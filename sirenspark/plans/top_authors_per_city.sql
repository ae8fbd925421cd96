-- The five accounts with the most distinct statuses per city (ties by smaller user_id).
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
counts AS (
  SELECT c.city, f.user_id, count(*) AS n_statuses
  FROM first_delivery f JOIN capture_runs r ON r.run_id = f.run_id JOIN city_topics c ON c.alias = r.alias
  WHERE f.user_id IS NOT NULL
  GROUP BY c.city, f.user_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY n_statuses DESC, user_id) AS INTEGER) AS rank
  FROM counts
)
SELECT city, rank, user_id, n_statuses FROM ranked WHERE rank <= 5
