-- One row per status: earliest delivery's run, first/last delivery, count, creation lag.
-- Doubles are rounded to 6 places on output.
SELECT * FROM (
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
)
SELECT status_id,
       arg_min(run_id, (received_at, run_id)) AS run_id,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(*) AS n_deliveries,
       (epoch_us(min(received_at))
        - epoch_us(arg_min(try_strptime(created_text, '%a %b %d %H:%M:%S +0000 %Y'), (received_at, run_id)))) / 1e6
         AS lag_seconds
FROM parsed WHERE status_id IS NOT NULL
GROUP BY status_id
)
