-- Statuses whose point lies inside their run alias's search box, edges included.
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
boxes AS (
  SELECT alias,
         CASE WHEN len(bounding_box.coordinates[1]) >= 3 THEN bounding_box.coordinates[1][1][1] END AS west,
         CASE WHEN len(bounding_box.coordinates[1]) >= 3 THEN bounding_box.coordinates[1][1][2] END AS south,
         CASE WHEN len(bounding_box.coordinates[1]) >= 3 THEN bounding_box.coordinates[1][3][1] END AS east,
         CASE WHEN len(bounding_box.coordinates[1]) >= 3 THEN bounding_box.coordinates[1][3][2] END AS north
  FROM places
)
SELECT f.status_id, f.run_id, r.alias, f.lon, f.lat
FROM first_delivery f JOIN capture_runs r ON r.run_id = f.run_id
JOIN boxes b ON b.alias = r.alias
WHERE f.lon IS NOT NULL AND f.lat IS NOT NULL
  AND b.west <= f.lon AND f.lon <= b.east AND b.south <= f.lat AND f.lat <= b.north
