-- Search box of each alias: corners 0 and 2 of the first ring of its polygon.
WITH rings AS (
  SELECT alias, bounding_box.coordinates[1] AS ring FROM places
)
SELECT alias,
       CASE WHEN len(ring) >= 3 THEN ring[1][1] END AS west,
       CASE WHEN len(ring) >= 3 THEN ring[1][2] END AS south,
       CASE WHEN len(ring) >= 3 THEN ring[3][1] END AS east,
       CASE WHEN len(ring) >= 3 THEN ring[3][2] END AS north
FROM rings
