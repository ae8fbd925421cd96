-- Index documents with city and class names, and the reason why one cannot be mended.
WITH names AS (
  SELECT lower(name) AS name, min(city) AS city
  FROM (SELECT alias AS name, city FROM city_topics UNION ALL SELECT topic, city FROM city_topics UNION ALL SELECT city, city FROM city_topics)
  GROUP BY lower(name) HAVING count(DISTINCT city) = 1
), mended AS (
  SELECT i.doc_id, n.city AS location,
         CASE i.content WHEN '0' THEN 'NO' WHEN '1' THEN 'crash' WHEN '2' THEN 'fire' WHEN '3' THEN 'shooting'
                        WHEN 'NO' THEN 'NO' WHEN 'crash' THEN 'crash' WHEN 'fire' THEN 'fire' WHEN 'shooting' THEN 'shooting' END AS content
  FROM indexed_results i LEFT JOIN names n ON n.name = lower(i.location)
)
SELECT doc_id, location, content,
       CASE WHEN location IS NULL THEN 'unknown_location' WHEN content IS NULL THEN 'unknown_class'
            WHEN doc_id IS NULL OR NOT regexp_full_match(doc_id, '[0-9a-f]{64}') THEN 'legacy_id' END AS reason
FROM mended
