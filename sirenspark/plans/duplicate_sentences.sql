-- Sentence ids that usable messages of more than one city share.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
), u AS (
  SELECT try(decode(key)) AS city, try(decode(value)) AS txt FROM r
  WHERE value IS NOT NULL AND octet_length(value) > 0
), ok AS (
  SELECT city, sha256(string_split(txt, ';')[2]) AS doc_id FROM u
  WHERE txt IS NOT NULL AND strpos(txt, ';') > 0 AND city IS NOT NULL
)
SELECT doc_id, count(DISTINCT city) AS n_cities, list_sort(list(DISTINCT city)) AS cities,
       count(*) AS n_messages
FROM ok GROUP BY doc_id HAVING count(DISTINCT city) > 1
