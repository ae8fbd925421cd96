-- Index documents whose id is not the hash of any usable message's sentence.
WITH usable AS (
  SELECT try(decode(value)) AS txt, try(decode(key)) AS city FROM messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
), alive AS (
  SELECT DISTINCT sha256(string_split(txt, ';')[2]) AS doc_id FROM usable
  WHERE strpos(txt, ';') > 0 AND city IS NOT NULL
)
SELECT doc_id, location, content, indexed_at,
       (epoch_us((SELECT max("timestamp") FROM messages)) - epoch_us(indexed_at)) / 1000000.0 AS age_seconds
FROM indexed_results i
WHERE NOT EXISTS (SELECT 1 FROM alive a WHERE a.doc_id = i.doc_id)
