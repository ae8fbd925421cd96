-- Per sentence id: the last usable message in (timestamp, topic, partition, offset) order.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
), u AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(key)) AS city, try(decode(value)) AS txt
  FROM r
  WHERE value IS NOT NULL AND octet_length(value) > 0
), ok AS (
  SELECT *, sha256(string_split(txt, ';')[2]) AS doc_id FROM u
  WHERE txt IS NOT NULL AND strpos(txt, ';') > 0 AND city IS NOT NULL
)
SELECT doc_id,
       arg_max(city, ("timestamp", topic, "partition", "offset")) AS city,
       arg_max(topic, ("timestamp", topic, "partition", "offset")) AS topic,
       arg_max("partition", ("timestamp", topic, "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", topic, "partition", "offset")) AS "offset",
       max("timestamp") AS "timestamp",
       count(*) AS n_messages
FROM ok GROUP BY doc_id
