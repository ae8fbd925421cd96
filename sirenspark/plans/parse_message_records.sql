-- Each distinct log record decoded into city, label and sentence, with a reason.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages
), d AS (
  SELECT topic, "partition", "offset", "timestamp",
         try(decode(key)) AS city, value, try(decode(value)) AS txt
  FROM r
), w AS (
  SELECT *,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
              WHEN txt IS NULL THEN 'bad_utf8'
              WHEN strpos(txt, ';') = 0 THEN 'no_separator'
              WHEN city IS NULL THEN 'null_key' END AS reason
  FROM d
)
SELECT topic, "partition", "offset", "timestamp", city,
       CASE WHEN reason IS NULL OR reason = 'null_key' THEN string_split(txt, ';')[-1] END AS label,
       CASE WHEN reason IS NULL OR reason = 'null_key' THEN string_split(txt, ';')[2] END AS sentence,
       reason
FROM w
