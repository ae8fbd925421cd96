-- One row per log record with its copy count and whether it re-sends an earlier offset's content.
WITH r AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
         any_value(key) AS key, any_value(value) AS value, count(*) AS n_copies
  FROM messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", "offset", "timestamp", n_copies,
       EXISTS (SELECT 1 FROM r e
               WHERE e.topic = r.topic AND e."partition" = r."partition" AND e."offset" < r."offset"
                 AND e.key = r.key AND e.value = r.value
                 AND r.key IS NOT NULL AND r.value IS NOT NULL AND octet_length(r.value) > 0) AS resent
FROM r
