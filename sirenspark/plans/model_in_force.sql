-- For each distinct log record, the last model of its city saved no later than the record.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", try(decode(key)) AS city
  FROM messages
), ranked AS (
  SELECT r.*, s.save_id, s.saved_at,
         row_number() OVER (PARTITION BY r.topic, r."partition", r."offset" ORDER BY s.saved_at DESC, s.save_id DESC) AS n
  FROM r LEFT JOIN model_saves s ON s.city = r.city AND s.saved_at <= r."timestamp"
)
SELECT topic, "partition", "offset", "timestamp", city, save_id, saved_at,
       (epoch_us("timestamp") - epoch_us(saved_at)) / 1000000.0 AS age_seconds
FROM ranked WHERE n = 1
