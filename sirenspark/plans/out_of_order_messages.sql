-- Per topic and partition: records, records older than an earlier offset's timestamp, and the largest delay.
-- Doubles are rounded to 6 places on output.
SELECT * FROM (
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM messages
), p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM r
)
SELECT topic, "partition", count(*) AS n_records,
       count(*) FILTER (WHERE prev_max > "timestamp") AS n_out_of_order,
       coalesce(max(CASE WHEN prev_max > "timestamp"
                         THEN (epoch_us(prev_max) - epoch_us("timestamp")) / 1e6 END), 0.0) AS max_delay_seconds
FROM p GROUP BY topic, "partition"
)
