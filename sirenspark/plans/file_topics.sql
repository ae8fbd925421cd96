-- One row per labelled file: topic, csv flag, city, line/byte/empty counts.
WITH f AS (
  SELECT file_name, count(*) AS n_lines, sum(octet_length(line)) AS n_bytes,
         count(*) FILTER (WHERE octet_length(line) = 0) AS n_empty
  FROM labelled_lines GROUP BY file_name
)
SELECT f.file_name, split_part(f.file_name, '.', 1) AS topic, f.file_name LIKE '%.csv' AS is_csv,
       c.city, f.n_lines, CAST(f.n_bytes AS BIGINT) AS n_bytes, f.n_empty
FROM f LEFT JOIN city_topics c ON c.topic = split_part(f.file_name, '.', 1)
