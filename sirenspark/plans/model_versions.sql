-- Completed model saves, numbered per city, with the training posts of each label.
WITH trained AS (
  SELECT save_id, sum(n_docs) AS n_docs, list(label ORDER BY label) AS labels, list(n_docs ORDER BY label) AS label_docs
  FROM model_classes GROUP BY save_id
)
SELECT s.save_id, s.city, row_number() OVER (PARTITION BY s.city ORDER BY s.saved_at, s.save_id) AS version, s.saved_at,
       CAST(coalesce(t.n_docs, 0) AS BIGINT) AS n_docs, coalesce(t.labels, []) AS labels, coalesce(t.label_docs, []) AS label_docs
FROM model_saves s LEFT JOIN trained t USING (save_id)
WHERE s.saved_at IS NOT NULL
