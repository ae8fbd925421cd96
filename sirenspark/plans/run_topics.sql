-- Each capture run with the topic and city of its alias (exact match).
SELECT r.run_id, r.alias, c.topic, c.city, c.alias IS NOT NULL AS known
FROM capture_runs r
LEFT JOIN city_topics c ON c.alias = r.alias
