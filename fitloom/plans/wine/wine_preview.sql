-- The five wines with the lowest ids.
SELECT * FROM wines ORDER BY sample_id LIMIT 5
