-- Rows and distinct raters per profile.
SELECT profile_id, count(*) AS n_rows, count(DISTINCT user_id) AS est_raters
FROM ratings
WHERE user_id IS NOT NULL AND profile_id IS NOT NULL
GROUP BY profile_id
