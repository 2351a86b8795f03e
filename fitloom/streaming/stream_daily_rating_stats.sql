-- Count, mean and range of the ratings of each day.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
)
SELECT rated_at::DATE AS rating_date, count(*) AS n_ratings,
    avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM complete
GROUP BY rating_date
