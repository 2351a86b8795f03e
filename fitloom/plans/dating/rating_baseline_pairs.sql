-- Validation ratings beside the prediction of the combined means.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), with_means AS (
    SELECT *, second(rated_at) % 10 <= 5 AS in_training,
        avg(rating) FILTER (in_training) OVER () AS global_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY user_id) AS user_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY profile_id) AS profile_mean
    FROM complete
)
SELECT rating_id, user_id, profile_id, rating, user_mean + profile_mean - global_mean AS predicted
FROM with_means
WHERE NOT in_training AND predicted IS NOT NULL
