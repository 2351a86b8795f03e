-- Ratings by whether their user and their profile occur in training.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), with_means AS (
    SELECT *, second(rated_at) % 10 <= 5 AS in_training,
        avg(rating) FILTER (in_training) OVER () AS global_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY user_id) AS user_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY profile_id) AS profile_mean
    FROM complete
), statuses AS (
    SELECT *,
        CASE
            WHEN in_training THEN 'train'
            WHEN user_mean IS NULL AND profile_mean IS NULL THEN 'both_new'
            WHEN user_mean IS NULL THEN 'new_user'
            WHEN profile_mean IS NULL THEN 'new_profile'
            ELSE 'scorable'
        END AS status
    FROM with_means
)
SELECT status, count(rating_id) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT profile_id) AS n_profiles
FROM (VALUES ('train'), ('scorable'), ('new_user'), ('new_profile'), ('both_new')) known(status)
    LEFT JOIN statuses USING (status)
GROUP BY status
