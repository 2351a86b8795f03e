-- Size, density and skew of the rating matrix.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), pairs AS (
    SELECT user_id, profile_id, count(*) AS n FROM complete GROUP BY ALL
), top_profile AS (
    SELECT profile_id, count(*) AS n FROM complete GROUP BY ALL ORDER BY n DESC, profile_id LIMIT 1
)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT profile_id) AS n_profiles,
    (SELECT count(*) FROM pairs) AS n_pairs,
    (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_pairs,
    (SELECT count(*) FROM pairs) / nullif(n_users::DOUBLE * n_profiles, 0) AS density,
    avg(rating) AS mean_rating,
    (SELECT profile_id FROM top_profile) AS top_profile_id,
    (SELECT n FROM top_profile) / count(*) AS top_profile_share
FROM complete
