-- The ten best-rated eligible members that each seeker has not rated.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), members AS (
    SELECT profile_id, gender, record_id FROM profiles
    WHERE profile_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY record_id DESC) = 1
), reputations AS (
    SELECT profile_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM complete
    GROUP BY profile_id
    HAVING count(*) >= 5
)
SELECT request_id, user_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(mean_rating, 9) DESC, n_ratings DESC, profile_id)::INTEGER
        AS rank_no,
    profile_id, n_ratings, mean_rating
FROM seekers
    JOIN members ON gender = wanted_gender
    JOIN reputations USING (profile_id)
    ANTI JOIN complete USING (user_id, profile_id)
WHERE user_id <> profile_id
QUALIFY rank_no <= 10
