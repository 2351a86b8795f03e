-- Each pair's latest rating.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), latest AS (
    SELECT user_id, profile_id, rating_id, rating, rated_at FROM complete
    QUALIFY row_number() OVER (PARTITION BY user_id, profile_id ORDER BY rated_at DESC, rating_id DESC) = 1
)
SELECT * FROM latest
