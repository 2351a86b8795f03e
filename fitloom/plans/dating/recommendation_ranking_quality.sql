-- Each user's ten highest served predictions against the profiles whose latest validation rating is 7 or more.
WITH served AS (
    SELECT user_id, profile_id, predicted FROM served_predictions
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND isfinite(predicted)
    QUALIFY row_number() OVER (PARTITION BY user_id, profile_id ORDER BY prediction_id DESC) = 1
), lists AS (
    SELECT user_id, profile_id, row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, profile_id) AS rank_no
    FROM served
    QUALIFY rank_no <= 10
), latest AS (
    SELECT user_id, profile_id, rating FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND isfinite(rating) AND second(rated_at) % 10 >= 6
    QUALIFY row_number() OVER (PARTITION BY user_id, profile_id ORDER BY rated_at DESC, rating_id DESC) = 1
), hits AS (
    SELECT user_id, count(*) AS n_liked, count(rank_no) AS n_hits, coalesce(sum(1 / log2(rank_no + 1)), 0) AS gain
    FROM latest LEFT JOIN lists USING (user_id, profile_id)
    WHERE rating >= 7
    GROUP BY user_id
)
SELECT user_id, (SELECT count(*) FROM lists WHERE lists.user_id = hits.user_id) AS n_listed, n_liked, n_hits,
    n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
    gain / (SELECT sum(1 / log2(place + 1)) FROM range(1, 11) AS places(place) WHERE place <= n_liked) AS ndcg_at_10
FROM hits
