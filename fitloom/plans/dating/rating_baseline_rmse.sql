-- Validation error of the four mean-based predictors.
WITH complete AS (
    SELECT DISTINCT * FROM ratings
    WHERE user_id IS NOT NULL AND profile_id IS NOT NULL AND rated_at IS NOT NULL AND isfinite(rating)
), with_means AS (
    SELECT *, second(rated_at) % 10 <= 5 AS in_training,
        avg(rating) FILTER (in_training) OVER () AS global_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY user_id) AS user_mean,
        avg(rating) FILTER (in_training) OVER (PARTITION BY profile_id) AS profile_mean
    FROM complete
), predictions AS (
    SELECT rating, unnest(['global', 'user', 'profile', 'combined']) AS baseline,
        unnest([global_mean, user_mean, profile_mean, user_mean + profile_mean - global_mean]) AS predicted
    FROM with_means
    WHERE NOT in_training
)
SELECT baseline, count(rating) AS n_total, count(predicted) AS n_scored,
    sqrt(avg(pow(predicted - rating, 2))) AS rmse,
    sqrt(avg(pow(coalesce(predicted, rating) - rating, 2))) AS rmse_all_rows
FROM (VALUES ('global'), ('user'), ('profile'), ('combined')) baselines(baseline) LEFT JOIN predictions USING (baseline)
GROUP BY baseline
