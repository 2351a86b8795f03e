-- The deployed tree's outcomes on the final set, per state.
WITH scored AS (
    SELECT state_code, churn, if(service_calls <= 3, day_minutes > 280, day_minutes <= 175) AS flagged
    FROM subscribers_final
    WHERE churn IS NOT NULL AND service_calls IS NOT NULL AND isfinite(day_minutes)
)
SELECT state_code,
    count(*) FILTER (churn AND flagged) AS tp,
    count(*) FILTER (NOT churn AND flagged) AS fp,
    count(*) FILTER (churn AND NOT flagged) AS fn,
    count(*) FILTER (NOT churn AND NOT flagged) AS tn,
    tp / greatest(tp + fp, 1) AS churn_precision,
    tp / greatest(tp + fn, 1) AS churn_recall,
    (tp + tn) / count(*) AS accuracy
FROM scored
GROUP BY state_code
