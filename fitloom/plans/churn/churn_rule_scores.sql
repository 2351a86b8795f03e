-- The deployed tree's leaf and prediction for every subscriber.
SELECT row_id,
    CASE
        WHEN service_calls IS NULL OR isfinite(day_minutes) IS NOT TRUE THEN NULL
        WHEN service_calls <= 3 THEN if(day_minutes <= 280, 4, 5)
        ELSE if(day_minutes <= 175, 6, 7)
    END AS leaf_id,
    (leaf_id IN (5, 6))::INTEGER AS prediction,
    churn::INTEGER AS label
FROM subscribers
