-- The threshold with the greatest Gini gain for each predictor.
WITH names AS (
    SELECT unnest(list) AS feature, generate_subscripts(list, 1) AS i
    FROM (SELECT [
        'account_length', 'international_plan', 'voice_mail_plan', 'vmail_messages', 'day_minutes', 'day_calls',
        'eve_minutes', 'eve_calls', 'night_minutes', 'night_calls', 'intl_minutes', 'intl_calls',
        'service_calls'
    ] AS list)
), vectors AS (
    SELECT churn::INTEGER AS label, [
        account_length, CASE international_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END,
        CASE voice_mail_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END, vmail_messages, day_minutes, day_calls,
        eve_minutes, eve_calls, night_minutes, night_calls, intl_minutes, intl_calls, service_calls
    ]::DOUBLE[] AS v
    FROM subscribers
), cells AS (
    SELECT label, generate_subscripts(v, 1) AS i, unnest(v) AS threshold
    FROM vectors
    WHERE label IS NOT NULL AND list_bool_and([isfinite(x) IS TRUE FOR x IN v])
), sides AS (
    SELECT DISTINCT i, threshold, avg(label) OVER whole AS p,
        count(*) OVER so_far AS n_left, avg(label) OVER so_far AS p_left,
        count(*) OVER whole - n_left AS n_right, (sum(label) OVER whole - sum(label) OVER so_far) / n_right AS p_right
    FROM cells
    WINDOW whole AS (PARTITION BY i), so_far AS (PARTITION BY i ORDER BY threshold)
), gains AS (
    SELECT *, 2 * p * (1 - p)
        - (n_left * 2 * p_left * (1 - p_left) + n_right * 2 * p_right * (1 - p_right)) / (n_left + n_right) AS gain
    FROM sides
    WHERE n_right > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY i) - 1e-12
)
SELECT feature, threshold, gain, n_left, n_right
FROM names LEFT JOIN gains USING (i)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
