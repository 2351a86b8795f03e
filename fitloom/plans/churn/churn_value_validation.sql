-- Every predictor or outcome that makes a subscriber row incomplete.
WITH both_sets AS (
    SELECT 'subscribers' AS source_table, * FROM subscribers
    UNION ALL
    SELECT 'subscribers_final', * FROM subscribers_final
), names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS i
    FROM (SELECT [
        'account_length', 'international_plan', 'voice_mail_plan', 'vmail_messages', 'day_minutes', 'day_calls',
        'eve_minutes', 'eve_calls', 'night_minutes', 'night_calls', 'intl_minutes', 'intl_calls',
        'service_calls'
    ] AS list)
), vectors AS (
    SELECT *, [
        account_length, CASE international_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END,
        CASE voice_mail_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END, vmail_messages, day_minutes, day_calls,
        eve_minutes, eve_calls, night_minutes, night_calls, intl_minutes, intl_calls, service_calls
    ]::DOUBLE[] AS v
    FROM both_sets
), cells AS (
    SELECT *, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM vectors
), faults AS (
    SELECT source_table, row_id, column_name, x,
        CASE i WHEN 2 THEN international_plan WHEN 3 THEN voice_mail_plan END AS bad_text
    FROM cells JOIN names USING (i)
    WHERE isfinite(x) IS NOT TRUE
)
SELECT source_table, row_id, column_name,
    CASE WHEN bad_text IS NOT NULL THEN 'unknown_flag' WHEN x IS NULL THEN 'missing' ELSE 'not_finite' END AS reason,
    bad_text
FROM faults
UNION ALL
SELECT source_table, row_id, 'churn', 'missing', NULL FROM both_sets WHERE churn IS NULL
