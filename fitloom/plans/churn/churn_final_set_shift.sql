-- The largest gap between each predictor's cumulative distributions in the two sets.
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
    SELECT source_table = 'subscribers' AS is_train, [
        account_length, CASE international_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END,
        CASE voice_mail_plan WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END, vmail_messages, day_minutes, day_calls,
        eve_minutes, eve_calls, night_minutes, night_calls, intl_minutes, intl_calls, service_calls
    ]::DOUBLE[] AS v
    FROM both_sets
), tallies AS (
    SELECT i, x, count(*) FILTER (is_train) AS in_train, count(*) FILTER (NOT is_train) AS in_final
    FROM (SELECT is_train, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM vectors)
    WHERE isfinite(x)
    GROUP BY i, x
), shares AS (
    SELECT *,
        sum(in_train) OVER so_far / nullif(sum(in_train) OVER whole, 0)
            - sum(in_final) OVER so_far / nullif(sum(in_final) OVER whole, 0) AS gap
    FROM tallies
    WINDOW whole AS (PARTITION BY i), so_far AS (PARTITION BY i ORDER BY x)
)
SELECT column_name, coalesce(sum(in_train), 0)::BIGINT AS n_train, coalesce(sum(in_final), 0)::BIGINT AS n_final,
    sum(x * in_train) / nullif(n_train, 0) AS mean_train, sum(x * in_final) / nullif(n_final, 0) AS mean_final,
    max(abs(gap)) AS max_gap
FROM names LEFT JOIN shares USING (i)
GROUP BY column_name
