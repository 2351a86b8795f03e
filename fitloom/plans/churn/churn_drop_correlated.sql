-- For each numeric subscriber column, the earlier one that it follows most closely.
WITH names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS i
    FROM (SELECT [
        'account_length', 'area_code', 'vmail_messages', 'day_minutes', 'day_calls', 'day_charge',
        'eve_minutes', 'eve_calls', 'eve_charge', 'night_minutes', 'night_calls', 'night_charge',
        'intl_minutes', 'intl_calls', 'intl_charge', 'service_calls'
    ] AS list)
), vectors AS (
    SELECT row_id, [
        account_length, area_code, vmail_messages, day_minutes, day_calls, day_charge, eve_minutes, eve_calls,
        eve_charge, night_minutes, night_calls, night_charge, intl_minutes, intl_calls, intl_charge,
        service_calls
    ]::DOUBLE[] AS v
    FROM subscribers
), cells AS (
    SELECT * FROM (SELECT row_id, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM vectors) WHERE isfinite(x)
), pairs AS (
    SELECT a.i AS i_a, b.i AS i_b, count(*) AS n_pairs,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL
), closest AS (
    SELECT i_b, column_name AS closest_column, abs(r) AS max_abs_r
    FROM pairs JOIN names ON i = i_a
    WHERE i_a < i_b AND r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i_b ORDER BY round(abs(r), 12) DESC, i_a) = 1
)
SELECT column_name, closest_column, max_abs_r, coalesce(max_abs_r >= 0.95, false) AS dropped
FROM names LEFT JOIN closest ON i = i_b
