-- Pearson correlation of each ordered pair of numeric subscriber columns.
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
), grid AS (
    SELECT i AS i_a, column_name AS column_a, unnest(range(1, 17)) AS i_b FROM names
)
SELECT column_a, column_name AS column_b, coalesce(n_pairs, 0) AS n_pairs, r
FROM grid JOIN names ON i = i_b LEFT JOIN pairs USING (i_a, i_b)
