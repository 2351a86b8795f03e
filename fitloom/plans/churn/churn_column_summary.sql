-- Summary of the finite values of each numeric subscriber column.
WITH names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS i
    FROM (SELECT [
        'account_length', 'area_code', 'vmail_messages', 'day_minutes', 'day_calls', 'day_charge',
        'eve_minutes', 'eve_calls', 'eve_charge', 'night_minutes', 'night_calls', 'night_charge',
        'intl_minutes', 'intl_calls', 'intl_charge', 'service_calls'
    ] AS list)
), vectors AS (
    SELECT [
        account_length, area_code, vmail_messages, day_minutes, day_calls, day_charge, eve_minutes, eve_calls,
        eve_charge, night_minutes, night_calls, night_charge, intl_minutes, intl_calls, intl_charge,
        service_calls
    ]::DOUBLE[] AS v
    FROM subscribers
), cells AS (
    SELECT generate_subscripts(v, 1) AS i, unnest([if(isfinite(x), x, NULL) FOR x IN v]) AS x FROM vectors
)
SELECT column_name, count(x) AS n_values, count(cells.i) - count(x) AS n_missing,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM names LEFT JOIN cells ON names.i = cells.i
GROUP BY column_name
