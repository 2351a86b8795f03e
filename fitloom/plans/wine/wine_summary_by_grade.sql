-- Summary of the finite values of each measurement, per grade and over all.
WITH names AS (
    SELECT unnest(list) AS column_name, generate_subscripts(list, 1) AS i
    FROM (SELECT [
        'fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides',
        'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol'
    ] AS list)
), vectors AS (
    SELECT unnest([coalesce(quality::VARCHAR, 'ungraded'), 'all']) AS grade, [
        fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
        total_sulfur_dioxide, density, ph, sulphates, alcohol
    ]::DOUBLE[] AS v
    FROM wines
), cells AS (
    SELECT grade, generate_subscripts(v, 1) AS i, unnest([if(isfinite(x), x, NULL) FOR x IN v]) AS x FROM vectors
    UNION ALL
    SELECT 'all', i, NULL FROM names
)
SELECT grade, column_name, count(x) AS n_values,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM cells JOIN names USING (i)
GROUP BY ALL
