-- Tasted against predicted grades for the deployed model, as a full grid.
WITH graded AS (
    SELECT quality,
        floor(least(10, greatest(0, 0.8505 + 0.55 * alcohol - 4.5 * volatile_acidity + 0.028 * free_sulfur_dioxide)))
            ::INTEGER AS predicted_quality
    FROM wines
    WHERE quality IS NOT NULL AND list_bool_and([isfinite(x) IS TRUE FOR x IN [
        fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide,
        total_sulfur_dioxide, density, ph, sulphates, alcohol
    ]::DOUBLE[]])
), grades AS (
    SELECT quality AS grade FROM graded UNION SELECT predicted_quality FROM graded
), grid AS (
    SELECT grade AS quality, unnest(list(grade) OVER ()) AS predicted_quality FROM grades
), counts AS (
    SELECT quality, predicted_quality, count(*) AS n_rows FROM graded GROUP BY ALL
)
SELECT quality, predicted_quality, coalesce(n_rows, 0) AS n_rows
FROM grid LEFT JOIN counts USING (quality, predicted_quality)
