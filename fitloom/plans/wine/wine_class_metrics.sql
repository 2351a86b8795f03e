-- Precision and recall per grade for the deployed model.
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
)
SELECT grade,
    (SELECT count(*) FROM graded WHERE quality = grade) AS n_true,
    (SELECT count(*) FROM graded WHERE predicted_quality = grade) AS n_predicted,
    (SELECT count(*) FROM graded WHERE quality = grade AND predicted_quality = grade) AS n_correct,
    (SELECT coalesce(avg((quality = grade)::INTEGER), 0) FROM graded WHERE predicted_quality = grade)
        AS class_precision,
    (SELECT coalesce(avg((predicted_quality = grade)::INTEGER), 0) FROM graded WHERE quality = grade) AS class_recall,
    (SELECT avg((quality = predicted_quality)::INTEGER) FROM graded) AS micro_f1
FROM grades
