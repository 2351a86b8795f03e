-- The grades, numbered from 0 by falling frequency.
SELECT quality, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, quality::VARCHAR) - 1)::INTEGER AS label
FROM wines
WHERE quality IS NOT NULL
GROUP BY quality
