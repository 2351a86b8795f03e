-- Rows per outcome in both subscriber sets, and the rates that would balance them.
WITH both_sets AS (
    SELECT 'subscribers' AS source_table, * FROM subscribers
    UNION ALL
    SELECT 'subscribers_final', * FROM subscribers_final
), counts AS (
    SELECT source_table, churn, count(*) AS n_rows FROM both_sets GROUP BY ALL
)
SELECT source_table, CASE churn WHEN true THEN 'churned' WHEN false THEN 'stayed' ELSE 'unknown' END AS outcome, n_rows,
    n_rows / sum(n_rows) OVER same_table AS share,
    if(churn IS NULL, NULL, min(n_rows) FILTER (churn IS NOT NULL) OVER same_table / n_rows) AS keep_fraction
FROM counts
WINDOW same_table AS (PARTITION BY source_table)
