-- Each member's last well-formed gender line.
WITH gender_rows AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS profile_id, f[2] AS gender
    FROM (SELECT line_id, string_split(trim(line_text, ' ' || chr(9)), ',') AS f FROM gender_lines)
    WHERE len(f) >= 2 AND regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') AND profile_id IS NOT NULL
)
SELECT profile_id, arg_max(gender, line_id) AS gender, max(line_id) AS line_id, count(*) AS n_lines
FROM gender_rows
GROUP BY profile_id
