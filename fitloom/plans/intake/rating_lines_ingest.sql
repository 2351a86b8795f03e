-- The well-formed rating lines as typed rows.
WITH rating_rows AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS profile_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating
    FROM (SELECT line_id, string_split(line_text, ',') AS f FROM rating_lines)
    WHERE regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') AND user_id IS NOT NULL
        AND regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*') AND profile_id IS NOT NULL
        AND regexp_full_match(f[3], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
        AND isfinite(rating)
)
SELECT * FROM rating_rows
