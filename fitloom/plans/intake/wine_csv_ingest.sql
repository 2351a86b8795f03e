-- The well-formed laboratory lines as typed rows.
WITH wine_fields AS (
    SELECT *, regexp_matches(line_text, '^(fixed acidity|"fixed acidity")(;|$)') AS is_header,
        CASE WHEN regexp_full_match(line_text || ';', '(("[^"]*"|[^";]*);)+') THEN
            [trim(x, '"') FOR x IN regexp_extract_all(line_text || ';', '("[^"]*"|[^";]*);', 1)]
        END AS f
    FROM wine_lines
), wine_rows AS (
    SELECT * FROM wine_fields
    WHERE NOT is_header AND len(f) = 12 AND list_bool_and(list_transform(f, lambda x, i:
        CASE
            WHEN x = '' THEN true
            WHEN i IN (12)
                THEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*') AND TRY_CAST(x AS INTEGER) IS NOT NULL
            WHEN i IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11)
                THEN regexp_full_match(x, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                    AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE
        END))
)
SELECT line_id, file_name,
    TRY_CAST(nullif(f[1], '') AS DOUBLE) AS fixed_acidity,
    TRY_CAST(nullif(f[2], '') AS DOUBLE) AS volatile_acidity,
    TRY_CAST(nullif(f[3], '') AS DOUBLE) AS citric_acid,
    TRY_CAST(nullif(f[4], '') AS DOUBLE) AS residual_sugar,
    TRY_CAST(nullif(f[5], '') AS DOUBLE) AS chlorides,
    TRY_CAST(nullif(f[6], '') AS DOUBLE) AS free_sulfur_dioxide,
    TRY_CAST(nullif(f[7], '') AS DOUBLE) AS total_sulfur_dioxide,
    TRY_CAST(nullif(f[8], '') AS DOUBLE) AS density,
    TRY_CAST(nullif(f[9], '') AS DOUBLE) AS ph,
    TRY_CAST(nullif(f[10], '') AS DOUBLE) AS sulphates,
    TRY_CAST(nullif(f[11], '') AS DOUBLE) AS alcohol,
    TRY_CAST(nullif(f[12], '') AS INTEGER) AS quality
FROM wine_rows
