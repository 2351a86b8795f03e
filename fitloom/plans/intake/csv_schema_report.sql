-- The names in each file's first header, and the narrowest type of the values under each.
WITH churn_fields AS (
    SELECT *, regexp_matches(line_text, '^(State|"State")(,|$)') AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),)+') THEN
            [trim(x, '"') FOR x IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)]
        END AS f
    FROM churn_lines
), wine_fields AS (
    SELECT *, regexp_matches(line_text, '^(fixed acidity|"fixed acidity")(;|$)') AS is_header,
        CASE WHEN regexp_full_match(line_text || ';', '(("[^"]*"|[^";]*);)+') THEN
            [trim(x, '"') FOR x IN regexp_extract_all(line_text || ';', '("[^"]*"|[^";]*);', 1)]
        END AS f
    FROM wine_lines
), lines AS (
    SELECT 'churn_lines' AS source_table, * FROM churn_fields
    UNION ALL
    SELECT 'wine_lines', * FROM wine_fields
), first_headers AS (
    SELECT * FROM lines WHERE is_header
    QUALIFY row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_id) = 1
), headings AS (
    SELECT source_table, file_name, len(f) AS width, generate_subscripts(f, 1) AS i, unnest(f) AS column_name
    FROM first_headers
), cells AS (
    SELECT source_table, file_name, len(f) AS width, generate_subscripts(f, 1) AS i, unnest(f) AS x
    FROM lines WHERE NOT is_header
), fits AS (
    SELECT *,
        regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*') AND TRY_CAST(x AS BIGINT) IS NOT NULL AS is_bigint,
        is_bigint AND TRY_CAST(x AS INTEGER) IS NOT NULL AS is_int,
        regexp_full_match(x, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
            AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE AS is_double,
        regexp_full_match(x, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]') AS is_boolean
    FROM cells
)
SELECT source_table, file_name, i::INTEGER AS column_no, column_name,
    CASE
        WHEN bool_and(is_int) FILTER (x <> '') THEN 'int'
        WHEN bool_and(is_bigint) FILTER (x <> '') THEN 'bigint'
        WHEN bool_and(is_double) FILTER (x <> '') THEN 'double'
        WHEN bool_and(is_boolean) FILTER (x <> '') THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (x <> '') AS n_values,
    count(*) FILTER (x = '') AS n_empty
FROM headings LEFT JOIN fits USING (source_table, file_name, width, i)
GROUP BY source_table, file_name, i, column_name
