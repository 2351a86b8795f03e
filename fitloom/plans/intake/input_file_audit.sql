-- Lines of each kind per file.
WITH churn_fields AS (
    SELECT *, regexp_matches(line_text, '^(State|"State")(,|$)') AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),)+') THEN
            [trim(x, '"') FOR x IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)]
        END AS f
    FROM churn_lines
), churn_rows AS (
    SELECT * FROM churn_fields
    WHERE NOT is_header AND len(f) = 20 AND list_bool_and(list_transform(f, lambda x, i:
        CASE
            WHEN x = '' THEN true
            WHEN i IN (2, 3, 6, 8, 11, 14, 17, 19)
                THEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*') AND TRY_CAST(x AS INTEGER) IS NOT NULL
            WHEN i IN (7, 9, 10, 12, 13, 15, 16, 18)
                THEN regexp_full_match(x, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                    AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE
            WHEN i = 20 THEN regexp_full_match(x, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')
            ELSE true
        END))
), wine_fields AS (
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
), rating_rows AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS profile_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating
    FROM (SELECT line_id, string_split(line_text, ',') AS f FROM rating_lines)
    WHERE regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') AND user_id IS NOT NULL
        AND regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*') AND profile_id IS NOT NULL
        AND regexp_full_match(f[3], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
        AND isfinite(rating)
), gender_rows AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS profile_id, f[2] AS gender
    FROM (SELECT line_id, string_split(trim(line_text, ' ' || chr(9)), ',') AS f FROM gender_lines)
    WHERE len(f) >= 2 AND regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') AND profile_id IS NOT NULL
), flower_rows AS (
    SELECT line_id, [TRY_CAST(x AS DOUBLE) FOR x IN f] AS coords
    FROM (SELECT *, array_pop_back(string_split(line_text, ',')) AS f FROM flower_lines)
    WHERE NOT contains(line_text, 'sepallength') AND len(f) >= 1 AND list_bool_and([
        regexp_full_match(x, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
            AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE
        FOR x IN f])
), lines AS (
    SELECT 'churn_lines' AS source_table, file_name, line_id, line_text, is_header,
        line_id IN (SELECT line_id FROM churn_rows) AS is_row
    FROM churn_fields
    UNION ALL
    SELECT 'wine_lines', file_name, line_id, line_text, is_header, line_id IN (SELECT line_id FROM wine_rows)
    FROM wine_fields
    UNION ALL
    SELECT 'rating_lines', file_name, line_id, line_text, false, line_id IN (SELECT line_id FROM rating_rows)
    FROM rating_lines
    UNION ALL
    SELECT 'gender_lines', file_name, line_id, line_text, false, line_id IN (SELECT line_id FROM gender_rows)
    FROM gender_lines
    UNION ALL
    SELECT 'flower_lines', file_name, line_id, line_text, contains(line_text, 'sepallength'),
        line_id IN (SELECT line_id FROM flower_rows)
    FROM flower_lines
), kinds AS (
    SELECT *,
        CASE
            WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN is_header THEN 'header'
            WHEN is_row THEN 'well_formed'
            ELSE 'malformed'
        END AS kind
    FROM lines
)
SELECT source_table, file_name, count(*) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'header') AS n_header,
    count(*) FILTER (kind = 'well_formed') AS n_well_formed,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    min(line_id) FILTER (kind = 'malformed') AS first_bad_line_id
FROM kinds
GROUP BY ALL
