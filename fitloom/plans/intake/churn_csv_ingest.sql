-- The well-formed subscriber lines as typed rows.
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
)
SELECT line_id, file_name,
    TRY_CAST(nullif(f[1], '') AS VARCHAR) AS state_code,
    TRY_CAST(nullif(f[2], '') AS INTEGER) AS account_length,
    TRY_CAST(nullif(f[3], '') AS INTEGER) AS area_code,
    TRY_CAST(nullif(f[4], '') AS VARCHAR) AS international_plan,
    TRY_CAST(nullif(f[5], '') AS VARCHAR) AS voice_mail_plan,
    TRY_CAST(nullif(f[6], '') AS INTEGER) AS vmail_messages,
    TRY_CAST(nullif(f[7], '') AS DOUBLE) AS day_minutes,
    TRY_CAST(nullif(f[8], '') AS INTEGER) AS day_calls,
    TRY_CAST(nullif(f[9], '') AS DOUBLE) AS day_charge,
    TRY_CAST(nullif(f[10], '') AS DOUBLE) AS eve_minutes,
    TRY_CAST(nullif(f[11], '') AS INTEGER) AS eve_calls,
    TRY_CAST(nullif(f[12], '') AS DOUBLE) AS eve_charge,
    TRY_CAST(nullif(f[13], '') AS DOUBLE) AS night_minutes,
    TRY_CAST(nullif(f[14], '') AS INTEGER) AS night_calls,
    TRY_CAST(nullif(f[15], '') AS DOUBLE) AS night_charge,
    TRY_CAST(nullif(f[16], '') AS DOUBLE) AS intl_minutes,
    TRY_CAST(nullif(f[17], '') AS INTEGER) AS intl_calls,
    TRY_CAST(nullif(f[18], '') AS DOUBLE) AS intl_charge,
    TRY_CAST(nullif(f[19], '') AS INTEGER) AS service_calls,
    TRY_CAST(nullif(f[20], '') AS BOOLEAN) AS churn
FROM churn_rows
