-- The well-formed point lines as coordinate arrays.
WITH flower_rows AS (
    SELECT line_id, [TRY_CAST(x AS DOUBLE) FOR x IN f] AS coords
    FROM (SELECT *, array_pop_back(string_split(line_text, ',')) AS f FROM flower_lines)
    WHERE NOT contains(line_text, 'sepallength') AND len(f) >= 1 AND list_bool_and([
        regexp_full_match(x, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
            AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE
        FOR x IN f])
)
SELECT line_id, len(coords)::INTEGER AS n_dims, coords FROM flower_rows
