-- Ten k-means iterations from the rough centers.
WITH RECURSIVE points AS (
    SELECT * FROM flowers WHERE len(coords) = 4 AND list_bool_and([isfinite(x) IS TRUE FOR x IN coords])
), history(round_no, cluster_id, n_points, cost, center) AS (
    SELECT 0, unnest([0, 1, 2]), 0::BIGINT, 0::DOUBLE,
        unnest([[5.53, 3.01, 3.07, 1.02], [7.51, 3.02, 6.54, 2.03], [9.02, 4.05, 7.51, 3.04]]::DOUBLE[][])
    UNION ALL (
        WITH distances AS (
            SELECT coords, [
                pow(coords[1] - c[1], 2) + pow(coords[2] - c[2], 2)
                    + pow(coords[3] - c[3], 2) + pow(coords[4] - c[4], 2)
                FOR c IN centers
            ] AS d
            FROM (SELECT coords, (SELECT list(center ORDER BY cluster_id) FROM history) AS centers FROM points)
        ), moved AS (
            SELECT list_position(d, list_min(d)) - 1 AS cluster_id, count(*) AS n, sum(list_min(d)) AS squares,
                [avg(coords[1]), avg(coords[2]), avg(coords[3]), avg(coords[4])] AS mean
            FROM distances
            GROUP BY ALL
        )
        SELECT round_no + 1, cluster_id, coalesce(n, 0), coalesce(squares, 0), coalesce(mean, center)
        FROM history LEFT JOIN moved USING (cluster_id)
        WHERE round_no < 10
    )
)
SELECT round_no, cluster_id, n_points, cost,
    center[1] AS sepal_length, center[2] AS sepal_width, center[3] AS petal_length, center[4] AS petal_width
FROM history
WHERE round_no > 0
