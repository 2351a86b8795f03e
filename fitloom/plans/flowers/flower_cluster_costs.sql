-- Summed distances and squared distances to the deployed centers.
WITH points AS (
    SELECT * FROM flowers WHERE len(coords) = 4 AND list_bool_and([isfinite(x) IS TRUE FOR x IN coords])
), distances AS (
    SELECT *, [
        pow(coords[1] - c[1], 2) + pow(coords[2] - c[2], 2)
            + pow(coords[3] - c[3], 2) + pow(coords[4] - c[4], 2)
        FOR c IN [[4.93, 3.27, 1.58, 0.41], [6.04, 2.66, 4.17, 1.23], [7.12, 3.15, 5.86, 2.19]]::DOUBLE[][]
    ] AS d
    FROM points
), assigned AS (
    SELECT point_id, species, list_min(d) AS squared_distance, list_position(d, list_min(d)) - 1 AS cluster_id
    FROM distances
), costs AS (
    SELECT cluster_id, count(point_id) AS n_points,
        coalesce(sum(sqrt(squared_distance)), 0) AS distance_sum, coalesce(sum(squared_distance), 0) AS cost
    FROM (VALUES (0), (1), (2)) centers(cluster_id) LEFT JOIN assigned USING (cluster_id)
    GROUP BY cluster_id
)
SELECT *, sum(distance_sum) OVER () AS total_distance_sum, sum(cost) OVER () AS total_cost FROM costs
