-- Recorded species per deployed cluster.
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
)
SELECT cluster_id, species, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS cluster_share,
    row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, species) = 1 AS is_majority
FROM assigned
WHERE species IS NOT NULL
GROUP BY cluster_id, species
