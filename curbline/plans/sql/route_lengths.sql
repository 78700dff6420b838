WITH steps AS (
    SELECT route_id, x - lag(x) OVER along AS dx, y - lag(y) OVER along AS dy, z - lag(z) OVER along AS dz
    FROM (SELECT DISTINCT * FROM route_vertices)
    WINDOW along AS (PARTITION BY route_id, piece ORDER BY seq)
)
SELECT route_id,
    count(dx) AS n_segments,
    coalesce(sum(sqrt(dx * dx + dy * dy)), 0) AS length_2d,
    coalesce(sum(sqrt(dx * dx + dy * dy + coalesce(dz * dz, 0))), 0) AS length_3d
FROM steps
GROUP BY route_id
