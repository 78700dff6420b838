WITH numbered AS (
    SELECT shape_id, unnest(range(1, len(rings) + 1)) AS ring_no, unnest(rings) AS ring FROM area_shapes
), checked AS (
    SELECT *, CASE WHEN len(ring) < 4 THEN 'too_few_points' WHEN ring[1] <> ring[-1] THEN 'not_closed' END AS problem
    FROM numbered
)
SELECT shape_id, CAST(ring_no AS INTEGER) AS ring_no, CAST(len(ring) AS INTEGER) AS n_points, problem,
    CASE WHEN problem IS NULL THEN list_sum([
        (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y) - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y)
        FOR i IN range(1, len(ring))
    ]) < 0 END AS clockwise
FROM checked
UNION ALL
SELECT shape_id, 0, 0, 'no_rings', NULL FROM area_shapes WHERE coalesce(len(rings), 0) = 0
