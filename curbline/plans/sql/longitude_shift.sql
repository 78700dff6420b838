SELECT DISTINCT route_id, piece, seq,
    CASE WHEN x < 0 THEN x + 360 WHEN x > 180 THEN x - 360 ELSE x END AS shifted_x,
    y
FROM route_vertices
