WITH steps AS (
    SELECT route_id, piece, x AS px, y AS py, lead(x, 1, x) OVER along AS qx, lead(y, 1, y) OVER along AS qy,
        row_number() OVER along = 1 AS is_first
    FROM (SELECT DISTINCT * FROM route_vertices)
    WINDOW along AS (PARTITION BY route_id, piece ORDER BY seq)
), borders AS (
    SELECT shape_id, kind, polygon_no, ring_no, role, a.x AS ux, a.y AS uy, b.x AS vx, b.y AS vy
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM ($assembled_rings))
), asking AS (
    SELECT *, unnest(['block', 'district', 'water']) AS kind FROM steps
), in_rings AS (
    SELECT route_id, piece, kind, shape_id, polygon_no, ring_no, role
    FROM asking JOIN borders USING (kind)
    WHERE is_first AND (uy <= py) <> (vy <= py) AND px < ux + (py - uy) / (vy - uy) * (vx - ux)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), vectors AS (
    -- r runs along the route's segment, s along the border's, and w from the start of the first to that of the second.
    SELECT route_id, kind, shape_id,
        qx - px AS rx, qy - py AS ry, vx - ux AS sx, vy - uy AS sy, ux - px AS wx, uy - py AS wy,
        nullif(rx * rx + ry * ry, 0) AS rr, nullif(sx * sx + sy * sy, 0) AS ss, rx * sy - ry * sx AS turn
    FROM asking JOIN borders USING (kind)
), feet AS (
    -- How far along the other segment each of the four ends comes closest to it.
    SELECT *,
        least(greatest((-wx * sx - wy * sy) / ss, 0), 1) AS p,
        least(greatest(((rx - wx) * sx + (ry - wy) * sy) / ss, 0), 1) AS q,
        least(greatest((wx * rx + wy * ry) / rr, 0), 1) AS u,
        least(greatest(((wx + sx) * rx + (wy + sy) * ry) / rr, 0), 1) AS v,
        turn ^ 2 > 1e-18 * rr * ss
            AND (wx * sy - wy * sx) / turn BETWEEN 0 AND 1 AND (wx * ry - wy * rx) / turn BETWEEN 0 AND 1 AS crosses
    FROM vectors
), distances AS (
    SELECT route_id, kind, shape_id, sqrt(min(IF(crosses, 0, least(
        (wx + p * sx) ^ 2 + (wy + p * sy) ^ 2,
        (wx + q * sx - rx) ^ 2 + (wy + q * sy - ry) ^ 2,
        (wx - u * rx) ^ 2 + (wy - u * ry) ^ 2,
        (wx + sx - v * rx) ^ 2 + (wy + sy - v * ry) ^ 2
    )))) AS distance
    FROM feet
    GROUP BY ALL
    UNION ALL
    SELECT route_id, kind, shape_id, 0 FROM in_rings
    GROUP BY route_id, piece, kind, shape_id, polygon_no
    HAVING bool_and(role = 'shell')
), ties AS (
    SELECT * FROM distances QUALIFY distance - min(distance) OVER (PARTITION BY route_id, kind) <= 1e-12
)
SELECT route_id, kind, min(shape_id) AS shape_id, IF(min(distance) < 1e-12, 0, min(distance)) AS distance
FROM (SELECT DISTINCT route_id, kind FROM asking) LEFT JOIN ties USING (route_id, kind)
GROUP BY ALL
