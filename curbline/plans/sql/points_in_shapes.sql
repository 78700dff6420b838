WITH points AS (
    SELECT DISTINCT location_id, longitude, latitude FROM known_locations
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), borders AS (
    SELECT shape_id, kind, polygon_no, ring_no, role, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM ($assembled_rings)
), in_rings AS (
    SELECT location_id, longitude, latitude, shape_id, kind, polygon_no, ring_no, role
    FROM points JOIN borders ON least(a.y, b.y) <= latitude AND latitude < greatest(a.y, b.y)
    WHERE longitude < a.x + (latitude - a.y) / (b.y - a.y) * (b.x - a.x)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT location_id, longitude, latitude, shape_id, kind
FROM in_rings
GROUP BY location_id, longitude, latitude, shape_id, kind, polygon_no
HAVING bool_and(role = 'shell')
