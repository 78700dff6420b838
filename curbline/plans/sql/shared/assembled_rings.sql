WITH valid AS (
    SELECT shape_id, kind, CAST(ring_no AS INTEGER) AS ring_no, ring
    FROM (SELECT shape_id, kind, unnest(range(1, len(rings) + 1)) AS ring_no, unnest(rings) AS ring FROM area_shapes)
    WHERE len(ring) >= 4 AND ring[1] = ring[-1]
), sides AS (
    SELECT shape_id, ring_no, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM valid
), measured AS (
    SELECT shape_id, ring_no,
        sum((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS area,
        sum(sqrt((b.x - a.x) ^ 2 + (b.y - a.y) ^ 2)) AS perimeter
    FROM sides
    GROUP BY ALL
), enclosures AS (
    SELECT shape_id, own.ring_no, sides.ring_no AS outer_no
    FROM (SELECT DISTINCT shape_id, ring_no, unnest(ring[:2]) AS p FROM valid) AS own JOIN sides USING (shape_id)
    WHERE own.ring_no <> sides.ring_no AND (a.y <= p.y) <> (b.y <= p.y)
        AND p.x < a.x + (p.y - a.y) / (b.y - a.y) * (b.x - a.x)
    GROUP BY shape_id, own.ring_no, sides.ring_no, p
    HAVING count(*) % 2 = 1
), described AS (
    SELECT * EXCLUDE (around), coalesce(around, []) AS around
    FROM valid JOIN measured USING (shape_id, ring_no)
    LEFT JOIN (SELECT shape_id, ring_no, list(outer_no) AS around FROM enclosures GROUP BY ALL) USING (shape_id, ring_no)
), numbered AS (
    SELECT shape_id, count(*) AS n_rings, list_reduce(
        coalesce(list([ring_no] || around ORDER BY ring_no) FILTER (area >= 0), []),
        lambda known, next: IF(list_has_any(known, next[2:]), known, known || next[:1]),
        coalesce(list(ring_no ORDER BY ring_no) FILTER (area < 0), [])
    ) AS shells
    FROM described
    GROUP BY shape_id
)
SELECT shape_id, kind, ring_no, ring, area, perimeter,
    coalesce(list_position(shells, ring_no), list_min([list_position(shells, n) FOR n IN around])) AS polygon_no,
    IF(ring_no IN shells, 'shell', 'hole') AS role,
    ring_no IN shells AND area >= 0 AND n_rings > 1 AS orphan
FROM described JOIN numbered USING (shape_id)
