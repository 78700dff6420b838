WITH segments AS (
    SELECT route_id, piece, CAST(row_number() OVER along AS INTEGER) AS segment_no,
        {x: x, y: y, z: z, m: m} AS a,
        lead({x: x, y: y, z: z, m: m}) OVER along AS b
    FROM (SELECT DISTINCT * FROM route_vertices)
    WINDOW along AS (PARTITION BY route_id, piece ORDER BY seq)
), markers AS (
    SELECT *, unnest(generate_series(
        CAST(ceil(least(a.m, b.m) / 250) AS BIGINT), CAST(floor(greatest(a.m, b.m) / 250) AS BIGINT)
    )) * 250 AS marker
    FROM segments
    WHERE a.m <> b.m
), shares AS (
    SELECT *, (marker - a.m) / (b.m - a.m) AS t FROM markers WHERE marker > 0 AND (marker <> a.m OR segment_no = 1)
)
SELECT route_id, piece, segment_no, CAST(marker AS DOUBLE) AS m,
    a.x + t * (b.x - a.x) AS x, a.y + t * (b.y - a.y) AS y, a.z + t * (b.z - a.z) AS z
FROM shares
