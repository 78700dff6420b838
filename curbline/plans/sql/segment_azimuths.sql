WITH edges AS (
    SELECT * FROM street_edges QUALIFY row_number() OVER (PARTITION BY tlid ORDER BY statefp, countyfp) = 1
), numbered AS (
    SELECT tlid, the_geom, unnest(range(1, len(the_geom))) AS n FROM edges
), steps AS (
    SELECT tlid, n, the_geom[n + 1].x - the_geom[n].x AS dx, the_geom[n + 1].y - the_geom[n].y AS dy FROM numbered
)
SELECT tlid, CAST(n AS INTEGER) AS segment_no,
    CASE WHEN dx = 0 AND dy = 0 THEN NULL WHEN dx < 0 THEN atan2(dx, dy) + 2 * pi() ELSE atan2(dx, dy) END AS azimuth
FROM steps
