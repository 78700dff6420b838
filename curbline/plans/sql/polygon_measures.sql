SELECT shape_id,
    CAST(count(*) FILTER (role = 'shell') AS INTEGER) AS n_polygons,
    CAST(count(*) FILTER (role = 'hole') AS INTEGER) AS n_holes,
    CAST(coalesce(sum(len(ring)), 0) AS INTEGER) AS n_points,
    coalesce(sum(IF(role = 'shell', 1, -1) * abs(area)), 0) AS area,
    coalesce(sum(perimeter), 0) AS perimeter
FROM (SELECT shape_id FROM area_shapes) LEFT JOIN ($assembled_rings) USING (shape_id)
GROUP BY shape_id
