WITH points AS (
    SELECT DISTINCT location_id, longitude, latitude
    FROM known_locations
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
), centres AS (
    SELECT zip, city, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y FROM places
), pairs AS (
    SELECT points.*, zip, city, sqrt((x - longitude) * (x - longitude) + (y - latitude) * (y - latitude)) AS distance
    FROM points JOIN centres ON x BETWEEN longitude - 0.011 AND longitude + 0.011
)
SELECT * FROM pairs WHERE distance < 1e-2 - 1e-12
