SELECT zip, city, state, fips_county, priority, CAST(count(*) OVER (PARTITION BY zip) AS INTEGER) AS n_names
FROM places
QUALIFY rank() OVER (PARTITION BY zip ORDER BY priority) = 1
