WITH candidates AS (
    SELECT file_name, loc_id, unnest(['highest', 'lowest']) AS pick, rating,
        CASE WHEN NOT isnan(lat) THEN lat END AS y,
        CASE WHEN NOT isnan(lon) THEN lon END AS x
    FROM run_outputs
    WHERE rating IS NOT NULL
)
SELECT file_name, loc_id, pick, rating,
    CASE WHEN x IS NOT NULL THEN round_even(y / 1e-5, 0) * 1e-5 END AS lat,
    CASE WHEN y IS NOT NULL THEN round_even(x / 1e-5, 0) * 1e-5 END AS lon,
    CASE WHEN x + y IS NULL THEN 'no_results' ELSE 'success' END AS status
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY file_name, loc_id, pick
    ORDER BY CASE pick WHEN 'highest' THEN -rating ELSE rating END, y NULLS LAST, x NULLS LAST
) = 1
