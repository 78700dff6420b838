WITH ends AS (
    SELECT tlid, side,
        TRY_CAST(regexp_extract(fromhn, '(?:^|[^0-9])([0-9]{1,18})$', 1) AS BIGINT) AS starts_at,
        TRY_CAST(regexp_extract(tohn, '(?:^|[^0-9])([0-9]{1,18})$', 1) AS BIGINT) AS ends_at
    FROM street_ranges
)
SELECT tlid, side,
    coalesce(min(starts_at) > min(ends_at), false) AS flipped,
    CASE WHEN min(starts_at) > min(ends_at) THEN min(ends_at) ELSE min(starts_at) END AS first_number,
    CASE WHEN min(starts_at) > min(ends_at) THEN max(starts_at) ELSE max(ends_at) END AS last_number
FROM ends
GROUP BY tlid, side
